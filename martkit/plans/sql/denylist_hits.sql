SELECT Description AS description, lower(trim(Description, ' ')) AS term, CAST(count(*) AS BIGINT) AS row_count
FROM product_snapshots
WHERE lower(trim(Description, ' ')) IN ('check', 'damaged', 'found', 'adjustment', 'amazon',
                                        'dotcom', 'wet damaged', 'wet/rusty', 'stock check')
GROUP BY Description
