WITH rows AS (
  SELECT upper(trim(StockCode, ' ')) AS code, ingestion_date, trim(UnitPrice, ' ') AS price,
         Description IS NOT NULL AS described,
         trim(Description, ' ') IS NOT NULL AND trim(Description, ' ') <> ''
           AND lower(trim(Description, ' ')) NOT IN ('check', 'damaged', 'found', 'adjustment', 'amazon',
                                                     'dotcom', 'wet damaged', 'wet/rusty', 'stock check') AS usable
  FROM product_snapshots WHERE StockCode IS NOT NULL
), staged AS (
  SELECT 'raw' AS stage, code, ingestion_date, price FROM rows
  UNION ALL SELECT 'described', code, ingestion_date, price FROM rows WHERE described
  UNION ALL SELECT 'usable', code, ingestion_date, price FROM rows WHERE usable
)
SELECT stage, CAST(prices AS BIGINT) AS prices, CAST(count(*) AS BIGINT) AS pairs
FROM (SELECT stage, code, ingestion_date, count(DISTINCT price) AS prices FROM staged
      GROUP BY stage, code, ingestion_date)
GROUP BY stage, prices
