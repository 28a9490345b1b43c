WITH v AS (
  SELECT 'dim_customer' AS dimension, customer_id AS business_key, valid_from, valid_to
  FROM dim_customer WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
  UNION ALL
  SELECT 'dim_product', stock_code, valid_from, valid_to
  FROM dim_product WHERE stock_code IS NOT NULL AND valid_from IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dimension, business_key
                               ORDER BY valid_from, valid_to NULLS LAST) AS rk
  FROM v
)
SELECT a.dimension, a.business_key, a.valid_from, a.valid_to,
       b.valid_from AS other_valid_from, b.valid_to AS other_valid_to
FROM r a JOIN r b ON a.dimension = b.dimension AND a.business_key = b.business_key AND a.rk < b.rk
WHERE b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
  AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31')
