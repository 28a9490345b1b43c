WITH v AS (
  SELECT stock_code, description, unit_price, valid_from,
         lag(unit_price) OVER (PARTITION BY stock_code ORDER BY valid_from) AS previous_unit_price,
         lag(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) AS prev_from
  FROM dim_product
), bounds AS (
  SELECT CAST(date_trunc('month', CAST((SELECT max(ingestion_date) FROM product_snapshots) + INTERVAL 1 MONTH AS DATE)) AS DATE) AS this_month
)
SELECT stock_code, description, previous_unit_price, unit_price,
       round(previous_unit_price - unit_price, 2) AS price_drop, valid_from
FROM v, bounds
WHERE prev_from IS NOT NULL AND prev_from <> valid_from
  AND round(previous_unit_price - unit_price, 2) > 0
  AND valid_from >= CAST(this_month - INTERVAL 1 MONTH AS DATE) AND valid_from < this_month
ORDER BY price_drop DESC, stock_code ASC, valid_from ASC
LIMIT 3
