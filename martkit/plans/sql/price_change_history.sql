SELECT stock_code, description, previous_unit_price, unit_price,
       round(previous_unit_price - unit_price, 2) AS price_drop, valid_from
FROM (SELECT *, lag(unit_price) OVER w AS previous_unit_price, row_number() OVER w AS rn
      FROM dim_product WINDOW w AS (PARTITION BY stock_code ORDER BY valid_from))
WHERE rn > 1
