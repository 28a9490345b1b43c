WITH months AS (
SELECT p.stock_code, date_trunc('month', o.InvoiceDate) AS month, sum(o.Quantity) AS units,
       round(CAST(sum(CAST(o.Quantity * p.unit_price AS DECIMAL(38, 6))) AS DOUBLE) / sum(o.Quantity), 4) AS price
FROM silver_orders o
JOIN dim_product p ON p.stock_code = o.StockCode
  AND p.valid_from <= CAST(o.InvoiceDate AS DATE)
  AND (p.valid_to IS NULL OR CAST(o.InvoiceDate AS DATE) <= p.valid_to)
WHERE NOT o.is_cancellation AND o.Quantity > 0 AND p.unit_price > 0
GROUP BY p.stock_code, month
)
SELECT stock_code, CAST(count(*) AS BIGINT) AS months, round(regr_slope(ln(units), ln(price)), 4) AS elasticity,
       CASE WHEN min(units) < max(units) THEN round(regr_r2(ln(units), ln(price)), 4) END AS r_squared
FROM months WHERE price > 0
GROUP BY stock_code
HAVING count(*) >= 3 AND min(price) < max(price)
