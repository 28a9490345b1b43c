WITH q AS (
  SELECT Quantity AS raw,
         CASE WHEN regexp_full_match(Quantity, ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS v
  FROM order_lines
), p AS (
  SELECT UnitPrice AS raw,
         CASE WHEN regexp_full_match(trim(UnitPrice, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(UnitPrice, ' ') AS DOUBLE) END AS v
  FROM product_snapshots
)
SELECT 'order_lines' AS table_name, 'Quantity' AS column_name, CAST(min(v) AS DOUBLE) AS min_value,
       CAST(max(v) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE v <= 0) AS BIGINT) AS non_positive,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS missing
FROM q
UNION ALL
SELECT 'product_snapshots', 'UnitPrice', min(v), max(v), count(*) FILTER (WHERE v <= 0),
       count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL), count(*) FILTER (WHERE raw IS NULL)
FROM p
