WITH l AS (
  SELECT coalesce(starts_with(trim(InvoiceNo, ' '), 'C'), false) AS canc,
         CASE WHEN regexp_full_match(Quantity, ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS q
  FROM order_lines
)
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE canc) AS BIGINT) AS cancellation_lines,
       CAST(count(*) FILTER (WHERE q < 0) AS BIGINT) AS negative_lines,
       CAST(count(*) FILTER (WHERE canc AND q < 0) AS BIGINT) AS negative_cancellations,
       CAST(count(*) FILTER (WHERE NOT canc AND q < 0) AS BIGINT) AS negative_other,
       CAST(count(*) FILTER (WHERE canc AND q > 0) AS BIGINT) AS positive_cancellations
FROM l
