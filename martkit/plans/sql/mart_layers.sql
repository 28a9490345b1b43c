-- Reference definitions of the mart layers, written in portable SQL for
-- DuckDB over the three raw feeds (customer_snapshots, product_snapshots,
-- order_lines).  This file is a list of common table expressions; a report
-- query is appended after it (see martkit.plans.reference_sql).
typed_orders AS (
  SELECT trim(InvoiceNo, ' ') AS InvoiceNo,
         upper(trim(StockCode, ' ')) AS StockCode,
         CASE WHEN regexp_full_match(Quantity, ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
         trim(CustomerID, ' ') AS CustomerID,
         ingestion_date, CAST(ingestion_hour AS INTEGER) AS ingestion_hour
  FROM order_lines
),
silver_orders AS (
  SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID, ingestion_date, ingestion_hour,
         starts_with(InvoiceNo, 'C') AS is_cancellation
  FROM (SELECT *, row_number() OVER (PARTITION BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID
                                     ORDER BY ingestion_date, ingestion_hour) AS rn
        FROM typed_orders)
  WHERE rn = 1
),
silver_customers AS (
  SELECT trim(CustomerID, ' ') AS CustomerID, trim(Country, ' ') AS Country, ingestion_date
  FROM customer_snapshots
),
typed_products AS (
  SELECT upper(trim(StockCode, ' ')) AS StockCode,
         trim(Description, ' ') AS Description,
         CASE WHEN regexp_full_match(trim(UnitPrice, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(UnitPrice, ' ') AS DOUBLE) END AS UnitPrice,
         ingestion_date,
         Description AS raw_description, UnitPrice AS raw_price, StockCode AS raw_code
  FROM product_snapshots
),
silver_products AS (
  SELECT StockCode, Description, UnitPrice, ingestion_date
  FROM typed_products
  WHERE Description IS NOT NULL AND Description <> ''
    AND lower(Description) NOT IN ('check', 'damaged', 'found', 'adjustment', 'amazon',
                                   'dotcom', 'wet damaged', 'wet/rusty', 'stock check')
),
cust_states AS (
  SELECT DISTINCT CustomerID, ingestion_date, Country FROM silver_customers WHERE CustomerID IS NOT NULL
),
cust_ok AS (
  SELECT CustomerID, ingestion_date, min(Country) AS Country
  FROM cust_states GROUP BY CustomerID, ingestion_date HAVING count(*) = 1
),
cust_versions AS (
  SELECT CustomerID AS customer_id, Country AS country, ingestion_date AS valid_from
  FROM (SELECT *, lag(Country) OVER w AS prev, row_number() OVER w AS rn
        FROM cust_ok WINDOW w AS (PARTITION BY CustomerID ORDER BY ingestion_date))
  WHERE rn = 1 OR prev IS DISTINCT FROM Country
),
dim_customer AS (
  SELECT CAST(('0x' || substr(md5('V' || length(customer_id) || ':' || customer_id
                                  || 'V10:' || strftime(valid_from, '%Y-%m-%d')), 1, 15)) AS BIGINT) AS customer_key,
         customer_id, country, valid_from, valid_to, valid_to IS NULL AS is_current
  FROM (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1 AS valid_to
        FROM cust_versions)
  UNION ALL
  SELECT CAST(-1 AS BIGINT), CAST(NULL AS VARCHAR), 'Unknown', CAST(NULL AS DATE), CAST(NULL AS DATE), true
),
prod_states AS (
  SELECT DISTINCT StockCode, ingestion_date, Description, UnitPrice FROM silver_products WHERE StockCode IS NOT NULL
),
prod_ok AS (
  SELECT StockCode, ingestion_date, min(Description) AS Description, min(UnitPrice) AS UnitPrice
  FROM prod_states GROUP BY StockCode, ingestion_date HAVING count(*) = 1
),
prod_versions AS (
  SELECT StockCode AS stock_code, Description AS description, UnitPrice AS unit_price,
         ingestion_date AS valid_from
  FROM (SELECT *, lag(Description) OVER w AS prev_d, lag(UnitPrice) OVER w AS prev_p,
               row_number() OVER w AS rn
        FROM prod_ok WINDOW w AS (PARTITION BY StockCode ORDER BY ingestion_date))
  WHERE rn = 1 OR prev_d IS DISTINCT FROM Description OR prev_p IS DISTINCT FROM UnitPrice
),
dim_product AS (
  SELECT CAST(('0x' || substr(md5('V' || length(stock_code) || ':' || stock_code
                                  || 'V10:' || strftime(valid_from, '%Y-%m-%d')), 1, 15)) AS BIGINT) AS product_key,
         stock_code, description, unit_price, valid_from, valid_to, valid_to IS NULL AS is_current
  FROM (SELECT *, lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) - 1 AS valid_to
        FROM prod_versions)
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year, strftime(d, '%A') AS day_of_week
  FROM (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS d FROM silver_orders WHERE InvoiceDate IS NOT NULL)
),
fact_orders AS (
  SELECT CAST(('0x' || substr(md5(
            CASE WHEN o.InvoiceNo IS NULL THEN 'N' ELSE 'V' || length(o.InvoiceNo) || ':' || o.InvoiceNo END
         || CASE WHEN o.StockCode IS NULL THEN 'N' ELSE 'V' || length(o.StockCode) || ':' || o.StockCode END
         || CASE WHEN o.Quantity IS NULL THEN 'N'
                 ELSE 'V' || length(CAST(o.Quantity AS VARCHAR)) || ':' || CAST(o.Quantity AS VARCHAR) END
         || CASE WHEN o.InvoiceDate IS NULL THEN 'N'
                 ELSE 'V' || length(CAST(CAST(epoch(o.InvoiceDate) AS BIGINT) AS VARCHAR)) || ':'
                      || CAST(CAST(epoch(o.InvoiceDate) AS BIGINT) AS VARCHAR) END
         || CASE WHEN o.CustomerID IS NULL THEN 'N' ELSE 'V' || length(o.CustomerID) || ':' || o.CustomerID END
         ), 1, 15)) AS BIGINT) AS order_key,
         o.InvoiceNo AS invoice_no,
         COALESCE(c.customer_key, -1) AS customer_key,
         p.product_key,
         dd.date_key,
         o.Quantity AS quantity,
         p.unit_price,
         o.Quantity * p.unit_price AS revenue,
         o.is_cancellation
  FROM silver_orders o
  JOIN dim_product p ON p.is_current AND p.stock_code = o.StockCode
  LEFT JOIN dim_customer c ON c.is_current AND c.customer_id = o.CustomerID
  LEFT JOIN dim_date dd ON dd.date = CAST(o.InvoiceDate AS DATE)
)
