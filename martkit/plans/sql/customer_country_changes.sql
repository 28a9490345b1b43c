SELECT customer_id, CAST(count(*) AS BIGINT) AS versions,
       arg_min_null(country, valid_from) AS first_country,
       max(country) FILTER (WHERE is_current) AS current_country,
       max(valid_from) FILTER (WHERE is_current) AS changed_on
FROM dim_customer WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2
