-- uses: fact_orders, dim_users, dim_products
SELECT table_name, rule_name, checked_rows, checked_rows - kept AS failed_rows, checked_rows = kept AS passed
FROM (
    SELECT 'fact_orders' AS table_name, count(*) AS checked_rows,
           unnest(['order_id_uuid', 'price_range', 'quantity_range', 'time_present']) AS rule_name,
           unnest([count(*) FILTER (regexp_full_match(order_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')),
                   count(*) FILTER (price BETWEEN 10 AND 500), count(*) FILTER (quantity BETWEEN 1 AND 5),
                   count(order_time)]) AS kept
    FROM fact_orders
    UNION ALL
    SELECT 'dim_users', count(*), unnest(['email_shape', 'gender_known']),
           unnest([count(*) FILTER (regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+')),
                   count(*) FILTER (gender IN ('M', 'F'))])
    FROM dim_users
    UNION ALL
    SELECT 'dim_products', count(*), unnest(['product_id_digits', 'price_positive', 'rating_range']),
           unnest([count(*) FILTER (regexp_full_match(product_id, '[0-9]+')),
                   count(*) FILTER (isfinite(price) AND price > 0), count(*) FILTER (rating_average BETWEEN 0 AND 5)])
    FROM dim_products
)
