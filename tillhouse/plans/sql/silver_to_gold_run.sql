-- uses: dim_date, dim_products, dim_users, fact_orders
SELECT 'dim_date' AS table_name, count(*) AS row_count,
       min(date_key)::VARCHAR AS min_key, max(date_key)::VARCHAR AS max_key
FROM dim_date
UNION ALL SELECT 'dim_products', count(*), min(product_id), max(product_id) FROM dim_products
UNION ALL SELECT 'dim_users', count(*), min(user_id), max(user_id) FROM dim_users
UNION ALL SELECT 'fact_orders', count(*), min(order_id), max(order_id) FROM fact_orders
