SELECT table_name, count(present) AS bronze_rows, count(present) - count(id) AS rejected_rows,
       count(id) - count(DISTINCT id) AS duplicate_rows, count(DISTINCT id) AS silver_rows
FROM (VALUES ('orders'), ('users'), ('products')) names(table_name)
LEFT JOIN (
    SELECT 'orders' AS table_name, order_id AS id, true AS present FROM order_events
    UNION ALL SELECT 'users', user_id, true FROM user_snapshots
    UNION ALL SELECT 'products', vendor_product_id, true FROM product_crawls
) USING (table_name)
GROUP BY table_name
