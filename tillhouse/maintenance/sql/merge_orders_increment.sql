-- A full rebuild from both inputs, compared with silver as it was.
-- uses: order_versions, message_versions, silver_orders
WITH merged AS (
    SELECT order_id, user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id, price, quantity, order_time,
           order_time::DATE AS order_date
    FROM (SELECT * FROM order_versions WHERE order_id IS NOT NULL UNION ALL BY NAME SELECT * FROM message_versions) v
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_time DESC, price DESC, quantity DESC, v.user_id DESC, v.product_id DESC) = 1
)
SELECT merged.*,
       CASE WHEN stored.order_id IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged LEFT JOIN silver_orders stored ON merged.order_id = stored.order_id
