-- uses: stream_live_orders
SELECT cart_id, c.user_id, c.product_id, added_at, order_id, order_time
FROM shop_carts c
JOIN stream_live_orders o ON o.user_id = c.user_id::VARCHAR AND o.product_id = c.product_id::VARCHAR
                         AND order_time BETWEEN added_at AND added_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY order_time, order_id) = 1
