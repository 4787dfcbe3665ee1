-- uses: order_versions
SELECT order_id, user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id, price, quantity, order_time,
       order_time::DATE AS order_date
FROM order_versions v
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_time DESC, price DESC, quantity DESC, v.user_id DESC, v.product_id DESC) = 1
