-- uses: message_versions
SELECT order_id, user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id, order_time::DATE AS date_key,
       order_time,
       quantity, price, total_amount
FROM message_versions v
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_time DESC, price DESC, quantity DESC, v.user_id DESC, v.product_id DESC) = 1
