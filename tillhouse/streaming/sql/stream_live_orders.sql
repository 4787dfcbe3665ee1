-- uses: message_versions
SELECT DISTINCT order_id, user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id, price, quantity, order_time,
       total_amount
FROM message_versions
WHERE order_time BETWEEN broker_time - INTERVAL 24 HOURS AND broker_time
