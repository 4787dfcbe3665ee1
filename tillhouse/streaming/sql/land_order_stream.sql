-- uses: decoded_messages
SELECT broker_time::DATE AS landing_date, order_id, user_id, product_id, price, quantity, created_at
FROM decoded_messages
WHERE is_valid
