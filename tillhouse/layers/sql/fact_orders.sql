-- uses: silver_orders
SELECT order_id, user_id, product_id, order_date AS date_key, order_time, quantity, price,
       try_cast(price::DECIMAL(38, 2) * quantity AS DECIMAL(18, 2)) AS total_amount
FROM silver_orders
