-- uses: fact_orders
SELECT date_trunc('month', added_at)::DATE AS month_start, category, count(*) AS cart_lines,
       count(ordered_at) AS converted, cart_lines - converted AS abandoned, converted / cart_lines AS conversion_rate,
       avg((epoch_us(ordered_at) - epoch_us(added_at)) / 3600e6) AS avg_hours_to_order
FROM (
    SELECT *, (SELECT min(order_time) FROM fact_orders f
               WHERE f.user_id = c.user_id::VARCHAR AND f.product_id = c.product_id::VARCHAR
                 AND order_time BETWEEN added_at AND added_at + INTERVAL 168 HOURS) AS ordered_at
    FROM shop_carts c
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND added_at IS NOT NULL
) LEFT JOIN shop_products USING (product_id)
GROUP BY 1, 2
