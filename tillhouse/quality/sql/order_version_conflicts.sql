-- uses: order_versions, fact_orders
SELECT order_id, count(*) AS bronze_rows,
       count(DISTINCT (v.user_id, v.product_id, v.price, v.quantity, v.order_time)) AS versions,
       count(DISTINCT source_file) AS files, min(v.total_amount) AS min_amount, max(v.total_amount) AS max_amount,
       any_value(f.total_amount) AS kept_amount
FROM order_versions v JOIN fact_orders f USING (order_id)
GROUP BY order_id
HAVING versions > 1
