-- uses: fact_orders, dim_users_history
SELECT order_id, f.user_id, order_time, total_amount, version_no, address, job
FROM fact_orders f
LEFT JOIN dim_users_history h
       ON f.user_id = h.user_id AND valid_from <= order_time AND coalesce(valid_to, 'infinity') > order_time
