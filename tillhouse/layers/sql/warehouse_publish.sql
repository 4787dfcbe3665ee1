-- uses: fact_orders, dim_products, dim_users
SELECT date_trunc('month', date_key)::DATE AS month_start, count(*) AS orders,
       count(DISTINCT p.product_id) AS products, count(DISTINCT u.user_id) AS buyers, sum(total_amount) AS revenue
FROM fact_orders f
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN dim_users u ON f.user_id = u.user_id
GROUP BY ALL
