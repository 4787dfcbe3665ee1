-- uses: fact_orders, dim_users, dim_products, dim_date
SELECT dimension, missing_key, count(*) AS orders, sum(total_amount) AS revenue
FROM (
    SELECT 'dim_users' AS dimension, user_id AS missing_key, total_amount
           FROM fact_orders ANTI JOIN dim_users USING (user_id)
    UNION ALL
    SELECT 'dim_products', product_id, total_amount FROM fact_orders ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT 'dim_date', date_key::VARCHAR, total_amount FROM fact_orders ANTI JOIN dim_date USING (date_key)
)
GROUP BY ALL
