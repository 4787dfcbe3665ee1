-- uses: fact_orders, silver_products, dim_date
SELECT vendor, year, count(*) AS orders, sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM fact_orders LEFT JOIN silver_products USING (product_id) LEFT JOIN dim_date USING (date_key)
GROUP BY ALL
