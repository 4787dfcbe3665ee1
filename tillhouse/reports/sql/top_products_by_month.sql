-- uses: fact_orders, dim_products
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, title, units, revenue,
       revenue::DOUBLE / nullif(greatest(sum(revenue) OVER (PARTITION BY month_start), 0), 0)::DOUBLE AS revenue_share
FROM (
    SELECT date_trunc('month', date_key)::DATE AS month_start, product_id, sum(quantity)::BIGINT AS units,
           sum(total_amount) AS revenue
    FROM fact_orders
    WHERE date_key IS NOT NULL AND product_id IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
) LEFT JOIN dim_products USING (product_id)
QUALIFY place <= 10
