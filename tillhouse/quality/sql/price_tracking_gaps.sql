-- uses: fact_orders, silver_prices, dim_date
WITH seen AS (SELECT DISTINCT vendor_product_id, observed_at::DATE AS seen_on FROM silver_prices)
SELECT product_id, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue,
       count(*) FILTER (untracked) AS untracked_orders,
       coalesce(sum(total_amount) FILTER (untracked), 0) AS untracked_revenue,
       (SELECT max(seen_on) FROM seen WHERE vendor_product_id = product_id) AS last_tracked
FROM (
    SELECT *, NOT EXISTS (SELECT 1 FROM seen
                          WHERE vendor_product_id = product_id
                            AND seen_on BETWEEN date_key - 6 AND date_key) AS untracked
    FROM fact_orders JOIN dim_date USING (date_key)
    WHERE product_id IS NOT NULL
)
GROUP BY product_id
HAVING untracked_orders > 0
