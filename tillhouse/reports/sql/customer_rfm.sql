-- uses: fact_orders, dim_date
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT user_id, (DATE '2026-01-01' - max(date_key))::INTEGER AS recency_days, count(*) AS frequency,
           coalesce(sum(total_amount), 0) AS monetary
    FROM fact_orders JOIN dim_date USING (date_key)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
