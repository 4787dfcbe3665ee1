-- uses: fact_orders, dim_users
WITH members AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM dim_users
)
SELECT cohort_month, date_diff('month', cohort_month, date_key)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention, sum(total_amount) AS revenue
FROM members JOIN fact_orders USING (user_id)
WHERE date_key >= cohort_month
GROUP BY 1, 2, 3
