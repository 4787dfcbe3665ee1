-- uses: fact_orders, dim_users, dim_date
SELECT gender, job, day_name, count(*) AS orders, sum(total_amount) AS revenue, count(DISTINCT user_id) AS buyers
FROM (
    SELECT coalesce(gender, 'Unknown') AS gender, coalesce(job, 'Unknown') AS job,
           coalesce(day_name, 'Unknown') AS day_name, user_id, total_amount
    FROM fact_orders LEFT JOIN dim_users USING (user_id) LEFT JOIN dim_date USING (date_key)
)
GROUP BY CUBE (gender, job, day_name)
HAVING count(*) > 0
