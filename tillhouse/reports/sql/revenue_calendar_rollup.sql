-- uses: fact_orders, dim_date
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END
           AS grain,
       year, quarter, month, count(*) AS orders, sum(total_amount) AS revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value, count(DISTINCT user_id) AS buyers
FROM fact_orders JOIN dim_date USING (date_key)
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
