-- uses: fact_orders
SELECT date_key, count(*) AS orders, sum(total_amount) AS revenue FROM fact_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
