-- uses: fact_orders, dim_date
SELECT date_key, revenue, sum(revenue) OVER (ORDER BY date_key ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY year ORDER BY date_key) AS revenue_ytd,
       lag(revenue, 364) OVER (ORDER BY date_key) AS revenue_last_year,
       CASE WHEN revenue_last_year > 0 THEN revenue::DOUBLE / revenue_last_year::DOUBLE - 1 END AS growth
FROM (SELECT date_key, year, coalesce(sum(total_amount), 0) AS revenue
      FROM dim_date LEFT JOIN fact_orders USING (date_key) GROUP BY ALL)
