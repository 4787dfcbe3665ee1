-- uses: fact_orders, dim_date
SELECT date_key, day(date_key)::INTEGER AS day, month(date_key)::INTEGER AS month, year(date_key)::INTEGER AS year,
       quarter(date_key)::INTEGER AS quarter, (dayofweek(date_key) + 1)::INTEGER AS day_of_week,
       strftime(date_key, '%a') AS day_name, strftime(date_key, '%b') AS month_name,
       count(dim_date.year) > 0 AS in_calendar, count(order_id) AS orders
FROM dim_date FULL JOIN fact_orders USING (date_key)
WHERE date_key IS NOT NULL
GROUP BY date_key
