SELECT d::DATE AS date_key, day(d)::INTEGER AS day, month(d)::INTEGER AS month, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, (dayofweek(d) + 1)::INTEGER AS day_of_week,
       strftime(d, '%a') AS day_name, strftime(d, '%b') AS month_name
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) days(d)
