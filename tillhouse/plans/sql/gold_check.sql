-- uses: revenue_by_day
SELECT (row_number() OVER (ORDER BY date_key NULLS FIRST))::INTEGER AS row_no, date_key, revenue,
       (sum(orders) OVER ())::BIGINT AS total_orders
FROM revenue_by_day
QUALIFY row_no <= 5
