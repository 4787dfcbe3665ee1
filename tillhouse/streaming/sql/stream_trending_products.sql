-- uses: stream_live_orders
SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, product_id))::INTEGER AS place,
       product_id, count(*) AS orders
FROM (
    SELECT product_id, time_bucket(INTERVAL 6 HOURS, order_time) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM stream_live_orders
    WHERE product_id IS NOT NULL
)
GROUP BY period_start, product_id
QUALIFY place <= 10
