-- uses: order_versions
SELECT load_date, count(*) AS orders, count(*) FILTER (delay IN (0, 1)) AS on_time,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS late, count(*) FILTER (delay >= 8) AS very_late,
       count(*) FILTER (delay < 0) AS future_dated, count(*) FILTER (delay IS NULL) AS undated,
       max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT min(ingest_time)::DATE AS load_date, min(ingest_time)::DATE - min(order_time)::DATE AS delay
    FROM order_versions
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
GROUP BY load_date
