-- uses: stream_live_orders
SELECT user_id, min(order_time) AS session_start, max(order_time) AS session_end, count(*) AS orders,
       count(DISTINCT product_id) AS products, sum(total_amount) AS revenue
FROM (
    SELECT *, count(*) FILTER (order_time > before + INTERVAL 30 MINUTES)
           OVER (PARTITION BY user_id ORDER BY order_time)
                  AS session_no
    FROM (SELECT *, lag(order_time) OVER (PARTITION BY user_id ORDER BY order_time) AS before
          FROM stream_live_orders WHERE user_id IS NOT NULL)
)
GROUP BY user_id, session_no
