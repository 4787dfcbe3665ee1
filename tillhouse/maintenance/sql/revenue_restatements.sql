-- uses: revenue_by_day, merge_orders_increment
WITH restated AS (
    SELECT order_date AS date_key, count(*) AS orders,
           sum(try_cast(price::DECIMAL(38, 2) * quantity AS DECIMAL(18, 2))) AS revenue
    FROM merge_orders_increment
    GROUP BY ALL
)
SELECT coalesce(o.date_key, n.date_key) AS date_key, coalesce(o.orders, 0) AS old_orders,
       coalesce(n.orders, 0) AS new_orders, coalesce(o.revenue, 0) AS old_revenue,
       coalesce(n.revenue, 0) AS new_revenue, new_revenue - old_revenue AS revenue_change
FROM revenue_by_day o FULL JOIN restated n ON o.date_key IS NOT DISTINCT FROM n.date_key
WHERE old_orders <> new_orders OR old_revenue <> new_revenue
