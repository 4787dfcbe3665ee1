-- uses: stream_live_orders, silver_products
SELECT date_trunc('hour', order_time) AS hour_start, coalesce(vendor, 'Unknown') AS vendor, count(*) AS orders,
       sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
FROM stream_live_orders LEFT JOIN silver_products USING (product_id)
GROUP BY 1, 2
