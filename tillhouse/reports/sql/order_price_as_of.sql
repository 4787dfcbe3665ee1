-- uses: fact_orders, silver_prices
WITH tracked AS (
    SELECT vendor_product_id, observed_at AS tracked_at, min(price) AS tracked_price FROM silver_prices GROUP BY ALL
), matches AS (
    SELECT order_id, tracked_at, tracked_price
    FROM (SELECT * FROM fact_orders WHERE order_time IS NOT NULL)
    ASOF JOIN tracked ON product_id = vendor_product_id AND order_time >= tracked_at
)
SELECT order_id, product_id, order_time, price, tracked_at, tracked_price,
       price::DECIMAL(38, 2) - tracked_price AS price_gap
FROM fact_orders LEFT JOIN matches USING (order_id)
