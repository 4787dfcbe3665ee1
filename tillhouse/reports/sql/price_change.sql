-- uses: silver_prices
SELECT *, lag(observed_at) OVER listing AS previous_at, lag(price) OVER listing AS previous_price,
       (price - previous_price)::DECIMAL(18, 2) AS price_delta,
       price_delta::DOUBLE / previous_price::DOUBLE AS change_ratio
FROM silver_prices
WINDOW listing AS (PARTITION BY vendor, vendor_product_id ORDER BY observed_at)
