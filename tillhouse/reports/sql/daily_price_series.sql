-- uses: silver_prices
WITH observed AS (
    SELECT vendor, vendor_product_id, observed_at::DATE AS day, count(*) AS seen, min(price) AS low, max(price) AS high,
           arg_max(price, observed_at) AS close_price
    FROM silver_prices
    GROUP BY ALL
), days AS (
    SELECT vendor, vendor_product_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date_key
    FROM observed
    GROUP BY 1, 2
)
SELECT days.*, if(day = date_key, seen, 0) AS observations, if(day = date_key, low, NULL) AS low_price,
       if(day = date_key, high, NULL) AS high_price, close_price, (date_key - day)::INTEGER AS days_stale
FROM days ASOF JOIN observed o
     ON days.vendor = o.vendor AND days.vendor_product_id = o.vendor_product_id AND date_key >= day
