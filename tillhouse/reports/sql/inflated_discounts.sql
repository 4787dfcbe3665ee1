-- uses: silver_prices
WITH offers AS (
    SELECT DISTINCT vendor, vendor_product_id, ingest_time::DATE AS load_date,
           try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
           try_cast(original_price::VARCHAR AS DECIMAL(18, 2)) AS original_price
    FROM product_crawls
    WHERE vendor IS NOT NULL AND vendor_product_id IS NOT NULL
)
SELECT o.*, count(p.price) AS observations, max(p.price) AS highest_price,
       CASE WHEN observations = 0 THEN 'untracked' WHEN original_price > highest_price THEN 'inflated'
            ELSE 'supported' END AS verdict
FROM offers o
LEFT JOIN silver_prices p ON o.vendor = p.vendor AND o.vendor_product_id = p.vendor_product_id
                         AND observed_at::DATE BETWEEN load_date - 30 AND load_date - 1
WHERE o.price > 0 AND original_price > o.price
GROUP BY 1, 2, 3, 4, 5
