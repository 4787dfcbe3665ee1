-- uses: price_change
SELECT vendor, vendor_product_id, max(c.observed_at) AS observed_at, arg_max(c.price, c.observed_at) AS price,
       max(c.observed_at) FILTER (price_delta IS DISTINCT FROM 0) AS price_since,
       min(c.price) AS min_price, max(c.price) AS max_price, count(*) AS observations
FROM price_change c
GROUP BY 1, 2
