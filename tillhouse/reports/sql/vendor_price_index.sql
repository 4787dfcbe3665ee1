-- uses: silver_prices
WITH monthly AS (
    SELECT vendor, vendor_product_id, date_trunc('month', observed_at)::DATE AS month_start,
           arg_max(price, observed_at)::DOUBLE AS price
    FROM silver_prices
    GROUP BY ALL
)
SELECT *, 100 * coalesce(product(monthly_ratio) OVER (PARTITION BY vendor ORDER BY month_start), 1) AS price_index
FROM (
    SELECT now.vendor, now.month_start, count(*) AS listings, count(before.price) AS matched_listings,
           geomean(now.price / before.price) AS monthly_ratio
    FROM monthly now
    LEFT JOIN monthly before ON now.vendor = before.vendor AND now.vendor_product_id = before.vendor_product_id
                            AND now.month_start = before.month_start + INTERVAL 1 MONTH
    GROUP BY 1, 2
)
