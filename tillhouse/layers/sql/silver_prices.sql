SELECT vendor, vendor_product_id, observed_at, max(price) AS price
FROM (
    SELECT vendor, vendor_product_id,
           CASE WHEN regexp_full_match(observed_at, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(observed_at AS TIMESTAMP)
                WHEN regexp_full_match(observed_at, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(observed_at AS TIMESTAMPTZ))) END AS observed_at,
           try_cast(regexp_extract(price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price
    FROM price_history
)
WHERE vendor IS NOT NULL AND vendor_product_id IS NOT NULL AND observed_at IS NOT NULL AND price > 0
GROUP BY ALL
