WITH sightings AS (
    SELECT vendor_product_id AS product_id, vendor, title, price, original_price, ingest_time
    FROM product_crawls
    WHERE vendor_product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_product_id, ingest_time
        ORDER BY source_file DESC, title DESC, price DESC, original_price DESC, rating_average DESC,
                 review_count DESC, vendor DESC, image_url DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY row(vendor, title, price, original_price) IS DISTINCT FROM
            lag(row(vendor, title, price, original_price)) OVER (PARTITION BY product_id ORDER BY ingest_time)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version_no, vendor, title, price, original_price,
       ingest_time AS valid_from, lead(ingest_time) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY ingest_time)
