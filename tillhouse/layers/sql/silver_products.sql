SELECT vendor_product_id AS product_id, title, price, original_price, rating_average,
       review_count::DOUBLE AS review_count, vendor, image_url, 'Unknown' AS category
FROM product_crawls
WHERE vendor_product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_product_id
    ORDER BY ingest_time DESC, source_file DESC, title DESC, price DESC, original_price DESC, rating_average DESC,
             review_count DESC, vendor DESC, image_url DESC) = 1
