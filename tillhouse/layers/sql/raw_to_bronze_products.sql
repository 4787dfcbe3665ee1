-- uses: raw_json_records
SELECT record ->> 'vendor' AS vendor, record ->> 'vendor_product_id' AS vendor_product_id, record ->> 'title' AS title,
       try_cast(regexp_extract(record ->> 'price', '^[\d.eE+-]+$') AS DOUBLE) AS price,
       try_cast(regexp_extract(record ->> 'original_price', '^[\d.eE+-]+$') AS DOUBLE) AS original_price,
       try_cast(regexp_extract(record ->> 'rating_average', '^[\d.eE+-]+$') AS DOUBLE) AS rating_average,
       try_cast(regexp_extract(record ->> 'review_count', '^[+-]?\d+$') AS BIGINT) AS review_count,
       record ->> 'image_url' AS image_url, file_path AS source_file, data_source
FROM raw_json_records
WHERE data_source = 'products' AND record IS NOT NULL
