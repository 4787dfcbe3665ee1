-- uses: search_items
SELECT strftime(run_at, '%Y-%m-%dT%H%M%SZ') AS run_stamp, vendor,
       item ->> 'id' AS vendor_product_id, item ->> 'name' AS title,
       try_cast(regexp_extract(item ->> 'price', '^[\d.eE+-]+$') AS DOUBLE) AS price,
       try_cast(regexp_extract(item ->> 'original_price', '^[\d.eE+-]+$') AS DOUBLE) AS original_price,
       try_cast(regexp_extract(item ->> 'rating_average', '^[\d.eE+-]+$') AS DOUBLE) AS rating_average,
       try_cast(regexp_extract(item ->> 'review_count', '^[+-]?\d+$') AS BIGINT) AS review_count,
       item ->> 'thumbnail_url' AS image_url
FROM search_items
