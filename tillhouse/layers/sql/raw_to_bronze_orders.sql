-- uses: raw_json_records
SELECT record ->> 'order_id' AS order_id,
       try_cast(regexp_extract(record ->> 'user_id', '^[+-]?\d+$') AS BIGINT) AS user_id,
       try_cast(regexp_extract(record ->> 'product_id', '^[+-]?\d+$') AS BIGINT) AS product_id,
       record ->> 'price' AS price,
       try_cast(regexp_extract(record ->> 'quantity', '^[+-]?\d+$') AS BIGINT) AS quantity,
       record ->> 'created_at' AS created_at,
       file_path AS source_file, data_source
FROM raw_json_records
WHERE data_source = 'order_events' AND record IS NOT NULL
