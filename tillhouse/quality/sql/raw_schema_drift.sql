-- uses: raw_json_records
SELECT data_source, field_name,
       CASE json_type(record, '$."' || field_name || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' ELSE 'null' END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS files, min(modified_at) AS first_seen,
       CASE data_source
            WHEN 'order_events'
                 THEN field_name IN ('order_id', 'user_id', 'product_id', 'price', 'quantity', 'created_at')
            WHEN 'users'
                 THEN field_name IN ('user_id', 'name', 'username', 'email', 'phone', 'gender', 'address', 'job',
                                             'created_at')
            ELSE field_name IN ('vendor', 'vendor_product_id', 'title', 'price', 'original_price', 'rating_average',
                                'review_count', 'image_url') END AS is_declared
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM raw_json_records)
GROUP BY 1, 2, 3
