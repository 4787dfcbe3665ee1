-- uses: order_versions
SELECT order_id, source_file, ingest_time, reason, if(reason = 'null_order_id', 'rejected', 'warned') AS severity,
       raw_value
FROM (
    SELECT *,
           unnest(['null_order_id', 'null_user_id', 'null_product_id', 'bad_price', 'bad_quantity', 'bad_time'])
           AS reason,
           unnest([order_id IS NULL, user_id IS NULL, product_id IS NULL, price IS NULL, quantity IS NULL,
                   order_time IS NULL]) AS applies,
           unnest([NULL, NULL, NULL, raw_price, raw_quantity::VARCHAR, created_at]) AS raw_value
    FROM order_versions
)
WHERE applies
