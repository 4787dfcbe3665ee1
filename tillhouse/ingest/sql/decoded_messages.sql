-- Every row of the topic, redeliveries included, with its order fields.
SELECT partition_id, msg_offset, broker_time, record IS NOT NULL AS is_valid,
       record ->> 'order_id' AS order_id,
       try_cast(regexp_extract(record ->> 'user_id', '^[+-]?\d+$') AS BIGINT) AS user_id,
       try_cast(regexp_extract(record ->> 'product_id', '^[+-]?\d+$') AS BIGINT) AS product_id,
       record ->> 'price' AS price,
       try_cast(regexp_extract(record ->> 'quantity', '^[+-]?\d+$') AS BIGINT) AS quantity,
       record ->> 'created_at' AS created_at
FROM (SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS record
      FROM order_messages)
