-- Every bronze order row with its cleaned values, and the raw ones beside them.
SELECT *, try_cast(price::DECIMAL(38, 2) * quantity AS DECIMAL(18, 2)) AS total_amount
FROM (
    SELECT order_id, user_id, product_id, ingest_time, source_file,
           raw.price AS raw_price, raw.quantity AS raw_quantity, created_at,
           try_cast(regexp_extract(raw.price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price,
           try_cast(raw.quantity AS INTEGER) AS quantity,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(created_at AS TIMESTAMP)
                WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END AS order_time
    FROM order_events raw
)
