-- The cleaned order of every message that has an order id.
-- uses: decoded_messages
SELECT *, try_cast(price::DECIMAL(38, 2) * quantity AS DECIMAL(18, 2)) AS total_amount
FROM (
    SELECT broker_time, order_id, user_id, product_id,
           try_cast(regexp_extract(price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price,
           try_cast(quantity AS INTEGER) AS quantity,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(created_at AS TIMESTAMP)
                WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END AS order_time
    FROM decoded_messages
    WHERE order_id IS NOT NULL
)
