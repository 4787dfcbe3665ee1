-- uses: order_versions, raw_to_bronze_orders, raw_to_bronze_users, raw_to_bronze_products, dim_date
WITH versions AS (
    SELECT order_id, user_id, product_id, price, quantity, order_time FROM order_versions
    UNION ALL
    SELECT order_id, user_id, product_id,
           try_cast(regexp_extract(price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1) AS DECIMAL(18, 2)),
           try_cast(quantity AS INTEGER),
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(created_at AS TIMESTAMP)
                WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END
    FROM raw_to_bronze_orders
), survivors AS (
    SELECT * FROM versions
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_time DESC, price DESC, quantity DESC, user_id DESC, product_id DESC) = 1
), users(id) AS (
    SELECT user_id FROM user_snapshots UNION SELECT user_id FROM raw_to_bronze_users
), products(id) AS (
    SELECT vendor_product_id FROM product_crawls UNION SELECT vendor_product_id FROM raw_to_bronze_products
)
SELECT order_time::DATE AS date_key, count(*) AS orders,
       sum(try_cast(price::DECIMAL(38, 2) * quantity AS DECIMAL(18, 2))) AS revenue,
       count(users.id) AS known_user_orders, count(products.id) AS known_product_orders,
       count(dim_date.date_key) > 0 AS in_calendar
FROM survivors
LEFT JOIN users ON user_id::VARCHAR = users.id
LEFT JOIN products ON product_id::VARCHAR = products.id
LEFT JOIN dim_date ON order_time::DATE = dim_date.date_key
GROUP BY 1
