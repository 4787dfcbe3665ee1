-- uses: land_order_stream, export_users_to_raw, crawl_products_to_raw, track_prices_to_raw
WITH prices AS (
    SELECT vendor, vendor_product_id, observed_at,
           try_cast(regexp_extract(price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price
    FROM track_prices_to_raw raw
    -- Bronze reads these files line by line, so it quarantines a record with a line break in a field.
    WHERE NOT contains(concat(vendor, vendor_product_id, raw.price), chr(10))
), bronze AS (
    SELECT 'orders' AS table_name, order_id AS id, true AS present FROM land_order_stream
    UNION ALL SELECT 'users', user_id, true FROM export_users_to_raw
    UNION ALL SELECT 'products', vendor_product_id, true FROM crawl_products_to_raw
    UNION ALL
    SELECT 'prices', if(price > 0, to_json(vendor) || to_json(vendor_product_id) || observed_at, NULL), true FROM prices
)
SELECT table_name, count(present) AS bronze_rows, count(present) - count(id) AS rejected_rows,
       count(id) - count(DISTINCT id) AS duplicate_rows, count(DISTINCT id) AS silver_rows
FROM (VALUES ('orders'), ('users'), ('products'), ('prices')) names(table_name)
LEFT JOIN bronze USING (table_name)
GROUP BY table_name
