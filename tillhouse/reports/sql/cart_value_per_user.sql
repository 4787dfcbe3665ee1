SELECT user_id, currency, email, count(*) AS cart_lines, sum(qty)::BIGINT AS units,
       sum(qty * price::DECIMAL(38, 2)) AS cart_value, count(*) FILTER (qty IS NULL OR price IS NULL) AS unpriced_lines
FROM shop_carts JOIN shop_products USING (product_id) JOIN shop_users USING (user_id)
GROUP BY ALL
