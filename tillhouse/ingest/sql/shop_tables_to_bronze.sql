SELECT 'shop_carts' AS table_name, count(*) AS row_count, min(cart_id) AS min_id, max(cart_id) AS max_id,
       max(added_at) AS latest_at,
       count(*) FILTER (c.user_id IS NULL OR c.product_id IS NULL) AS null_references,
       count(*) FILTER (c.user_id IS DISTINCT FROM u.user_id OR c.product_id IS DISTINCT FROM p.product_id)
           AS broken_references
FROM shop_carts c
LEFT JOIN shop_users u ON c.user_id = u.user_id
LEFT JOIN shop_products p ON c.product_id = p.product_id
UNION ALL SELECT 'shop_users', count(*), min(user_id), max(user_id), max(created_at), 0, 0 FROM shop_users
UNION ALL SELECT 'shop_products', count(*), min(product_id), max(product_id), max(created_at), 0, 0 FROM shop_products
