-- uses: silver_products
SELECT (SELECT greatest(max(product_id), 0) FROM shop_products) + row_number()
       OVER (ORDER BY s.product_id) AS product_id,
       vendor, s.product_id AS vendor_product_id, title, category, try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
       TIMESTAMP '2026-01-29' AS created_at
FROM silver_products s
WHERE vendor IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.vendor = s.vendor AND p.vendor_product_id = s.product_id)
