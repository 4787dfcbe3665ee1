-- uses: dim_products, crawl_products_to_raw
WITH newest AS (
    SELECT vendor_product_id AS product_id, title, price, image_url, 'Unknown' AS category, rating_average
    FROM crawl_products_to_raw
    WHERE vendor_product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_product_id
        ORDER BY run_stamp DESC, title DESC, price DESC, image_url DESC, rating_average DESC) = 1
)
SELECT newest.*,
       CASE WHEN stored.product_id IS NULL THEN 'inserted' WHEN newest IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM newest LEFT JOIN dim_products stored ON newest.product_id = stored.product_id
UNION ALL
SELECT *, 'unchanged' FROM dim_products WHERE product_id NOT IN (SELECT product_id FROM newest)
