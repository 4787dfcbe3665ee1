-- uses: silver_products
SELECT product_id, title, price, image_url, category, rating_average FROM silver_products
