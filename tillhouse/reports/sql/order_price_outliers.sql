-- uses: fact_orders
WITH priced AS (SELECT * FROM fact_orders WHERE product_id IS NOT NULL AND price > 0),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS product_orders
    FROM priced
    GROUP BY product_id
)
SELECT order_id, product_id, price, median_price, product_orders, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE product_orders >= 5 AND greatest(price, median_price) >= 5 * least(price, median_price)::DECIMAL(38, 2)
