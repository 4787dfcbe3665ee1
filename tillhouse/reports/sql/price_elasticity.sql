-- uses: fact_orders
SELECT product_id, count(*) AS orders,
       if(count(DISTINCT quantity) = 1, 0, regr_slope(ln(quantity), ln(price))) AS elasticity,
       avg(ln(quantity)) - elasticity * avg(ln(price)) AS intercept,
       if(count(DISTINCT quantity) = 1, NULL, regr_r2(ln(quantity), ln(price))) AS r_squared
FROM fact_orders
WHERE product_id IS NOT NULL AND price BETWEEN 10 AND 500 AND quantity BETWEEN 1 AND 5
GROUP BY product_id
HAVING count(*) >= 10 AND count(DISTINCT price) > 1
