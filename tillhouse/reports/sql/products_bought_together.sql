-- uses: fact_orders
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT user_id, date_key, product_id FROM fact_orders
          WHERE user_id IS NOT NULL AND date_key IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.support AS baskets_a, b.support AS baskets_b, baskets / a.support AS confidence_ab,
       baskets / b.support AS confidence_ba,
       baskets * (SELECT count(DISTINCT (user_id, date_key)) FROM entries) / (a.support * b.support) AS lift
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.date_key = b.date_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
