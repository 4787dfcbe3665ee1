-- uses: fact_orders, dim_products
SELECT product_id, orders, revenue, CASE WHEN revenue > 0 THEN running::DOUBLE / earned::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'none' WHEN (running - revenue) * 100 < earned * 80 THEN 'A'
            WHEN (running - revenue) * 100 < earned * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS running, sum(greatest(revenue, 0))
           OVER () AS earned
    FROM (SELECT product_id, count(order_id) AS orders, coalesce(sum(total_amount), 0) AS revenue
          FROM dim_products LEFT JOIN fact_orders USING (product_id) GROUP BY ALL)
)
