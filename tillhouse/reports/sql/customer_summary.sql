-- uses: fact_orders, dim_users, dim_date
WITH facts AS (SELECT * FROM fact_orders SEMI JOIN dim_date USING (date_key)),
favourites AS (
    SELECT user_id, product_id AS favourite
    FROM facts
    WHERE product_id IS NOT NULL
    GROUP BY user_id, product_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT user_id, count(order_id) AS orders, coalesce(sum(total_amount), 0) AS revenue,
       count(DISTINCT date_key) AS order_days, count(DISTINCT product_id) AS products,
       min(order_time) AS first_order, max(order_time) AS last_order,
       CASE WHEN order_days > 1 THEN (max(date_key) - min(date_key)) / (order_days - 1) END AS avg_gap_days,
       any_value(favourite) AS favourite_product
FROM dim_users LEFT JOIN facts USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id
