-- uses: dim_users
SELECT coalesce(lake.user_id, shop.user_id::VARCHAR) AS user_id,
       CASE WHEN shop.user_id IS NULL THEN 'only_in_lake' WHEN lake.user_id IS NULL THEN 'only_in_shop'
            WHEN trim(lake.email, ' ') IS DISTINCT FROM trim(lower(shop.email), ' ')
                 THEN 'email_differs' END AS difference,
       lake.email AS lake_email, shop.email AS shop_email
FROM dim_users lake FULL JOIN shop_users shop ON lake.user_id = shop.user_id::VARCHAR
WHERE difference IS NOT NULL
