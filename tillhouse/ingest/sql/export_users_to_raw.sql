SELECT user_id::VARCHAR AS user_id, name, email, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at,
       '2026-01-29T000000Z' AS run_stamp
FROM shop_users
