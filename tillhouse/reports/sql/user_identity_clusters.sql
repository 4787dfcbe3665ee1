-- uses: dim_users
WITH RECURSIVE contacts AS (
    SELECT user_id, trim(email, ' ') AS contact FROM dim_users WHERE contains(email, '@')
    UNION ALL
    SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM dim_users WHERE length(contact) >= 7
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY contact) AS hub FROM contacts
), links(here, there) AS (
    SELECT user_id, hub FROM spokes UNION ALL SELECT hub, user_id FROM spokes
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM dim_users
    UNION
    SELECT there, origin FROM reached JOIN links ON user_id = here WHERE origin < there
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY user_id
