-- Every identified user snapshot, cleaned, and ranked among the user's rows from the most preferred.
SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY ingest_time DESC, source_file DESC, username DESC, name DESC, email DESC, phone DESC, address DESC,
             gender DESC, job DESC, created_at DESC) AS preference
FROM (
    SELECT user_id, username, name, lower(email) AS email, phone, address, gender, job, ingest_time, source_file,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(created_at AS TIMESTAMP)
                WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END AS created_at
    FROM user_snapshots
    WHERE user_id IS NOT NULL
)
