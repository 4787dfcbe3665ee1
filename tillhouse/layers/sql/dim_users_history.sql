-- uses: user_versions
SELECT user_id, (row_number() OVER history)::INTEGER AS version_no, email, phone, address, job,
       ingest_time AS valid_from, lead(ingest_time) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM (SELECT * FROM user_versions QUALIFY preference = min(preference) OVER (PARTITION BY user_id, ingest_time))
    QUALIFY [email, phone, address, job]
            IS DISTINCT FROM lag([email, phone, address, job]) OVER (PARTITION BY user_id ORDER BY ingest_time)
)
WINDOW history AS (PARTITION BY user_id ORDER BY ingest_time)
