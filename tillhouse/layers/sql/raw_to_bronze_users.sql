-- uses: raw_json_records
SELECT record ->> 'user_id' AS user_id, record ->> 'name' AS name, record ->> 'username' AS username,
       record ->> 'email' AS email, record ->> 'phone' AS phone, record ->> 'gender' AS gender,
       record ->> 'address' AS address, record ->> 'job' AS job, record ->> 'created_at' AS created_at,
       file_path AS source_file, data_source
FROM raw_json_records
WHERE data_source = 'users' AND record IS NOT NULL
