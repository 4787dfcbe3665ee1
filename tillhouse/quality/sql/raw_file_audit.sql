-- uses: raw_files, raw_json_records, raw_csv_records
SELECT file_path, data_source, strlen(file_text) AS size_bytes,
       coalesce(good, 0) AS good_records, coalesce(bad, 0) AS bad_records,
       CASE WHEN data_source IS NULL THEN 'ignored' WHEN good_records + bad_records = 0 THEN 'empty'
            WHEN bad_records = 0 THEN 'ok' WHEN good_records = 0 THEN 'broken' ELSE 'partial' END AS status
FROM raw_files
LEFT JOIN (
    SELECT file_path, count(record) AS good, count(*) - count(record) AS bad FROM raw_json_records GROUP BY 1
    UNION ALL
    SELECT file_path, count(fields), count(*) - count(fields) FROM raw_csv_records GROUP BY 1
) USING (file_path)
