-- uses: raw_file_audit
SELECT data_source, count(file_path) AS files_matched,
       coalesce(sum(good_records), 0)::BIGINT AS rows_appended, coalesce(sum(bad_records), 0)::BIGINT AS quarantined,
       if(rows_appended > 0, 'loaded', 'empty') AS status
FROM (VALUES ('order_events'), ('users'), ('products')) sources(data_source)
LEFT JOIN raw_file_audit USING (data_source)
GROUP BY data_source
