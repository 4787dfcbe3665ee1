-- uses: raw_csv_records
SELECT fields[1] AS observed_at, fields[2] AS vendor, fields[3] AS vendor_product_id, fields[4] AS price,
       file_path AS source_file, data_source
FROM raw_csv_records
WHERE fields IS NOT NULL
