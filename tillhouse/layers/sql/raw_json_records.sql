-- Every object in the JSON files. A malformed line or a broken file is one row with a null record.
-- uses: raw_files
SELECT file_path, modified_at, data_source,
       CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN try_cast(line AS JSON) END AS record
FROM (SELECT *, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line
     FROM raw_files WHERE data_source = 'order_events')
WHERE NOT regexp_full_match(line, '\s*')
UNION ALL
SELECT file_path, modified_at, data_source,
       unnest(CASE WHEN json_type(document) = 'OBJECT' THEN [document]
                   WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                   THEN json_extract(document, '$[*]')
                   ELSE [NULL::JSON] END)
FROM (SELECT *, try_cast(file_text AS JSON) AS document FROM raw_files WHERE data_source IN ('users', 'products'))
WHERE NOT regexp_full_match(file_text, '\s*')
