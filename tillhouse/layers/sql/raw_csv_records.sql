-- Every data line of the price files with its four fields, or with null if it is malformed.
-- uses: raw_files
SELECT file_path, data_source,
       CASE WHEN len(cells) = 4 AND array_to_string(cells, ',') = line
            THEN [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells] END AS fields
FROM (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS cells
    FROM (SELECT *, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line
          FROM raw_files WHERE data_source = 'price_history')
    WHERE NOT regexp_full_match(line, '\s*') AND line <> 'timestamp,vendor,vendor_product_id,price'
)
