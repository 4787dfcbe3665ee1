-- Every raw file with the source whose pattern it matches.
SELECT *,
       CASE WHEN regexp_full_match(file_path, 'raw/order_raw/[^/]*/[^/]*\.jsonl') THEN 'order_events'
            WHEN regexp_full_match(file_path, 'raw/users/[^/]*/[^/]*\.json') THEN 'users'
            WHEN regexp_full_match(file_path, 'raw/products/[^/]*/[^/]*/[^/]*\.json') THEN 'products'
            WHEN regexp_full_match(file_path, 'raw/price_history/[^/]*/[^/]*/[^/]*\.csv') THEN 'price_history'
       END AS data_source
FROM landing_files
