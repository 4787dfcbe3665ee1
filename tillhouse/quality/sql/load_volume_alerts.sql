WITH nights AS (
    SELECT data_source, ingest_time::DATE AS load_date, count(*) AS loaded FROM order_events GROUP BY ALL
), dates AS (
    SELECT data_source, load_date, coalesce(loaded, 0) AS loaded_rows
    FROM (SELECT data_source,
                 unnest(generate_series(min(load_date), DATE '2026-01-29', INTERVAL 1 DAY))::DATE AS load_date
          FROM nights GROUP BY data_source)
    LEFT JOIN nights USING (data_source, load_date)
)
SELECT now.*, if(count(earlier.loaded_rows) >= 3, median(earlier.loaded_rows), NULL) AS usual_rows,
       CASE WHEN now.loaded_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
            WHEN now.loaded_rows <= usual_rows / 2 THEN 'low' WHEN now.loaded_rows >= usual_rows * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM dates now
LEFT JOIN dates earlier ON now.data_source = earlier.data_source
                       AND now.load_date - earlier.load_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY 1, 2, 3
