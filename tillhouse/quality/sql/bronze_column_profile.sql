SELECT table_name, column_name, row_count, measures[1] AS null_count, measures[2] AS distinct_count,
       measures[3] AS blank_count, measures[4]::INTEGER AS max_length
FROM (
    UNPIVOT (
        SELECT 'order_events' AS table_name, count(*) AS row_count,
               [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] || if(
                   typeof(min(COLUMNS(*))) = 'VARCHAR',
                   [count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false)), max(length(COLUMNS(*)::VARCHAR))], [])
        FROM order_events
        UNION ALL BY NAME
        SELECT 'user_snapshots' AS table_name, count(*) AS row_count,
               [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] || if(
                   typeof(min(COLUMNS(*))) = 'VARCHAR',
                   [count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false)), max(length(COLUMNS(*)::VARCHAR))], [])
        FROM user_snapshots
        UNION ALL BY NAME
        SELECT 'product_crawls' AS table_name, count(*) AS row_count,
               [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] || if(
                   typeof(min(COLUMNS(*))) = 'VARCHAR',
                   [count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false)), max(length(COLUMNS(*)::VARCHAR))], [])
        FROM product_crawls
    )
    ON COLUMNS(* EXCLUDE (table_name, row_count, ingest_time, source_file, data_source))
    INTO NAME column_name VALUE measures
)
