SELECT * FROM order_events QUALIFY ingest_time = min(ingest_time) OVER (PARTITION BY source_file)
