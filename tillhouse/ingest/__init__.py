"""Jobs that ingest collector and shop database data into the lake, and export data back to the topic and shop."""
