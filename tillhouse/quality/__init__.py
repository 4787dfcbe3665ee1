"""Data quality checks and audits for every stage, from the topic and raw files to the star schema."""
