"""Text corpus preparation for model training: scanning, filtering, deduplication, tokenization and sharding."""
