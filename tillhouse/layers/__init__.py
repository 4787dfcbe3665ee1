"""Medallion layers: raw files are loaded into bronze, cleaned into silver, and modeled into gold."""
