"""Readers for the lake's data sources: exported tables, raw files, the order topic and the shop database."""
