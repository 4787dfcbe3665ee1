"""Tillhouse: a raw, bronze, silver and gold lakehouse for an online shop, built on Spark."""
