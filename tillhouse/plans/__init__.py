"""Pipelines that rebuild multiple tables: per-layer entry points and the end-to-end nightly run."""
