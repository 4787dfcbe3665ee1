"""Storage layout and crash-safe writes for the lake's tables and files."""
