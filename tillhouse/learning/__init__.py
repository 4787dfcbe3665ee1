"""Machine learning models trained on the star schema. Each is evaluated on held-out data and logs its results."""
