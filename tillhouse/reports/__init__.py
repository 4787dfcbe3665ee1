"""Reports on the star schema and price history. DataFrame parameters are named after their input tables."""
