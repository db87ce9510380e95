"""Query plans: named jobs of (spark, data_dir) over the landed tables."""
