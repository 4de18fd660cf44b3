"""Whole jobs. Each job function takes a SparkSession and the folder holding the exported
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame."""
