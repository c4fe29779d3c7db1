"""Runnable queries and jobs. Each takes a SparkSession and the folder that
holds the stored tables (``<folder>/<table>.parquet``) and returns a
DataFrame; jobs also write their outputs."""
