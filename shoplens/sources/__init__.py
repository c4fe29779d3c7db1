"""Table reads and writes: Parquet folders, catalog tables, JDBC and Kafka."""
