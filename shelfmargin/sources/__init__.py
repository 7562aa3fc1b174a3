"""Readers and writers: Parquet tables, CSV deliveries, the Spark catalog and databases."""
