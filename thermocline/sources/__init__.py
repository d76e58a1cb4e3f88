"""Data sources and sinks: CSV deliveries, Parquet tables and the medallion data lake."""
