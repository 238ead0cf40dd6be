"""Data sources and sinks: Parquet inputs, CSV files, the event feed and the warehouse."""
