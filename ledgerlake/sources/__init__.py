"""Data sources and sinks: landed files, Parquet tables and JDBC databases."""
