"""Sources and sinks: CSV files, the message log, Parquet tables and the online store."""
