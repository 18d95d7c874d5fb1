"""Sources and sinks: Parquet tables, databases, message topics and exchange files."""
