"""Sources and sinks: Parquet tables with declared schemas, delimited text, validated ingest."""
