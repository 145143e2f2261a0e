"""Sources and sinks: text folders, Parquet tables, retained and streamed messages."""
