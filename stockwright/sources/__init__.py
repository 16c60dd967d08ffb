"""Table schemas, readers and writers: Parquet, CSV, raw export lines and the table store."""
