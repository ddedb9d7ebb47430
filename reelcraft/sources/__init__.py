"""Table readers and writers: Parquet tables, CSV loads, JDBC, catalogue feeds."""
