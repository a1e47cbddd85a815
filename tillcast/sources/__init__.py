"""I/O for Parquet tables, raw CSV exports and job output folders."""
