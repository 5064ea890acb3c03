"""Writers for delimited extract files and Parquet tables. Existing files are never overwritten."""
