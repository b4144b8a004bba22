"""Writers for external Parquet tables: replace, append and merge."""
