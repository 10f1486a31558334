"""Data sources: Parquet tables, ``::``-delimited text files and file streams."""
