"""Reading and writing: Parquet tables, fixed-width files, text extracts, binary files."""
