"""Sources: catalog tables, the project's Parquet tables and fixture files."""
