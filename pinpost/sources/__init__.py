"""Reading and writing: parquet tables, CSV folders, stored tables and
uploaded CSV files."""
