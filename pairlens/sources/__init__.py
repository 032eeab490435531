"""Reading and writing tables: Parquet, CSV, staged pair tables and reports."""
