"""I/O for Parquet extracts, CSV files, warehouse tables and scratch space."""
