"""Writers: Parquet tables that can be updated in place, and CSV grids."""
