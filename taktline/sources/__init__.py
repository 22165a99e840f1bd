"""Readers for the plant's inputs: Parquet tables, CSV exports and archived sheet grids."""
