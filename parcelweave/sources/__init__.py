"""Readers and writers: Parquet tables, ZIP archives, CSV files and shapefiles."""
