"""Readers for the desk's exports, from loaded Parquet tables or uploaded CSV and XLSX files."""
