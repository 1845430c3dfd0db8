"""Data quality checks for export defects that could be mistaken for audit findings."""
