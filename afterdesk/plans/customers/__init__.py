"""Reports that track customer phone numbers across all exports."""
