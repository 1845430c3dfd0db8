"""Reports on card statuses and their CRM cases."""
