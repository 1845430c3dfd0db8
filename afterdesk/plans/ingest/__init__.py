"""Jobs that validate uploaded files and load them into typed tables."""
