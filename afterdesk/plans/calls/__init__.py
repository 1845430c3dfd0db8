"""Reports on the calls required for blocked payments."""
