"""Management reports on desk staff performance, handling times and audit coverage gaps."""
