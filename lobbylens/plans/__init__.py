"""Batch jobs that connect operators to directories and tables. All are safe to stop and rerun."""
