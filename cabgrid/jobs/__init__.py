"""Batch jobs that connect operators to the files and tables they maintain. Each job is safe to rerun."""
