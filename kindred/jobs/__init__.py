"""Batch jobs that read and write files and tables. Each is safe to rerun after an interruption."""
