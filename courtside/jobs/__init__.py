"""Batch jobs that write tables to a target directory. Each is safe to rerun or restart after an interruption."""
