"""Batch jobs that read data, apply operators and write the results. Each is safe to rerun."""
