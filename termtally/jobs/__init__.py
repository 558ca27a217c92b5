"""Batch jobs that validate their arguments and write reports or tables."""
