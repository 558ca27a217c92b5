"""Structured Streaming jobs that incrementally update counts and reports."""
