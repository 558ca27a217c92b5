"""Readers and writers for text files, rule files, reports and count tables."""
