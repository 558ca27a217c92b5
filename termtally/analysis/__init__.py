"""Word count analysis: rule audits, statistics, search, estimates and models."""
