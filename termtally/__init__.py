"""Word-frequency reports and count tables for large text collections, on Apache Spark."""

from termtally.jobs.reports import (
    RunCounters,
    count_files,
    rank_saved_counts,
    report_files,
    report_table,
)
from termtally.jobs.resumable import ResumableReport
from termtally.rules import Rules
from termtally.session import build_session
from termtally.sources.reports import read_reports
from termtally.sources.rule_files import read_rules
from termtally.sources.text_files import read_lines

__all__ = [
    "ResumableReport",
    "Rules",
    "RunCounters",
    "build_session",
    "count_files",
    "rank_saved_counts",
    "read_lines",
    "read_reports",
    "read_rules",
    "report_files",
    "report_table",
]
