"""Tests that the task count for counting words in file versions scales with body size."""

import re
from datetime import datetime, timezone

from termtally import Rules
from termtally.analysis import history
from termtally.operators import versions
from termtally.session import local_table, task_count
from termtally.sources.tables import SCHEMAS
from termtally.storage import pin, estimate_size_bytes
from tests.support import recorded_plans, collect_sorted_rows


def test_word_delta_partition_count_scales_with_body_size(spark, monkeypatch):
    timestamp = datetime(2025, 3, 1, tzinfo=timezone.utc)
    num_tasks = 2 * task_count(spark)
    files_df = pin(
        local_table(spark, [("a.txt", "oak oak elm", timestamp)], SCHEMAS["text_files"])
    )
    put_event = (1, "a.txt", "put", "oak elm ash", timestamp, timestamp)
    changes_df = local_table(spark, [put_event, put_event], SCHEMAS["file_changes"])
    monkeypatch.setattr(
        versions, "_BODY_BYTES_PER_TASK", estimate_size_bytes(files_df) // num_tasks
    )
    with recorded_plans() as plans:
        actual = collect_sorted_rows(
            history.compute_word_deltas(files_df, changes_df, Rules())
        )
    assert actual == [(1, "ash", "a.txt", 0, 1), (1, "oak", "a.txt", 2, 1)]
    shuffle_regex = r"Exchange (?:RoundRobinPartitioning\(|hashpartitioning.*word#.* )(\d+)\), [A-Z]"
    partition_counts = re.findall(shuffle_regex, "".join(plans))
    assert len(partition_counts) == 3 and min(map(int, partition_counts)) >= num_tasks
