"""A skew-tolerant lookup join that salts hot keys."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.frequent import find_frequent_values
from termtally.session import broadcast_threshold, task_count
from termtally.storage import is_materialized, pin, estimate_size_bytes

_SALT_BUCKETS_PER_TASK = 4
_MAX_SALT_BUCKETS = 4096
_STREAM_SALT_BUCKETS = 16
_HASH_JOIN_BYTES_PER_TASK = 16 << 20
_SALT = "_salt"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    broadcast_bytes: int | None = None,
    hashed: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table with few rows per key to a fact table whose join keys may be skewed.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid shuffling the
    facts. Spark estimates an aggregate's size from its input, so a lookup that appears too large
    is first materialized and measured. If it is still too large, one pass over the facts detects
    the hot keys, and both sides are shuffled with those keys salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other, as needed for a count table's `grp`.
        broadcast_bytes: Overrides the broadcast threshold, for facts that are costly to shuffle.
        hashed: Use a shuffle hash join if the lookup size per task is small, to avoid sorting
            and spilling the facts.
        keys_from: A materialized table to scan for hot keys instead of `facts`. Use it when
            `facts` is a join of that table and would otherwise be computed twice.
    """
    threshold = (
        broadcast_threshold(facts.sparkSession)
        if broadcast_bytes is None
        else broadcast_bytes
    )
    if estimate_size_bytes(lookup) > threshold and not is_materialized(lookup):
        lookup = pin(lookup)
    if estimate_size_bytes(lookup) <= threshold:
        return _join(facts, F.broadcast(lookup), on, how, null_safe)

    n_salts = _salts_per_key(facts if keys_from is None else keys_from, on)
    # Salt by partition id: unlike a random number it is stable across task retries, and
    # unlike a row hash it also distributes duplicate rows.
    salted_facts = facts.withColumn(_SALT, F.spark_partition_id() % n_salts)
    salted_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    if hashed and estimate_size_bytes(lookup) <= _HASH_JOIN_BYTES_PER_TASK * task_count(
        facts.sparkSession
    ):
        salted_lookup = salted_lookup.hint("shuffle_hash")
    return _join(salted_facts, salted_lookup, [*on, _SALT], how, null_safe).drop(_SALT)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality. The join keys should be nearly unique on both sides."""
    return _join(left, right, on, how, null_safe=True)


def is_hot_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate for keys frequent enough to skew a task, detected in one pass."""
    return _salts_per_key(df, on) > 1


def _salts_per_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key, each a fraction of one task's load."""
    if facts.isStreaming:
        # A stream's hot keys are not known in advance, so salt all keys uniformly.
        return F.lit(_STREAM_SALT_BUCKETS)
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in on))
    n_buckets = min(
        _SALT_BUCKETS_PER_TASK * task_count(facts.sparkSession), _MAX_SALT_BUCKETS
    )
    # The collect is bounded: at most 2 * n_buckets keys can be frequent enough.
    hot_keys = find_frequent_values(
        facts.select(key_hash.alias("key")), "key", n_buckets
    ).collect()
    if not hot_keys:
        return F.lit(1)
    hot_hashes = [row.value for row in hot_keys]
    salt_counts = [math.ceil(row.est_cnt * n_buckets / row.total) for row in hot_keys]
    salt_count_map = F.map_from_arrays(
        F.lit(hot_hashes).cast("array<long>"), F.lit(salt_counts)
    )
    return F.when(key_hash.isin(hot_hashes), salt_count_map[key_hash]).otherwise(1)


def _join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    eq_op = Column.eqNullSafe if null_safe else eq
    condition = reduce(
        and_, (eq_op(F.col(name), F.col(alias)) for name, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
