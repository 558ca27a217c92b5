"""Unsupervised clustering of files by word usage."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.analysis.search import tf_idf
from termtally.functions.numbers import uniform_hash
from termtally.operators.joins import join_lookup
from termtally.session import task_count_for_size
from termtally.storage import pin, pin_result
from termtally.validation import require_positive

logger = logging.getLogger(__name__)

_CELLS_PER_TASK = 20_000_000
_WORDS_PER_TASK = 1_000_000
_MEMBERS_BROADCAST_BYTES = 16 << 20


@pin_result
def cluster_files(
    file_counts: DataFrame, clusters: int = 12, tolerance: float = 0.002
) -> DataFrame:
    """Return ``file_name, cluster_no`` from spherical k-means on unit tf-idf vectors.

    The objective is *cohesion*: the sum of the L2 norms of the clusters' summed vectors. Each
    iteration assigns files to the cluster where they add the most cohesion. A file's own vector
    is excluded from its cluster when scoring; otherwise sparse vectors would stay in their random
    initial cluster. Simultaneous reassignments can conflict, so an iteration that lowers cohesion
    is retried with half the files. The search stops when the relative gain is within `tolerance`;
    there is no iteration limit.

    Centroids are stored as a table with one row per word, so every word has its own weight. A
    file that shares no informative word with another file has no vector and is omitted.

    The vectors are partitioned by word once and cached, so each iteration shuffles only the
    partial sums per file.
    """
    require_positive("clusters", clusters)
    scores = pin(tf_idf(file_counts, min_files=2).select("file_name", "word", "score"))
    norms = scores.groupBy("file_name").agg(
        F.sqrt(F.sum(F.pow("score", 2))).alias("norm")
    )
    files = pin(norms.withColumn("file_no", F.monotonically_increasing_id()))
    n_cells, n_words = scores.agg(F.count("*"), F.approx_count_distinct("word")).first()
    n_tasks = task_count_for_size(scores.sparkSession, n_cells, _CELLS_PER_TASK)
    cells = (
        join_lookup(scores, files, ["file_name"], hashed=True)
        .select("file_no", "word", (F.col("score") / F.col("norm")).alias("value"))
        .repartition(max(n_tasks, n_words // _WORDS_PER_TASK), "word")
        .persist()
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cells.count()
        return _iterate_until_converged(cells, files, clusters, tolerance).select(
            "file_name", "cluster_no"
        )
    finally:
        cells.unpersist()


def _iterate_until_converged(
    cells: DataFrame, files: DataFrame, clusters: int, tolerance: float
) -> DataFrame:
    initial_cluster = F.pmod(F.hash("file_name"), F.lit(clusters)).alias("cluster_no")
    current = _ClusterAssignment(
        cells, files.select("file_no", "file_name", initial_cluster), clusters
    )
    sample_fraction = 1.0
    for step in count():
        can_reassign = uniform_hash("file_name", F.lit(step)) < sample_fraction
        candidate = _ClusterAssignment(cells, current.improved(can_reassign), clusters)
        gain = round(candidate.cohesion - current.cohesion, 6)
        logger.info("Step %d brings the cohesion to %.3f", step, candidate.cohesion)
        if gain < 0:
            sample_fraction /= 2
        elif gain > tolerance * current.cohesion:
            current = candidate
        else:
            return candidate.members


class _ClusterAssignment:
    """An assignment of files to clusters, with each cluster's summed vector and its L2 norm."""

    def __init__(self, cells: DataFrame, members: DataFrame, clusters: int):
        self._cells = cells
        self._names = [f"cluster_{cluster_no}" for cluster_no in range(clusters)]
        self.members = pin(members)
        sums = (
            F.expr(f"sum(if(cluster_no = {cluster_no}, value, 0)) AS {name}")
            for cluster_no, name in enumerate(self._names)
        )
        assignments = self.members.select("file_no", "cluster_no")
        assigned_cells = join_lookup(
            cells, assignments, ["file_no"], broadcast_bytes=_MEMBERS_BROADCAST_BYTES
        )
        self._centres = assigned_cells.groupBy("word").agg(*sums)
        norms = self._centres.selectExpr(
            *(f"sqrt(sum({name} * {name}))" for name in self._names)
        )
        self._lengths = [norm or 0.0 for norm in norms.first()]
        self.cohesion = sum(self._lengths)

    def improved(self, can_reassign: Column) -> DataFrame:
        """Reassign each eligible file to the cluster whose norm it increases the most."""
        dot_products = F.expr(
            f"array({', '.join(f'sum(value * {name})' for name in self._names)})"
        )
        with_centroids = self._cells.join(self._centres.hint("shuffle_hash"), "word")
        files = with_centroids.groupBy("file_no").agg(dot_products.alias("dots"))

        def compute_gain(dot: Column, cluster_no: Column) -> Column:
            norm = F.lit(self._lengths)[cluster_no]
            sign = F.when(cluster_no == F.col("cluster_no"), -1).otherwise(1)
            new_norm = F.sqrt(F.greatest(norm * norm + 2 * sign * dot + 1, F.lit(0.0)))
            # Round so that floating-point error from the summation order cannot break ties.
            return F.rint(sign * (new_norm - norm) * 1e6)

        gains = F.transform("dots", compute_gain)
        best_cluster = (F.array_position(gains, F.array_max(gains)) - 1).cast("int")
        new_cluster = (
            F.when(can_reassign, best_cluster)
            .otherwise(F.col("cluster_no"))
            .alias("cluster_no")
        )
        return files.join(self.members, "file_no").select(
            "file_no", "file_name", new_cluster
        )
