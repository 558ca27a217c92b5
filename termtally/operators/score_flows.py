"""PageRank message passing over tiles (bounded-size edge partitions). Runs on executors."""

import numpy as np
import pyarrow as pa

from termtally.functions.packed import as_lists, flat, lengths, positions, run_starts

# One row per tile and target bucket. `fan_in` is the in-degree of each of the `ids` in that tile.
TILE_SCHEMA = (
    "tile int, bucket int, ids array<long>, shards array<int>, fan_in array<int>,"
    " sources array<long>, shares array<double>"
)
MESSAGE_SCHEMA = "bucket int, ids array<long>, shards array<int>, amounts array<double>"
INFLOW_SCHEMA = "id long, shards int, inflow double"


def pack_tile(flows: pa.Table) -> pa.Table:
    """Pack a tile's ``from_id, share, bucket, id, shards`` rows into `TILE_SCHEMA` rows."""
    flows = flows.sort_by([("bucket", "ascending"), ("id", "ascending")])
    buckets = flows["bucket"].to_numpy()
    ids = flows["id"].to_numpy()
    edge_offsets = run_starts(buckets)
    id_starts = run_starts(ids)
    target_offsets = run_starts(buckets[id_starts])
    return pa.table(
        {
            "tile": flows["tile"].take(edge_offsets),
            "bucket": buckets[edge_offsets],
            "ids": as_lists(ids[id_starts], target_offsets),
            "shards": as_lists(flows["shards"].to_numpy()[id_starts], target_offsets),
            "fan_in": as_lists(
                np.diff(id_starts, append=len(ids)).astype(np.int32), target_offsets
            ),
            "sources": as_lists(flows["from_id"].to_numpy(), edge_offsets),
            "shares": as_lists(flows["share"].to_numpy(), edge_offsets),
        }
    )


def send_scores(tile: pa.Table, scores: pa.Table) -> pa.Table:
    """Propagate ``id, score`` rows along a tile's edges, summed per target, as `MESSAGE_SCHEMA`."""
    if not (tile.num_rows and scores.num_rows):
        return pa.table({})
    score_indices = positions(flat(tile, "sources"), scores["id"].to_numpy())
    contributions = np.append(scores["score"].to_numpy(), 0.0)[score_indices] * flat(
        tile, "shares"
    )
    fan_in = flat(tile, "fan_in")
    bucket_sizes = lengths(tile, "ids")
    amounts = np.add.reduceat(contributions, np.cumsum(fan_in) - fan_in)
    amounts_by_bucket = as_lists(amounts, np.cumsum(bucket_sizes) - bucket_sizes)
    return tile.select(["bucket", "ids", "shards"]).append_column(
        "amounts", amounts_by_bucket
    )


def sum_inflows(sent: pa.Table) -> pa.Table:
    """Sum the contributions from all tiles to each node in one bucket, as `INFLOW_SCHEMA` rows."""
    amounts = pa.table(
        {name: flat(sent, name) for name in ("ids", "shards", "amounts")}
    )
    sums = amounts.group_by(["ids", "shards"], use_threads=False).aggregate(
        [("amounts", "sum")]
    )
    return pa.table(
        {"id": sums["ids"], "shards": sums["shards"], "inflow": sums["amounts_sum"]}
    )
