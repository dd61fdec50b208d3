"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node at or after the hash of its key.
If that shard is full, the row overflows clockwise. All rows in an arc (the hash range between two nodes) share a
probe sequence, so assignments are computed once per arc from row counts, then looked up by each row's rank on the ring.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.frames import literal_table, row_hash, unwrap_row
from cardsieve.operators.ordering import with_row_number

# Limits the size of the ring, the per-arc counts and the assignment table, which are broadcast or collected.
MAX_RING_POINTS = 2**20


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in the shard (contiguous from 0), and the ``home_shard`` of its key.

    Shard capacity is at most ``1 + slack`` times the mean row count, rounded up. With zero slack, row counts differ
    by at most one; more slack moves fewer rows when a shard is added. The result does not depend on partitioning.

    Null keys are hashed like any other. Every row gets its own slot, including duplicates, and a hot key that exceeds
    its shard's capacity overflows into subsequent shards. Empty input returns an empty result. Existing columns with
    the three output names are overwritten.
    """
    if (
        num_shards < 1
        or virtual_nodes < 1
        or slack < 0
        or num_shards * virtual_nodes > MAX_RING_POINTS
    ):
        raise ValueError(
            f"A ring needs 1 to {MAX_RING_POINTS} points and a slack of 0 or more"
        )
    spark = df.sparkSession
    points, owners = zip(*build_hash_ring(num_shards, virtual_nodes, seed))
    cell_shift = 64 - len(points).bit_length()

    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), key).alias("position"),
        row_hash(df).alias("content"),
        # Salt the sort key so large groups of identical rows can be split; their relative order is irrelevant.
        F.spark_partition_id().alias("origin"),
    )
    join_condition = F.expr(
        f"shiftright(position, {cell_shift}) = cell AND position BETWEEN low AND high"
    )
    with_arc_df = hashed_df.join(
        F.broadcast(_build_hash_ranges(spark, points, cell_shift)), join_condition
    ).drop("cell", "low", "high")
    ranked_df = with_row_number(
        with_arc_df, "rank", "arc", "position", "content", "origin"
    )

    counts_by_arc = dict(ranked_df.groupBy("arc").count().collect())
    counts = [counts_by_arc.get(arc, 0) for arc in range(len(points))]
    total_capacity = math.ceil(sum(counts) * (1 + slack))
    capacities = [
        total_capacity // num_shards + (shard < total_capacity % num_shards)
        for shard in range(num_shards)
    ]
    rank_ranges_df = literal_table(
        spark,
        _assign_hash_ranges(counts, owners, capacities),
        "arc int, first_rank long, last_rank long, home_shard int, shard int, first_slot long",
    )
    assigned_df = ranked_df.join(F.broadcast(rank_ranges_df), "arc").where(
        F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    slot = F.col("first_slot") + F.col("rank") - F.col("first_rank")
    return unwrap_row(
        assigned_df, shard=F.col("shard"), slot=slot, home_shard=F.col("home_shard")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Each file holds a contiguous range of slots, so multiple tasks can write a large shard in parallel.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    num_shards: int, virtual_nodes: int, seed: int
) -> list[tuple[int, int]]:
    """Return (position, shard) pairs in clockwise order. A shard's positions are independent of the shard count."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(
            f"{seed}/{shard}/{node}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, "big", signed=True)

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _build_hash_ranges(
    spark: SparkSession, points: Sequence[int], cell_shift: int
) -> DataFrame:
    """Return each virtual node's hash range, with one row per overlapping bucket (``cell``) to allow an equi-join."""
    lower_bounds = [-(2**63), *(point + 1 for point in points)]
    arcs = zip([*range(len(points)), 0], lower_bounds, [*points, 2**63 - 1])
    cells = F.sequence(
        F.shiftright("low", cell_shift), F.shiftright("high", cell_shift)
    )
    return literal_table(spark, arcs, "arc int, low long, high long").withColumn(
        "cell", F.explode(cells)
    )


def _assign_hash_ranges(
    counts: list[int], owners: Sequence[int], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield rank ranges and their assigned shards. Each exhausts an arc or fills a shard, bounding the output size."""
    last_ranks = list(itertools.accumulate(counts))
    unassigned = list(counts)
    loads = [0] * len(capacities)
    # Assign rows to their home shards first so that overflow never displaces them.
    for probe_offsets in (range(1), range(1, len(owners))):
        for arc, home_shard in enumerate(owners):
            for offset in probe_offsets:
                if not unassigned[arc]:
                    break
                shard = owners[(arc + offset) % len(owners)]
                if num_assigned := min(
                    unassigned[arc], capacities[shard] - loads[shard]
                ):
                    first_rank = last_ranks[arc] - unassigned[arc] + 1
                    yield arc, first_rank, first_rank + num_assigned - 1, home_shard, shard, loads[
                        shard
                    ]
                    unassigned[arc] -= num_assigned
                    loads[shard] += num_assigned
