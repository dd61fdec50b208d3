"""Hamming distance self-join on 64-bit codes using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions, each with a threshold of at least -1, so that the thresholds sum to
distance - m + 1. Any two codes within the distance are then within the threshold in at least one partition. Thresholds
are chosen per code to avoid probing partitions where it has many candidates. Estimates only affect performance:
any partitioning and any valid thresholds find the same matches.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.components import build_spanning_forest
from cardsieve.llm.frames import Materializer

CODE_BITS = 64
# Shuffling and sorting a probe costs about as much as verifying this many candidates.
PROBE_COST = 20
# Candidate counts are exact up to this many bits. Wider partitions are split into chunks assumed to be independent.
_CHUNK_BITS = 16
_ROW_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, split into chunks.

    ``shares[chunk][d, v]`` is the fraction of codes whose value in that chunk is at Hamming distance d from v.
    """

    pieces: list[list[int]]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return list(itertools.chain(*self.pieces))

    def costs(self, codes: np.ndarray, num_codes: int) -> np.ndarray:
        """Estimate the cost for each threshold starting at -1 (rows) and each code (columns)."""
        pmf, *other_pmfs = (
            shares[:, _extract_bits(codes, chunk)]
            for chunk, shares in zip(self.pieces, self.shares)
        )
        thresholds = range(len(pmf))
        for other_pmf in other_pmfs:
            pmf = np.stack(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in thresholds]
            )
        probe_counts = np.array(
            [_hamming_ball_size(len(self.bits), threshold) for threshold in thresholds]
        )
        return np.vstack(
            [
                np.zeros(len(codes)),
                num_codes * pmf.cumsum(axis=0) + PROBE_COST * probe_counts[:, None],
            ]
        )


def find_hamming_edges(
    codes: DataFrame,
    distance: int,
    materialize: Materializer,
    num_partitions: int | None = None,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return edges (high, low) between distinct ``code`` values within the given Hamming distance.

    The edges form the same connected components as the full set of matching pairs. Buckets with more than
    ``tile_rows`` codes are split into tiles and verified across tasks. Tasks reduce their matches to spanning forests,
    so dense clusters are never materialized as all pairs. By default a cost model picks the number of bit partitions.
    """
    if not 0 <= distance <= 8 or not 2 <= (num_partitions or 2) <= CODE_BITS:
        raise ValueError(
            f"The distance must be 0 to 8 bits, and the partitions 2 to {CODE_BITS}"
        )
    num_codes = codes.count()
    cooccurrence = _sum_over_codes(
        codes, _count_bit_pairs, CODE_BITS * CODE_BITS
    ).reshape(CODE_BITS, CODE_BITS) / max(num_codes, 1)
    bit_groups = group_correlated_bits(
        cooccurrence, num_partitions or choose_partition_count(num_codes, distance)
    )
    # Sent to every task: at most CODE_BITS / _CHUNK_BITS tables of (distance + 1) * 2 ** _CHUNK_BITS values.
    partition_stats = _compute_partition_stats(codes, bit_groups, distance, num_codes)

    def generate_index_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id, bits in enumerate(bit_groups):
                yield from _expand_to_buckets(
                    batch["code"].to_numpy(), group_id, bits, 0
                )

    def generate_probe_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["code"].to_numpy()
            thresholds = allocate_thresholds(
                [partition.costs(values, num_codes) for partition in partition_stats]
            )
            for (group_id, bits), threshold in itertools.product(
                enumerate(bit_groups), range(distance + 1)
            ):
                yield from _expand_to_buckets(
                    values[thresholds[group_id] == threshold], group_id, bits, threshold
                )

    index = materialize(
        codes.mapInArrow(generate_index_entries, "bucket long, code long")
    )
    probes = codes.mapInArrow(generate_probe_entries, "bucket long, code long")
    salt_counts = index.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("strips")
    )
    entries = index.withColumn("is_probe", F.lit(False)).union(
        probes.withColumn("is_probe", F.lit(True))
    )
    entries = entries.join(
        materialize(salt_counts.where("strips > 1")), "bucket", "left"
    ).fillna({"strips": 1})

    # Replicate each indexed code across one row of its bucket's tile grid and each probe across one column,
    # so every pair shares exactly one tile.
    replicated = entries.withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    )
    salt = F.pmod(F.xxhash64("code"), F.col("strips"))
    tile = F.when(F.col("is_probe"), F.xxhash64("bucket", "across", salt)).otherwise(
        F.xxhash64("bucket", salt, "across")
    )
    tiles = replicated.select(tile.alias("tile"), "is_probe", "code").repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("tile", "is_probe")
    return sorted_tiles.mapInArrow(
        partial(_verify_candidates, distance=distance), "high long, low long"
    )


def choose_partition_count(num_codes: int, distance: int) -> int:
    """Return the lowest-cost bit partition count for uniform codes. Larger corpora get fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = CODE_BITS // num_partitions
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(distance + 1), num_partitions)
        )
        return num_probes * (PROBE_COST + num_codes / 2**width)

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Greedily group correlated bits into partitions, given the fraction of codes with each pair of bits set.

    This concentrates skew in a few partitions, which a code can then skip when probing.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(CODE_BITS))
    bit_groups = []
    for slots in np.array_split(range(CODE_BITS), num_partitions):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        bit_groups.append(group)
    return bit_groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds for each partition (rows) and code (columns) by dynamic programming.

    A threshold t uses t + 1 units and costs ``costs[partition][t + 1]``. Exactly distance + 1 units must be used.
    """
    num_states, num_codes = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_states)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining_units = np.full(num_codes, num_states - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_units, np.arange(num_codes)])
        remaining_units = remaining_units - allocations[-1]
    return np.stack([remaining_units, *reversed(allocations)]) - 1


def _compute_partition_stats(
    codes: DataFrame, bit_groups: list[list[int]], distance: int, num_codes: int
) -> list[BitPartition]:
    chunked_groups = [
        [
            chunk.tolist()
            for chunk in np.array_split(bits, math.ceil(len(bits) / _CHUNK_BITS))
        ]
        for bits in bit_groups
    ]
    chunks = list(itertools.chain(*chunked_groups))
    end_offsets = np.cumsum([2 ** len(chunk) for chunk in chunks])

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, chunk), minlength=2 ** len(chunk))
                for chunk in chunks
            ]
        )

    shares = iter(
        np.split(
            _sum_over_codes(codes, compute_histograms, end_offsets[-1])
            / max(num_codes, 1),
            end_offsets[:-1],
        )
    )
    return [
        BitPartition(
            group, [_build_distance_table(next(shares), distance) for _ in group]
        )
        for group in chunked_groups
    ]


def _build_distance_table(histogram: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(histogram))
    table = np.zeros((distance + 1, len(histogram)), np.float32)
    table[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _sum_over_codes(codes: DataFrame, statistic_fn, length: int) -> np.ndarray:
    """Sum a fixed-length vector statistic over all codes."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (statistic_fn(batch["code"].to_numpy()) for batch in batches),
            np.zeros(length),
        )
        yield pa.record_batch({"index": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        codes.mapInArrow(compute_partial_sums, "index long, value double")
        .groupBy("index")
        .sum("value")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), minlength=length)


def _count_bit_pairs(codes: np.ndarray) -> np.ndarray:
    bits = (codes[:, None] >> np.arange(CODE_BITS) & 1).astype(np.float64)
    return (bits.T @ bits).ravel()


def _extract_bits(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _expand_to_buckets(
    codes: np.ndarray, group_id: int, bits: list[int], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a (bucket, code) row for every partition value within Hamming distance ``radius`` of each code's value."""
    if not len(codes):
        return
    bit_masks = [1 << position for position in range(len(bits))]
    flip_masks = np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in itertools.combinations(bit_masks, size)
        ]
    )
    for batch in np.array_split(
        codes, math.ceil(len(codes) * len(flip_masks) / _ROW_BATCH_SIZE)
    ):
        buckets = (
            _extract_bits(batch, bits)[:, None] ^ flip_masks
        ) * CODE_BITS + group_id
        yield pa.record_batch(
            {"bucket": buckets.ravel(), "code": batch.repeat(len(flip_masks))}
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its indexed codes and yield spanning edges for pairs within the distance.

    Indexed codes must come first within each tile, and are the only rows buffered across batches.
    """
    index_tiles = index_codes = np.empty(0, np.int64)
    for batch in batches:
        tiles, is_probe, codes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        in_current_tile = index_tiles == tiles[0]
        index_tiles = np.concatenate([index_tiles[in_current_tile], tiles[~is_probe]])
        index_codes = np.concatenate([index_codes[in_current_tile], codes[~is_probe]])
        probes = codes[is_probe]
        start_offsets = np.searchsorted(index_tiles, tiles[is_probe])
        counts = (
            np.searchsorted(index_tiles, tiles[is_probe], side="right") - start_offsets
        )

        edges = np.empty((2, 0), np.int64)
        for probe_indices in np.split(
            np.arange(len(probes)),
            np.flatnonzero(np.diff(counts.cumsum() // _ROW_BATCH_SIZE)) + 1,
        ):
            sizes = counts[probe_indices]
            candidates = np.arange(sizes.sum()) + (
                start_offsets[probe_indices] - sizes.cumsum() + sizes
            ).repeat(sizes)
            high = probes[probe_indices].repeat(sizes)
            low = index_codes[candidates]
            is_match = (high > low) & (
                np.bitwise_count((high ^ low).view(np.uint64)) <= distance
            )
            edges = build_spanning_forest(
                np.hstack([edges, [high[is_match], low[is_match]]])
            )
        yield pa.record_batch({"high": edges[0], "low": edges[1]})
