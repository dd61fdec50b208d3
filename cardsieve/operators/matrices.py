"""Distributed matrix products and histograms, which NumPy computes far faster than hundreds of SQL aggregates.

A block is a matrix of a few thousand rows without nulls. An aggregate function maps a block to a fixed-shape array;
it must be additive and return zeros for an empty block. Each task sums the results for its own blocks, and a shuffle
combines the partial sums, so only one array is collected. Executors do not need this package installed as long as
the aggregate function is a local function that uses only NumPy and its captured values.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.sources.scratch import cached

BlockFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame viewed as NumPy blocks. ``read`` decodes Arrow batches and ``empty`` is a zero-row template block."""

    rows: DataFrame
    read: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
    empty: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Blocks":
        def read_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            yield np.array([column.to_numpy() for column in batch.columns]).T

        return cls(df.select(*columns), read_blocks, np.empty((0, len(columns))))

    def sum(self, aggregate_fn: BlockFunction) -> np.ndarray:
        """Apply ``aggregate_fn`` to every block and sum the results in one pass."""
        read_blocks = self.read

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            flat_sum = np.ravel(
                sum(
                    (
                        aggregate_fn(block)
                        for batch in batches
                        for block in read_blocks(batch)
                    ),
                    0.0,
                )
            )
            nonzero_indices = np.flatnonzero(flat_sum)
            yield pa.record_batch(
                {"slot": nonzero_indices, "part": flat_sum[nonzero_indices]}
            )

        total = aggregate_fn(self.empty).astype(float)
        partial_sums_df = self.rows.mapInArrow(
            sum_partition, "slot bigint, part double"
        )
        for index, value in (
            partial_sums_df.groupBy("slot").agg(F.sum("part")).collect()
        ):
            total.flat[index] = value
        return total

    @contextmanager
    def kept(self, transform_fn: BlockFunction = np.asarray) -> Iterator["Blocks"]:
        """Yield the transformed blocks, cached as raw bytes for iterative training.

        Subsequent passes skip table decoding and row-by-row conversion, which dominate the cost of a pass.
        """
        read_blocks = self.read
        empty_block = transform_fn(self.empty)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "block": [
                            transform_fn(block).tobytes("F")
                            for block in read_blocks(batch)
                        ]
                    }
                )

        def deserialize_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for serialized in batch["block"]:
                yield np.frombuffer(serialized.as_buffer(), empty_block.dtype).reshape(
                    -1, empty_block.shape[1], order="F"
                )

        with cached(
            self.rows.mapInArrow(serialize_blocks, "block binary")
        ) as cached_df:
            yield Blocks(cached_df, deserialize_blocks, empty_block)


@dataclass(frozen=True)
class Moments:
    """Row count, mean and sample covariance. ``covariance`` is all zeros for fewer than two rows."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the mean and covariance of finite-valued columns in one pass.

    Values are shifted by an origin taken from the data, which avoids catastrophic cancellation and makes the variance
    of a constant column exactly 0. Any origin gives the same result, so it is chosen from a small sample.
    """
    sample = np.array(df.select(*columns).head(9) or [[0.0] * len(columns)])
    origin = np.sort(sample, axis=0)[len(sample) // 2]

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack([np.ones(len(block)), block - origin])
        return design_matrix.T @ design_matrix

    gram = Blocks.of(df, columns).sum(compute_gram_matrix)
    count = round(gram[0, 0])
    offset = gram[0, 1:] / max(count, 1)
    return Moments(
        count,
        origin + offset,
        (gram[1:, 1:] - count * np.outer(offset, offset)) / max(count - 1, 1),
    )
