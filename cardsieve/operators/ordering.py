"""Row numbers and running totals for data too large to sort in a single task.

Rows are range-partitioned and processed in parallel. Only one subtotal per partition goes through a regular window,
and the result is joined back as that partition's offset. Spark picks range boundaries by sampling, so the partitions
are checkpointed: downstream stages, and retries after executor loss, then all see the same boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.sources.scratch import checkpoint_rows

MAX_BROADCAST_BLOCKS = 1_000_000


def with_row_number(
    rows: DataFrame, output_col: str, *order: str | Column
) -> DataFrame:
    """Sort the rows by ``order``, which must have no ties, and prepend a 1-based row number column."""
    position_exprs = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    partitioned_df = checkpoint_rows(rows.orderBy(*order).withColumns(position_exprs))
    # Small enough to broadcast: one row per shuffle partition.
    offsets_df = F.broadcast(_compute_block_offsets(partitioned_df, ["_range"], []))
    return partitioned_df.join(offsets_df, "_range").select(
        (F.col("_position") + F.col("_shift")).alias(output_col), *rows.columns
    )


def number_rows_by_block(
    rows: DataFrame, output_col: str, blocks: list[str], groups: list[str]
) -> DataFrame:
    """Add 1-based row numbers per group. Requires ordered blocks with consecutive ``_position`` values in each."""
    offsets_df = checkpoint_rows(_compute_block_offsets(rows, blocks, groups))
    if offsets_df.count() <= MAX_BROADCAST_BLOCKS:
        offsets_df = F.broadcast(offsets_df)
    numbered_df = rows.join(offsets_df, [*groups, *blocks]).withColumn(
        output_col, F.col("_position") + F.col("_shift")
    )
    return numbered_df.drop("_position", "_shift")


def with_running_totals(
    rows: DataFrame,
    counts: Sequence[str],
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``c_so_far`` and a group total ``c_total`` for each column ``c`` in ``counts``.

    ``order`` must have no ties within a group, and the group columns must not be null.
    """
    partitioned_df = checkpoint_rows(
        rows.repartitionByRange(*groups, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    block_keys = [*groups, "_range"]
    group_window = Window.partitionBy(*groups).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(
            *block_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in counts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in counts),
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(block_window)
        for name in counts
    }
    return (
        partitioned_df.join(offsets_df, block_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def _compute_block_offsets(
    rows: DataFrame, blocks: list[str], groups: list[str]
) -> DataFrame:
    """Compute the per-block offset that converts ``_position`` to a row number."""
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(*blocks)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes_df = rows.groupBy(*groups, *blocks).agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    offset = (
        F.coalesce(F.sum("size").over(preceding_window), F.lit(0)) - F.col("first") + 1
    )
    return block_sizes_df.select(*groups, *blocks, offset.alias("_shift"))
