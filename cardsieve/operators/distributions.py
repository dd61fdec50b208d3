"""Compute exact ranks for many columns at once, without a global sort.

The first pass builds a histogram over a fixed grid of cells to find which cells contain the target ranks. The second
pass shuffles only the distinct values in those cells. The grid affects performance but never the result, and a skewed
cell that holds most of a column is still aggregated in parallel.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.ordering import with_running_totals
from cardsieve.sources.scratch import checkpoint_rows

# Each column has at most 2 * CELLS_PER_SIGN + 1 cells, which bounds the size of every window and broadcast over cells.
CELLS_PER_SIGN = 2048


def compute_cumulative_counts(
    values: DataFrame,
    count_exprs: Mapping[str, Column],
    filter_cells: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute cumulative counts at each distinct value in the selected cells, given rows of (column_no, value).

    ``count_exprs`` maps names to count aggregates. For each name ``c``, both the cells passed to ``filter_cells`` and
    the returned rows have ``c`` (their own count), ``c_so_far`` (the inclusive running total) and ``c_total`` (the
    column total).
    """
    aggregates = [count.alias(name) for name, count in count_exprs.items()]
    binned = values.withColumn("cell", _histogram_cell(F.col("value")))
    running_window = Window.partitionBy("column_no").orderBy("cell")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cells = (
        binned.groupBy("column_no", "cell")
        .agg(*aggregates)
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(running_window) for name in count_exprs}
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(total_window) for name in count_exprs}
        )
    )
    cell_key = ["column_no", "cell"]
    selected_cells = filter_cells(cells).select(
        *cell_key,
        *(
            (F.col(f"{name}_so_far") - F.col(name)).alias(f"{name}_below")
            for name in count_exprs
        ),
        *(f"{name}_total" for name in count_exprs),
    )
    selected_cells = F.broadcast(checkpoint_rows(selected_cells))
    value_counts = (
        binned.join(selected_cells, cell_key, "left_semi")
        .groupBy(*cell_key, "value")
        .agg(*aggregates)
    )
    return (
        with_running_totals(value_counts, list(count_exprs), ["value"], cell_key)
        .drop(*(f"{name}_total" for name in count_exprs))
        .join(selected_cells, cell_key)
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far") + F.col(f"{name}_below")
                for name in count_exprs
            }
        )
        .drop("cell", *(f"{name}_below" for name in count_exprs))
    )


def compute_exact_quantiles(values: DataFrame, num_bins: int) -> DataFrame:
    """Return the ``value`` at ascending rank ceil(k * n / num_bins) for each column and ``edge_no`` k < ``num_bins``.

    ``rows_so_far`` counts the values up to and including the edge, and ``rows_total`` is n.
    """
    # The range of bin edges whose ranks fall within a given cell or distinct value.
    first_edge = F.expr(f"((rows_so_far - `rows`) * {num_bins}) div rows_total + 1")
    last_edge = F.expr(
        f"least((rows_so_far * {num_bins}) div rows_total, {num_bins - 1})"
    )
    ranked = compute_cumulative_counts(
        values,
        {"rows": F.count("*")},
        lambda cells: cells.where(first_edge <= last_edge),
    )
    return ranked.where(first_edge <= last_edge).select(
        "column_no",
        F.explode(F.sequence(first_edge, last_edge)).alias("edge_no"),
        "value",
        "rows_so_far",
        "rows_total",
    )


def _histogram_cell(value: Column) -> Column:
    """Map a value to its cell, monotonically even with rounding. The grid is finest near 0, where features are dense."""
    return (
        F.signum(value) * (CELLS_PER_SIGN - CELLS_PER_SIGN / (1 + F.abs(value)))
    ).cast("int")
