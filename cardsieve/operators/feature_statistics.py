"""Feature statistics: column profiles, correlations, class separation and drift."""

import math
from itertools import combinations, groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.values import bin_index_sql, is_finite, name_at
from cardsieve.functions.verdicts import (
    is_fraud,
    is_legitimate,
    is_labelled,
    label_group,
)
from cardsieve.operators.distributions import (
    compute_cumulative_counts,
    compute_exact_quantiles,
)
from cardsieve.operators.features import is_scorable
from cardsieve.operators.matrices import compute_moments
from cardsieve.operators.projection import unpivot_values, with_columns_evaluated_once
from cardsieve.schema import FEATURES
from cardsieve.sources.tables import create_small_dataframe

# A KLL sketch of this size has a normalized rank error below 0.1%.
SKETCH_SIZE = 4096
SKETCH_GROUPS = 100


def profile_columns(txns: DataFrame, columns: list[str]) -> DataFrame:
    """Count null, NaN, infinite and finite values per label group and column, and summarize the finite values."""
    value = F.col("value")
    finite_value = F.when(is_finite("value"), value)
    profile_df = (
        unpivot_values(
            txns.withColumn("label_group", label_group()), columns, "label_group"
        )
        .groupBy("label_group", "column_no")
        .agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(F.isnan(value)).alias("nan_count"),
            F.count_if(F.abs(value) == math.inf).alias("infinite_count"),
            F.count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_samp(finite_value).alias("std_dev"),
        )
    )
    return profile_df.select(
        "label_group",
        name_at(columns, "column_no").alias("column_name"),
        *profile_df.columns[2:],
    )


def compute_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where all columns are finite. Constant columns yield null."""
    moments = compute_moments(df.where(is_finite(*columns)), columns)

    def correlate(i: int, j: int) -> float | None:
        variances = moments.covariance[i, i], moments.covariance[j, j]
        if min(variances) <= 0:
            return None
        return max(
            -1.0,
            min(
                1.0,
                float(moments.covariance[i, j]) / math.prod(map(math.sqrt, variances)),
            ),
        )

    pairs = [
        (columns[i], columns[j], moments.count, correlate(i, j))
        for i, j in combinations(range(len(columns)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, txns bigint, correlation double",
    )


def compute_ks_statistics(txns: DataFrame, columns: list[str]) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov statistic (fraud vs. legitimate) and the value where it occurs."""
    values_df = unpivot_values(txns.where(is_labelled()), columns, "clazz").where(
        is_finite("value")
    )
    count_exprs = {
        "frauds": F.count_if(is_fraud()),
        "honest": F.count_if(is_legitimate()),
    }
    max_gap = F.max(
        F.struct(
            _scaled_cdf_difference("frauds_so_far", "honest_so_far").alias("gap"),
            -F.col("value"),
            "value",
        )
    )
    max_gaps_df = (
        compute_cumulative_counts(values_df, count_exprs, _filter_ks_candidate_cells)
        .groupBy(
            "column_no",
            F.col("frauds_total").alias("frauds"),
            F.col("honest_total").alias("honest"),
        )
        .agg(max_gap.alias("widest"))
    )
    return (
        create_small_dataframe(
            txns.sparkSession, enumerate(columns), "column_no int, column_name string"
        )
        .join(max_gaps_df, "column_no", "left")
        .fillna(0, ["frauds", "honest"])
        .selectExpr(
            "column_name",
            "frauds",
            "honest",
            "try_divide(double(widest.gap), double(frauds) * honest) AS max_gap",
            "if(frauds > 0 AND honest > 0, widest.value, NULL) AS best_cut",
        )
    )


def _scaled_cdf_difference(fraud_sql: str, legitimate_sql: str) -> Column:
    """Return the absolute CDF difference times both class totals, giving an integer that compares exactly."""
    to_decimal = "CAST({} AS decimal(18, 0))".format
    return F.expr(
        f"abs({to_decimal(fraud_sql)} * {to_decimal('honest_total')} - {to_decimal(legitimate_sql)} * {to_decimal('frauds_total')})"
    )


def _filter_ks_candidate_cells(cells: DataFrame) -> DataFrame:
    """Keep the cells that could contain the maximum CDF difference.

    The upper bound for a cell assumes that one class sorts entirely before the other within it.
    """
    fraud_first_gap = _scaled_cdf_difference("frauds_so_far", "honest_so_far - honest")
    legitimate_first_gap = _scaled_cdf_difference(
        "frauds_so_far - frauds", "honest_so_far"
    )
    max_boundary_gap = F.max(
        _scaled_cdf_difference("frauds_so_far", "honest_so_far")
    ).over(Window.partitionBy("column_no"))
    return cells.withColumn("reached", max_boundary_gap).where(
        F.greatest(fraud_first_gap, legitimate_first_gap) >= F.col("reached")
    )


def compute_approx_bin_edges(txns: DataFrame, num_bins: int = 32) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature in one pass over the scorable rows, using KLL sketches.

    Sketches are merged in two stages so that no single task has to read a sketch from every other task.
    """
    sketches = F.array(
        *(F.kll_sketch_agg_double(name, SKETCH_SIZE) for name in FEATURES)
    )
    edges = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([edge_no / num_bins for edge_no in range(1, num_bins)])
    )
    return (
        txns.where(is_scorable())
        .groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(sketches.alias("sketches"))
        .select(F.posexplode("sketches").alias("column_no", "sketch"))
        .groupBy("column_no")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            name_at(FEATURES, "column_no").alias("feature"),
            F.posexplode(edges).alias("edge_no", "edge"),
            F.kll_sketch_get_n_double("sketch").alias("txns"),
        )
        .withColumn("edge_no", F.col("edge_no") + 1)
    )


def compute_psi(
    history_df: DataFrame, live_df: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute each live feature's population stability index (PSI) over exact quantile bins of the historical data."""
    quantiles = sorted(
        compute_exact_quantiles(
            unpivot_values(history_df, FEATURES).where(is_finite("value")), num_bins
        ).collect()
    )
    edges_by_column = {
        column_no: list(rows)
        for column_no, rows in groupby(quantiles, lambda edge: edge.column_no)
    }

    history_counts, live_bin_exprs = [], []
    for column_no, name in enumerate(FEATURES):
        edges = edges_by_column.get(column_no, [])
        cumulative_counts = (
            [0, *(edge.rows_so_far for edge in edges), edges[0].rows_total]
            if edges
            else [0] * (num_bins + 1)
        )
        history_counts += [
            (column_no, name, bin_no, high - low)
            for bin_no, (low, high) in enumerate(pairwise(cumulative_counts))
        ]
        bin_sql = bin_index_sql(name, [edge.value for edge in edges])
        live_bin_exprs.append(f"if(abs({name}) < double('inf'), {bin_sql}, NULL)")

    live_counts_df = (
        with_columns_evaluated_once(
            live_df, bins=F.expr(f"array({', '.join(live_bin_exprs)})")
        )
        .select(F.posexplode("bins").alias("column_no", "bin_no"))
        .groupBy("column_no", "bin_no")
        .agg(F.count("*").alias("live"))
    )
    datasets = ("history", "live")
    bin_counts_df = (
        create_small_dataframe(
            history_df.sparkSession,
            history_counts,
            "column_no int, feature string, bin_no int, history bigint",
        )
        .join(live_counts_df, ["column_no", "bin_no"], "left")
        .fillna(0)
        .withColumns(
            {
                f"{dataset}_values": F.sum(dataset).over(Window.partitionBy("feature"))
                for dataset in datasets
            }
        )
    )
    # Additive smoothing: add 0.5 to every bin count so the logarithm is defined for empty bins.
    history_share, live_share = (
        (F.col(dataset) + 0.5) / (F.col(f"{dataset}_values") + num_bins / 2)
        for dataset in datasets
    )
    psi = F.sum((live_share - history_share) * F.ln(live_share / history_share))
    return bin_counts_df.groupBy("feature", "history_values", "live_values").agg(
        F.when(F.least("history_values", "live_values") > 0, psi).alias("psi")
    )
