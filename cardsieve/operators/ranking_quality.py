"""How well scores rank frauds above honest transactions. The input is labelled rows with ``fraud_probability``.

Rows are first counted per distinct score, which absorbs the huge ties that forests produce. No pair of rows is
ever formed, and the distinct scores are added up in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.values import round_half_up, sum_where
from cardsieve.functions.verdicts import count_labels, is_fraud, is_legitimate
from cardsieve.operators.ordering import with_row_number, with_running_totals
from cardsieve.sources.scratch import checkpoint_rows
from cardsieve.sources.tables import create_small_dataframe

AUC_DECIMAL_PLACES = 4
REVIEW_BUDGETS_PER_MILLE = (1, 5, 10, 20, 50, 100)
REVIEW_COSTS = (1.0, 5.0, 20.0, 50.0, 100.0)

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.959963984540054


def count_labels_by_score(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count ``frauds`` and ``honest`` per distinct score, with ``_so_far`` (descending score) and ``_total`` sums."""
    score_counts_df = scored.groupBy(*groups, "fraud_probability").agg(*count_labels())
    return with_running_totals(
        score_counts_df, ["frauds", "honest"], [F.desc("fraud_probability")], groups
    )


def ranking_metrics(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, exact ``auc`` (null if either class is absent) and ``average_precision`` per group."""
    precision_sum = F.expr(
        "sum(frauds * (frauds_so_far / (frauds_so_far + honest_so_far)))"
    )
    return (
        count_labels_by_score(scored, groups)
        .groupBy(*groups)
        .agg(
            F.sum("frauds").alias("frauds"),
            F.sum("honest").alias("honest"),
            _auc_aggregate().alias("auc"),
            F.try_divide(precision_sum, F.sum("frauds")).alias("average_precision"),
        )
    )


def compute_exact_auc(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the fraction of (fraud, legitimate) pairs where the fraud scores higher. Ties count as half."""
    return ranking_metrics(scored).first()["auc"]


def compute_exact_auc_by_group(scored: DataFrame, group_col: str) -> dict:
    """Collect the exact ROC AUC for each of a small number of groups, such as models or test periods."""
    return dict(ranking_metrics(scored, [group_col]).select(group_col, "auc").collect())


def auc_confidence(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc``, DeLong ``standard_error`` and 95% interval (``auc_low``, ``auc_high``) per group.

    A row's placement value is the fraction of the other class it is ranked correctly against. AUC is the mean
    placement value of either class, and its variance is derived from the placement variances. The standard error
    and interval are null unless each class has at least two rows.
    """
    placements = {
        "frauds": F.expr(
            "try_divide(honest_total - honest_so_far + honest / 2, honest_total)"
        ),
        "honest": F.expr("try_divide(frauds_so_far - frauds / 2, frauds_total)"),
    }
    variance = sum(
        F.try_divide(
            F.try_divide(F.sum(F.col(label) * placement**2), F.sum(label))
            - _auc_aggregate() ** 2,
            F.sum(label) - 1,
        )
        for label, placement in placements.items()
    )
    auc = F.col("auc")
    margin = _Z_95 * F.col("standard_error")
    return (
        count_labels_by_score(scored, groups)
        .groupBy(*groups)
        .agg(
            *(F.sum(label).alias(label) for label in placements),
            _auc_aggregate().alias("auc"),
            F.sqrt(F.abs(variance)).alias("standard_error"),
        )
        .withColumn("auc_low", F.when(auc - margin < 0, 0.0).otherwise(auc - margin))
        .withColumn("auc_high", F.when(auc + margin > 1, 1.0).otherwise(auc + margin))
    )


def compute_binned_auc(
    scored: DataFrame, group_col: str, num_bins: int = 1000
) -> DataFrame:
    """Approximate ROC AUC per group in one pass, using ``num_bins`` equal steps along each axis.

    Each class is reduced to ``num_bins`` score quantiles, so only sketches are shuffled. Unlike equal-width binning,
    this stays within about 1.5 / ``num_bins`` of the exact AUC however tightly the scores cluster.
    """
    bin_midpoints = F.expr(
        f"array({', '.join(f'{(bin_no + 0.5) / num_bins}D' for bin_no in range(num_bins))})"
    )
    fraud_quantiles, legitimate_quantiles = (
        F.percentile_approx(
            F.when(label_filter, F.col("fraud_probability")),
            bin_midpoints,
            5 * num_bins,
        )
        for label_filter in (is_fraud(), is_legitimate())
    )
    quantiles_df = scored.groupBy(group_col).agg(
        F.struct(*count_labels()).alias("labels"),
        F.concat(fraud_quantiles, legitimate_quantiles).alias("scores"),
    )
    roc_steps_df = (
        quantiles_df.select(
            group_col, "labels", F.posexplode_outer("scores").alias("step", "score")
        )
        .groupBy(group_col, "labels", "score")
        .agg(
            F.count_if(F.col("step") < num_bins).alias("frauds"),
            F.count_if(F.col("step") >= num_bins).alias("honest"),
        )
        .withColumn(
            "frauds_so_far",
            F.sum("frauds").over(
                Window.partitionBy(group_col).orderBy(F.desc("score"))
            ),
        )
    )
    auc_df = roc_steps_df.groupBy(group_col, "labels").agg(
        _auc_aggregate().alias("auc")
    )
    return auc_df.select(
        group_col,
        "labels.*",
        round_half_up(F.col("auc"), AUC_DECIMAL_PLACES).alias("auc"),
    )


def compute_roc_pr_points(scored: DataFrame) -> DataFrame:
    """Compute one ROC and precision-recall curve point per distinct score, numbered in descending score order."""
    score_counts_df = scored.groupBy("fraud_probability").agg(
        *count_labels(), F.lit(1).alias("points")
    )
    return with_running_totals(
        score_counts_df, ["points", "frauds", "honest"], [F.desc("fraud_probability")]
    ).selectExpr(
        "points_so_far AS point_no",
        "fraud_probability",
        "frauds_so_far AS caught",
        "honest_so_far AS false_alarms",
        "try_divide(frauds_so_far, frauds_total) AS fraud_recall",
        "try_divide(honest_so_far, honest_total) AS false_alarm_rate",
        "frauds_so_far / (frauds_so_far + honest_so_far) AS alert_precision",
    )


def compute_budget_capture(
    scored: DataFrame, budgets: Sequence[int] = REVIEW_BUDGETS_PER_MILLE
) -> DataFrame:
    """Compute the fraud caught by reviewing the top-scoring rows, for each budget given in per mille of all rows.

    Ties are broken by ascending ``txn_id``. A coarse histogram first prunes scores that fall outside every budget,
    so only the top rows are sorted.
    """
    txns = checkpoint_rows(
        scored.select("txn_id", "amount", "clazz", "fraud_probability")
    )
    score_bin = F.floor(F.col("fraud_probability") * 1000)
    histogram = sorted(
        txns.groupBy(score_bin).agg(F.count("*"), F.count_if(is_fraud())).collect(),
        reverse=True,
    )
    total_rows = sum(row_count for _, row_count, _ in histogram)
    total_frauds = sum(fraud_count for _, _, fraud_count in histogram)
    quotas = [(budget, -(-total_rows * budget // 1000)) for budget in budgets]
    remaining_rows = max(quota for _, quota in quotas)
    min_bin = 0
    for bin_no, row_count, _ in histogram:
        if remaining_rows > 0:
            remaining_rows = remaining_rows - row_count
            min_bin = bin_no

    ranked_df = with_row_number(
        txns.where(score_bin >= min_bin), "rank", F.desc("fraud_probability"), "txn_id"
    )
    captured_df = (
        ranked_df.withColumn(
            "reviewed", F.explode(F.lit(sorted({quota for _, quota in quotas})))
        )
        .where(F.col("rank") <= F.col("reviewed"))
        .groupBy("reviewed")
        .agg(
            F.count_if(is_fraud()).alias("caught"),
            sum_where(is_fraud(), "amount").alias("caught_amount"),
            F.min("fraud_probability").alias("lowest_probability"),
        )
    )
    return (
        create_small_dataframe(
            scored.sparkSession, quotas, "budget_per_mille int, reviewed bigint"
        )
        .join(captured_df, "reviewed", "left")
        .fillna(0, ["caught", "caught_amount"])
        .withColumn("fraud_recall", F.try_divide("caught", F.lit(total_frauds)))
        .select(
            "budget_per_mille",
            "reviewed",
            "caught",
            "caught_amount",
            "fraud_recall",
            "lowest_probability",
        )
    )


def find_cost_optimal_thresholds(
    scored: DataFrame, review_costs: Sequence[float] = REVIEW_COSTS
) -> DataFrame:
    """Find the score threshold that maximizes ``net_saving`` for each per-review cost, choosing the highest on ties.

    ``net_saving`` is the total amount of the frauds caught minus the cost of all reviews. Every distinct score is
    evaluated. If no threshold gives a positive saving, nothing is reviewed and the threshold is null.
    """
    aggregates = {
        "reviewed": F.count("*"),
        "caught": F.count_if(is_fraud()),
        "money": sum_where(is_fraud(), "amount"),
    }
    score_totals_df = scored.groupBy("fraud_probability").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    candidate = F.struct(
        F.expr("money_so_far - review_cost * reviewed_so_far").alias("net_saving"),
        F.col("fraud_probability").alias("lowest_probability"),
        F.col("reviewed_so_far").alias("reviewed"),
        F.col("caught_so_far").alias("caught"),
        F.col("money_so_far").alias("caught_amount"),
    )
    costs = [float(cost) for cost in review_costs]
    best_thresholds_df = (
        with_running_totals(
            score_totals_df, list(aggregates), [F.desc("fraud_probability")]
        )
        .withColumn("review_cost", F.explode(F.lit(costs)))
        .where(candidate["net_saving"] > 0)
        .groupBy("review_cost")
        .agg(F.max(candidate).alias("best"))
    )
    return (
        create_small_dataframe(scored.sparkSession, zip(costs), "review_cost double")
        .join(best_thresholds_df, "review_cost", "left")
        .select("review_cost", "best.*")
        .fillna(0, ["net_saving", "reviewed", "caught", "caught_amount"])
    )


def _auc_aggregate() -> Column:
    """Aggregate per-score counts into ROC AUC. Pair counts use decimals, as they overflow 64 bits on large tables."""
    doubled_concordance_sql = (
        "sum(CAST(honest AS decimal(19, 0)) * (2 * frauds_so_far - frauds))"
    )
    return F.expr(
        f"try_divide(double({doubled_concordance_sql}), 2D * sum(frauds) * sum(honest))"
    )
