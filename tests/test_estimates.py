"""Test that sketch-based and nondeterministic results stay within their stated error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.operators.alerts import estimate_key_growth
from cardsieve.operators.ranking_quality import compute_binned_auc, compute_exact_auc
from cardsieve.operators.report import compute_amount_quantiles
from cardsieve.plans import alerts, evaluation, features, reports
from cardsieve.plans.inputs_sql import (
    DAY_NO,
    FEED,
    HAS_VALID_KEY,
    IS_SCORABLE,
    SCORED_LABELLED,
)
from cardsieve.schema import FEATURES
from cardsieve.sources.tables import load_table
from tests.comparing import (
    to_sorted_pandas,
    to_tuples,
    pairwise_auc,
    run_sql,
    sql_to_pandas,
)


def assert_near_quantile(estimate, values, quantile, error):
    lowest_rank = (values < estimate).sum() + 1
    highest_rank = (values <= estimate).sum()
    rank_tolerance = error * len(values) + 1
    assert lowest_rank <= highest_rank
    assert (
        lowest_rank - rank_tolerance
        <= quantile * len(values)
        <= highest_rank + rank_tolerance
    )


def test_bin_edges_approximate_feature_quantiles(spark, data_dir):
    txns_pdf = sql_to_pandas(data_dir, f"FROM card_txns WHERE {IS_SCORABLE}")
    edges_pdf = to_sorted_pandas(
        features.feature_bin_edges(spark, data_dir), "feature", "edge_no"
    )
    expected = [
        [name, edge_no, len(txns_pdf)]
        for name in sorted(FEATURES)
        for edge_no in range(1, 32)
        if len(txns_pdf)
    ]
    assert edges_pdf[["feature", "edge_no", "txns"]].values.tolist() == expected
    assert edges_pdf.groupby("feature").edge.is_monotonic_increasing.all()
    for edge in edges_pdf.itertuples():
        assert_near_quantile(
            edge.edge, txns_pdf[edge.feature], edge.edge_no / 32, error=0.002
        )


def test_amount_quantiles_are_within_tolerance(spark, data_dir):
    amounts_by_day = dict(
        list(
            sql_to_pandas(data_dir, f"SELECT {DAY_NO} AS day_no, amount FROM {FEED}")
            .groupby("day_no")
            .amount
        )
    )
    actual = reports.alert_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (day_no, len(amounts)) for day_no, amounts in amounts_by_day.items()
    ]
    for row in actual:
        for percentile in (50, 90, 99):
            assert_near_quantile(
                row[f"p{percentile}"],
                amounts_by_day[row.day_no],
                percentile / 100,
                error=0.005,
            )


def test_amount_quantiles_are_within_tolerance_beyond_sketch_capacity(spark):
    feed_df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "1D AS txn_time", "double(id) AS amount"
    )
    row = compute_amount_quantiles(feed_df).first()
    for percentile in (50, 90, 99):
        assert_near_quantile(
            row[f"p{percentile}"], np.arange(300_000), percentile / 100, error=0.005
        )


def test_daily_binned_auc_approximates_exact_auc(spark, data_dir):
    scored_pdf = sql_to_pandas(
        data_dir,
        f"SELECT {DAY_NO} AS day_no, * FROM {SCORED_LABELLED} WHERE isfinite(txn_time)",
    )
    actual = sorted(evaluation.roc_auc_binned(spark, data_dir).collect())
    for row, (day_no, day_pdf) in zip(
        actual, scored_pdf.groupby("day_no"), strict=True
    ):
        assert row[:3] == (
            day_no,
            (day_pdf.clazz == 1).sum(),
            (day_pdf.clazz == 0).sum(),
        )
        if row.frauds and row.honest:
            exact_auc = pairwise_auc(day_pdf.clazz, day_pdf.fraud_probability)
            assert round(row.auc, 4) == row.auc == pytest.approx(exact_auc, abs=0.005)
        else:
            assert row.auc is None


def test_binned_auc_handles_tightly_clustered_scores(spark):
    scored_df = spark.range(0, 100_000, numPartitions=6).selectExpr(
        "0 AS day_no",
        "double(id % 10 = 0) AS clazz",
        "0.01 + 1e-9 * (randn(1) + clazz) AS fraud_probability",
    )
    assert compute_binned_auc(scored_df, "day_no").first().auc == pytest.approx(
        compute_exact_auc(scored_df), abs=0.002
    )


def test_distinct_key_estimates_are_within_tolerance(spark, data_dir):
    writes_pdf = sql_to_pandas(data_dir, f"FROM alert_writes WHERE {HAS_VALID_KEY}")
    actual = sorted(alerts.distinct_alert_keys(spark, data_dir).collect())
    seen_keys = set()
    for row, (batch_id, batch_pdf) in zip(
        actual, writes_pdf.groupby("batch_id"), strict=True
    ):
        batch_keys = set(zip(batch_pdf.txn_time, batch_pdf.amount))
        seen_keys |= batch_keys
        assert row[:2] == (batch_id, len(batch_pdf))
        assert row[2:] == pytest.approx(
            (len(batch_keys), len(seen_keys)), rel=0.05, abs=2
        )


def test_duplicate_writes_do_not_change_key_estimates(spark, sample_dir):
    writes_df = load_table(spark, sample_dir, "alert_writes").withColumn(
        "batch_id", F.col("batch_id") % 2
    )
    baseline_df, with_duplicates_df = (
        estimate_key_growth(df).drop("writes")
        for df in (writes_df, writes_df.union(writes_df).repartition(5))
    )
    assert sorted(baseline_df.collect()) == sorted(with_duplicates_df.collect())


def test_preview_returns_up_to_20_rows_per_batch(spark, data_dir):
    writes = to_tuples(run_sql(data_dir, "FROM alert_writes"))
    batch_sizes = Counter(write[0] for write in writes)
    preview_rows = alerts.batch_preview(spark, data_dir).collect()
    expected = [
        (batch_id, i + 1, size)
        for batch_id, size in sorted(batch_sizes.items())
        for i in range(min(size, 20))
    ]
    assert sorted(row[:3] for row in preview_rows) == expected
    assert Counter((row.batch_id, *row[3:]) for row in preview_rows) <= Counter(writes)
