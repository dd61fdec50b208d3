"""Test the contents of published report files and edge cases in report metrics."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardsieve.functions.values import round_half_up
from cardsieve.jobs.application import (
    build_dashboard,
    export_alert_table,
    publish_snapshot,
)
from cardsieve.jobs.reports import Dashboard, export_feed, read_feed
from cardsieve.operators import report
from cardsieve.plans import reports, reports_sql, steps
from cardsieve.plans.inputs_sql import ALERT_SELECT_LIST, FEED
from cardsieve.sources.tables import create_small_dataframe, table_path
from tests.comparing import to_tuples, assert_matches_sql, run_sql
from tests.made_up import NAN, add_file, make_df

ALERTS_BY_TIME_SQL = f"SELECT {ALERT_SELECT_LIST} FROM {FEED} ORDER BY txn_time, amount"


def files_in_name_order(directory):
    files = sorted(Path(directory).rglob("part-*"))
    assert len(files) > 1
    return files


def test_feed_is_sorted_across_files_and_has_all_five_fields(spark, odd_dir, tmp_path):
    feed_dir = export_alert_table(
        spark, table_path(odd_dir, "stored_alerts"), str(tmp_path)
    )
    lines = [
        line
        for file in files_in_name_order(feed_dir)
        for line in file.read_text().splitlines()
    ]
    records = list(map(json.loads, lines))
    assert {tuple(record) for record in records} == {
        ("time", "amount", "fraud_probability", "prediction", "clazz")
    }
    assert [tuple(record.values()) for record in records] == to_tuples(
        run_sql(odd_dir, ALERTS_BY_TIME_SQL)
    )
    assert sorted(
        row.record for row in steps.alert_json_export(spark, odd_dir).collect()
    ) == sorted(lines)


def test_dashboard_table_is_in_reverse_series_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardsieve.jobs.reports.PAGE_ROWS", 5)
    views_dir = (
        build_dashboard(spark, table_path(odd_dir, "stored_alerts"), str(tmp_path))
        .folder.latest()
        .path
    )
    series, table = (
        [
            row
            for file in files_in_name_order(f"{views_dir}/{name}")
            for row in to_tuples(pq.ParquetFile(file).read())
        ]
        for name in ("series", "table")
    )
    feed = to_tuples(run_sql(odd_dir, ALERTS_BY_TIME_SQL))
    assert series == [(time, probability) for time, _, probability, *_ in feed]
    assert table[::-1] == [
        (time, amount, int(1000 * p + 0.5) / 1000, p > 0.8)
        for time, amount, p, *_ in feed
    ]


def test_snapshot_publish_is_atomic_for_external_readers(spark, tmp_path):
    def read_snapshot():
        snapshot_dir = (
            tmp_path
            / "address"
            / json.loads((tmp_path / "address/latest.json").read_text())["folder"]
        )
        feed = [
            json.loads(line)
            for file in snapshot_dir.glob("feed/part-*")
            for line in file.read_text().splitlines()
        ]
        row_counts = {
            len(feed),
            len(pq.read_table(snapshot_dir / "series")),
            len(pq.read_table(snapshot_dir / "table")),
        }
        return row_counts, to_tuples(pq.read_table(snapshot_dir / "statistics"))

    alerts_path = add_file(
        tmp_path, "stored_alerts", [(1.0, 78.90149, 0.76956, 1.0, 1.0)]
    )
    publish_snapshot(spark, alerts_path, f"{tmp_path}/address")
    first_snapshot = {1}, [(1, 0.77, 78.9, 78.9, 1.0)]
    assert read_snapshot() == first_snapshot

    add_file(tmp_path, "stored_alerts", [(2.0, 1.1, 0.9, 1.0, None)])
    with patch(
        "cardsieve.jobs.reports._write_records", side_effect=OSError
    ), pytest.raises(OSError):
        publish_snapshot(spark, alerts_path, f"{tmp_path}/address")
    assert read_snapshot() == first_snapshot
    publish_snapshot(spark, alerts_path, f"{tmp_path}/address")
    assert read_snapshot() == ({2}, [(2, 0.83, 40.0, 78.9, 2.0)])


def test_export_replaces_previous_export(spark, tmp_path):
    false_positive = (1.0, 1.0, 0.9, 1.0, 0.0)
    false_negative = (2.0, 2.0, 0.1, 0.0, 1.0)
    for filter_column, expected in [
        ("prediction", false_positive),
        ("clazz", false_negative),
    ]:
        export_feed(
            make_df(spark, "stored_alerts", [false_positive, false_negative]),
            str(tmp_path),
            filter_column,
        )
        assert read_feed(spark, str(tmp_path)).collect() == [(1, *expected)]


@pytest.mark.parametrize("publish", [export_alert_table, build_dashboard])
def test_unreadable_table_raises_instead_of_publishing_empty_report(
    spark, tmp_path, publish
):
    (tmp_path / "torn.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(AnalysisException):
        publish(spark, f"{tmp_path}/missing", f"{tmp_path}/output")
    with pytest.raises(Exception, match="torn.parquet"):
        publish(spark, f"{tmp_path}/torn.parquet", f"{tmp_path}/output")
    assert not Dashboard(spark, f"{tmp_path}/output").folder.exists()


def test_negative_maxima_are_clamped_to_zero(spark):
    refunds_df = make_df(
        spark,
        "stored_alerts",
        [(-5.0, -1.0, 0.5, 1.0, None), (-9.0, -3.0, 1.0, 1.0, 0.0)],
    )
    assert report.compute_feed_statistics(refunds_df).collect() == [
        (2, 0.75, -2.0, 0.0, 0.0)
    ]


def test_high_risk_requires_unrounded_score_strictly_above_threshold(spark):
    feed_df = create_small_dataframe(
        spark, [(0.8,), (0.8004,), (NAN,), (None,)], "fraud_probability double"
    )
    assert [row.high_risk for row in report.tag_high_risk(feed_df).collect()] == [
        False,
        True,
        False,
        False,
    ]


def test_round_half_up_rounds_ties_up_and_preserves_large_values(spark):
    cases = {0.125: 0.13, 1.005: 1.0, -0.125: -0.12, 1e300: 1e300, None: None}
    df = create_small_dataframe(spark, [(value,) for value in cases], "value double")
    assert dict(df.select("value", round_half_up(F.col("value"), 2)).collect()) == cases


def test_hourly_trend_lookback_spans_block_boundaries(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(report, "HOURS_PER_BLOCK", 30)
    assert_matches_sql(
        reports.alert_hourly_trend(spark, odd_dir),
        odd_dir,
        reports_sql.ALERT_HOURLY_TREND,
    )


def test_downsample_uses_first_bucket_when_all_timestamps_are_equal(spark):
    feed_df = make_df(
        spark,
        "stored_alerts",
        [(4.0, amount, 0.75, 1.0, 1.0) for amount in (3.0, 1.0, 2.0)],
    )
    assert report.downsample(feed_df).collect() == [(0, 4.0, 1.0, 0.75, 3)]
