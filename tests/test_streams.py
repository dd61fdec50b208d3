"""Streaming tests on synthetic messages: batch boundary independence and exactly-once output across restarts and crashes."""

import logging
import math
import random
import time
from collections import Counter
from datetime import timedelta
from functools import partial
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.jobs.reports import Dashboard
from cardsieve.models import voting
from cardsieve.models.registry import ModelRegistry
from cardsieve.plans import inputs, streams, streams_sql
from cardsieve.plans.inputs_sql import (
    ALERT_SELECT_LIST,
    DECODED,
    FINITE_TXN_SELECT_LIST,
    IS_ALERT,
    HAS_VALID_KEY,
    SCORED_MESSAGES,
    TXN_SELECT_LIST,
)
from cardsieve.schema import ALERT_WRITE_SCHEMA, TXN_COLUMNS
from cardsieve.sources import tables
from cardsieve.sources.alert_store import AlertTable
from cardsieve.sources.published import CheckpointMismatchError
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming import bursts, lag, monitors, records, rollover
from cardsieve.streaming.dashboard import poll_alert_table, start_live_dashboard
from cardsieve.streaming.running import await_completion
from cardsieve.streaming.scorer import score_messages, start_scorer
from tests.comparing import (
    to_sorted_pandas,
    to_tuples,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    sql_to_pandas,
)
from tests.made_up import (
    NAN,
    START_TIME,
    add_file,
    make_forest,
    make_df,
    make_message,
    random_nodes,
    make_step_tree_nodes,
    make_txn,
    reference_predict_proba,
)

# Under this forest v1=0 scores 0.125, v1=1 scores 0.625 and v1=2 scores 0.875.
FOREST = make_forest(make_step_tree_nodes())


class StreamHarness:
    """Input topic plus output and checkpoint directories for one streaming query."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = f"{folder}/output"
        self.progress = f"{folder}/progress"
        self.topic = inputs.topic(str(folder))

    def send(self, *messages):
        add_file(self.folder, "txn_messages", messages)

    def messages(self):
        return self.topic.subscribe(self.spark)

    def scored(self):
        return score_messages(self.messages(), FOREST)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)


@pytest.mark.parametrize(
    "name",
    [
        "score_stream_to_alerts",
        "live_dashboard",
        "stream_score_archive",
        "stream_hourly_quality",
        "stream_sliding_alert_rate",
        "stream_score_drift",
        "stream_alert_bursts",
        "stream_model_rollover",
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, odd_dir, one_file_per_batch, name
):
    assert_matches_sql(
        getattr(streams, name)(spark, odd_dir),
        odd_dir,
        getattr(streams_sql, name.upper()),
    )


def test_scorer_reports_counts_logs_preview_and_resumes_from_checkpoint(
    spark, rig, caplog
):
    table = AlertTable(spark, rig.output)
    rig.send(
        make_message(0, second=9, v1=1),
        make_message(1),
        make_message(2, v2=NAN),
        make_message(3, v1=2, amount=None),
    )
    assert await_completion(
        start_scorer(rig.messages(), FOREST, table, rig.progress)
    ) == {"rows": 4, "skipped": 1}
    assert table.set_aside().collect() == [(100.0, None, 0.875, 1.0, 0.0)]

    late_message = make_message(4, second=1, v1=2)
    rig.send(
        late_message, *(make_message(5 + i, txn_time=i, clazz=1) for i in range(30))
    )
    with caplog.at_level(logging.INFO, "cardsieve"):
        assert (
            await_completion(start_scorer(rig.messages(), FOREST, table, rig.progress))[
                "rows"
            ]
            == 31
        )
    false_negatives = [(i, 5.0, 0.125, 0.0, 1.0) for i in range(30)]
    assert sorted(table.read().collect()) == [
        *false_negatives,
        (100.0, 5.0, 0.625, 1.0, 0.0),
    ]
    preview = next(
        text for text in caplog.messages if text.startswith("Alerts of batch 1")
    )
    assert len(preview.splitlines()) == 2 + 20


def test_scorer_rejects_mismatched_checkpoint(spark, rig, tmp_path):
    rig.send(make_message(0, v1=1))
    await_completion(
        start_scorer(
            rig.messages(), FOREST, AlertTable(spark, rig.output), rig.progress
        )
    )
    for output_dir, checkpoint_dir in [
        (f"{tmp_path}/other", rig.progress),
        (rig.output, f"{tmp_path}/fresh"),
    ]:
        with pytest.raises(CheckpointMismatchError):
            start_scorer(
                rig.messages(), FOREST, AlertTable(spark, output_dir), checkpoint_dir
            )


def test_archive_and_notifications_reject_mismatched_checkpoint(rig, tmp_path):
    rig.send(make_message(0, v1=1))
    for name, start_query in [
        ("archive", partial(records.start_archive, rig.messages(), FOREST)),
        ("notifications", partial(records.start_notifications, rig.scored())),
    ]:
        await_completion(
            start_query(f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress")
        )
        with pytest.raises(CheckpointMismatchError):
            start_query(f"{tmp_path}/{name}", f"{tmp_path}/fresh")


def test_filter_affected_bursts_matches_on_amount_and_time_range(spark):
    affected = [(5.0, 0.0, 400.0), (5.0, 1600.0, 1700.0), (5.0, 0.0, None)]
    unaffected = [(5.0, 0.0, 399.0), (5.0, 1601.0, 1700.0), (6.0, 900.0, 1100.0)]
    writes_df = tables.create_small_dataframe(
        spark,
        affected + unaffected,
        "amount double, first_time double, last_time double",
    )
    flagged_df = tables.create_small_dataframe(
        spark, [(5.0, 1000.0)], "amount double, txn_time double"
    )
    assert_same_rows(
        bursts.filter_affected_bursts(writes_df, flagged_df).collect(), affected
    )


def test_rollover_scores_each_message_with_one_compiled_forest_among_large_models(
    spark, tmp_path
):
    forests = [
        make_forest(random_nodes(random.Random(i), i, trees=40, depth=5))
        for i in range(6)
    ]
    assert sum(len(forest.nodes) for forest in forests) > voting.MAX_COMPILED_NODES
    add_file(
        tmp_path, "forest_nodes", [node for forest in forests for node in forest.nodes]
    )
    add_file(
        tmp_path,
        "forest_models",
        [(i, START_TIME + timedelta(seconds=i), 40, 5) for i in range(6)],
    )
    messages_df = make_df(
        spark, "txn_messages", [make_message(i, second=i) for i in range(6)]
    )

    scored_df = rollover.score_as_of_send_time(
        messages_df, ModelRegistry(spark, str(tmp_path))
    )
    assert (
        "EvalPython" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )
    expected = [
        (i, i, reference_predict_proba(forest, [0.0] * 28))
        for i, forest in enumerate(forests)
    ]
    assert sorted(row[1:4] for row in scored_df.collect()) == expected


def test_summary_does_not_double_count_after_crash(spark, rig, crash_after_storing):
    def run_stream():
        await_completion(
            monitors.start_summary_stream(
                monitors.compute_hourly_metrics(rig.scored()), rig.output, rig.progress
            )
        )

    rig.send(make_message(0, v1=1, clazz=1), make_message(1, txn_time=-1))
    with crash_after_storing():
        run_stream()
    rig.send(make_message(2, v1=2))
    run_stream()
    assert sorted(monitors.read_summary(spark, rig.output).collect()) == [
        (-1, 1, 0, 0, 0, 0, 0.125),
        (0, 2, 2, 1, 1, 0, 0.75),
    ]


def test_late_message_merges_two_bursts_after_crash(spark, rig, crash_after_storing):
    def run_stream():
        await_completion(
            bursts.start_burst_detection(rig.scored(), rig.output, rig.progress)
        )

    rig.send(
        *(
            make_message(i, v1=1, txn_time=txn_time)
            for i, txn_time in enumerate([-600, 0, 1200, 1800.5])
        )
    )
    with crash_after_storing():
        run_stream()
    isolated_burst = (5.0, 1800.5, 1800.5, 1, 0.625)
    assert sorted(bursts.read_bursts(spark, rig.output).collect()) == [
        (5.0, -600.0, 0.0, 2, 0.625),
        (5.0, 1200.0, 1200.0, 1, 0.625),
        isolated_burst,
    ]
    rig.send(make_message(4, v1=2, txn_time=600), make_message(5, v1=1, txn_time=-700))
    run_stream()
    assert sorted(bursts.read_bursts(spark, rig.output).collect()) == [
        (5.0, -700.0, 1200.0, 5, 0.875),
        isolated_burst,
    ]


def test_notifications_are_deduplicated_by_payload(spark, data_dir, one_file_per_batch):
    alerts = run_sql(
        data_dir,
        f"SELECT payload, shard_id, msg_offset, {ALERT_SELECT_LIST} FROM {SCORED_MESSAGES} WHERE {IS_ALERT}",
    )
    alerts_by_position = {row[1:3]: row for row in to_tuples(alerts)}
    notifications = streams.stream_resend_suppression(spark, data_dir).collect()
    assert_same_rows(
        notifications, [alerts_by_position[row[:2]][1:] for row in notifications]
    )
    assert sorted(alerts_by_position[row[:2]][0] for row in notifications) == sorted(
        set(alerts["payload"].to_pylist())
    )


def test_notification_deduplication_state_survives_restart(spark, rig):
    def run_and_get_offsets():
        await_completion(
            records.start_notifications(rig.scored(), rig.output, rig.progress)
        )
        return sorted(
            row.msg_offset
            for row in records.read_notifications(spark, rig.output).collect()
        )

    rig.send(make_message(0, v1=1.0))
    assert run_and_get_offsets() == [0]
    duplicate = make_message(1, second=10**7, shard=3, v1=1.0)
    reformatted = make_message(2, v1=1)
    rig.send(duplicate, reformatted)
    assert run_and_get_offsets() == [0, 2]


def test_archive_keeps_all_fields_and_quarantine_keeps_raw_payload(spark, rig, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    for message in (make_message(0, second=-1, v28=7.0), (0, 1, START_TIME, b"\xff{")):
        rig.send(message)
        await_completion(
            records.start_archive(rig.messages(), FOREST, rig.output, rig.progress)
        )
    archived_df = spark.read.parquet(f"{rig.output}/area=archive/sent_date=2025-03-09")
    assert archived_df.select(*TXN_COLUMNS, "fraud_probability").collect() == [
        (*make_txn(v28=7.0), 0.125)
    ]
    all_records_df = records.read_archive(spark, rig.output).select(
        "quarantined", "payload"
    )
    assert sorted(all_records_df.collect()) == [(False, None), (True, b"\xff{")]


def test_running_stream_loads_newly_saved_model(spark, rig, tmp_path):
    def save_model(model_id, second, fraud_share):
        add_file(
            tmp_path, "forest_nodes", make_step_tree_nodes(model_id, [fraud_share] * 3)
        )
        add_file(
            tmp_path,
            "forest_models",
            [(model_id, START_TIME + timedelta(seconds=second), 1, 2)],
        )

    save_model(1, second=10, fraud_share=0.25)
    rig.send(make_message(0, second=9), make_message(1, second=10))
    registry = ModelRegistry(spark, str(tmp_path))
    query = rollover.start_rollover(
        rig.messages(), registry, rig.output, rig.progress, "0 seconds"
    )
    try:
        query.processAllAvailable()
        save_model(2, second=20, fraud_share=0.75)
        rig.send(make_message(2, second=20), make_message(3, second=19))
        query.processAllAvailable()
    finally:
        query.stop()
    scores = sorted(rollover.read_scores(spark, rig.output).drop("shard_id").collect())
    assert scores == [
        (0, None, None, None),
        (1, 1, 0.25, 0.0),
        (2, 2, 0.75, 1.0),
        (3, 1, 0.25, 0.0),
    ]


def test_live_dashboard_recovers_from_crash_and_retracts_overwritten_alerts(
    spark, rig, tmp_path, crash_after_storing
):
    table = AlertTable(spark, f"{tmp_path}/alerts")
    dashboard = Dashboard(spark, rig.output)

    def run_and_get_statistics():
        writes_df = tables.stream_table(
            spark, f"{tmp_path}/alert_writes.parquet", ALERT_WRITE_SCHEMA
        )
        await_completion(
            start_live_dashboard(writes_df, table, dashboard, rig.progress, every=None)
        )
        return dashboard.statistics().collect()

    add_file(
        tmp_path,
        "alert_writes",
        [(5, 1.0, 10.0, 0.75, 1.0, 1.0), (5, 9.0, 90.0, 1.0, 1.0, None)],
    )
    with crash_after_storing():
        run_and_get_statistics()
    assert not dashboard.folder.exists()
    assert run_and_get_statistics() == [(2, 0.875, 50.0, 90.0, 9.0)]

    retraction = (6, 9.0, 90.0, 0.25, 0.0, 1.0)
    stale_write = (4, 1.0, 10.0, 1.0, 1.0, 1.0)
    add_file(
        tmp_path,
        "alert_writes",
        [retraction, stale_write, (6, None, 1.0, 1.0, 1.0, 1.0)],
    )
    assert run_and_get_statistics() == [(1, 0.75, 10.0, 10.0, 1.0)]
    assert dashboard.series().collect() == [(1.0, 0.75)]
    assert table.set_aside().count() == 1


def test_polling_refreshes_dashboard_only_when_alert_table_changes(
    spark, rig, tmp_path
):
    dashboard = Dashboard(spark, f"{tmp_path}/dashboard")
    stop_event = Event()

    def emit_alert(amount):
        rig.send(make_message(amount, v1=1, amount=amount))
        await_completion(
            start_scorer(
                rig.messages(), FOREST, AlertTable(spark, rig.output), rig.progress
            )
        )

    emit_alert(1)
    wait_side_effects = iter([lambda: None, lambda: emit_alert(3), stop_event.set])
    stop_event.wait = lambda _seconds: next(wait_side_effects)()
    poll_alert_table(rig.output, dashboard, stop_event)
    assert len(list(dashboard.folder.commits())) == 2
    assert dashboard.statistics().collect() == [(2, 0.63, 2.0, 3.0, 100.0)]


def test_sliding_window_buckets_out_of_range_times_separately(spark, rig):
    rig.send(
        make_message(0, txn_time=1e300),
        make_message(1, txn_time=-1e19),
        make_message(2, txn_time=-0.5),
    )
    await_completion(
        monitors.start_summary_stream(
            monitors.compute_sliding_alert_rate(rig.scored()), rig.output, rig.progress
        )
    )
    counts = {
        row.window_start: row.scored
        for row in monitors.read_summary(spark, rig.output).collect()
    }
    assert counts == dict.fromkeys(
        [monitors.TOO_EARLY, *range(-3600, 0, 600), monitors.TOO_LATE], 1
    )


@pytest.mark.parametrize(
    "query, in_order",
    [
        (
            streams.stream_replay_history,
            f"SELECT {FINITE_TXN_SELECT_LIST} FROM card_txns ORDER BY txn_id",
        ),
        (
            streams.stream_replay,
            f"SELECT {TXN_SELECT_LIST} FROM {DECODED} ORDER BY sent_at, shard_id, msg_offset",
        ),
    ],
    ids=["history", "messages"],
)
def test_replay_emits_all_rows_in_order_with_bounded_batch_size(
    spark, data_dir, query, in_order
):
    expected = to_tuples(run_sql(data_dir, in_order))
    actual = to_tuples(query(spark, data_dir).toArrow())
    assert len(actual) == len(expected)
    offset = 0
    for batch_no, batch_size in sorted(Counter(row[0] for row in actual).items()):
        assert batch_size <= math.ceil(len(expected) / 4)
        assert_same_rows(
            [row[1:] for row in actual if row[0] == batch_no],
            expected[offset : offset + batch_size],
        )
        offset += batch_size


def test_lag_metrics_account_for_every_message(spark, odd_dir):
    metrics = to_sorted_pandas(
        streams.stream_lag_monitor(spark, odd_dir), "shard_id", "batch_no"
    )
    sent_counts = sql_to_pandas(odd_dir, "FROM txn_messages").shard_id.value_counts()
    scored = sql_to_pandas(
        odd_dir,
        f"SELECT coalesce({IS_ALERT} AND {HAS_VALID_KEY}, false) AS is_stored FROM {SCORED_MESSAGES}",
    )
    assert metrics.batch_no.nunique() >= 3
    assert metrics.consumed.equals(metrics.groupby("shard_id").messages.cumsum())
    assert (
        metrics.consumed + metrics.backlog == metrics.shard_id.map(sent_counts)
    ).all()
    assert (metrics.groupby("shard_id").backlog.last() == 0).all()
    assert (metrics.skipped.sum(), metrics.stored_alerts.sum()) == (
        sent_counts.sum() - len(scored),
        scored.is_stored.sum(),
    )


def test_lag_is_measured_from_arrival_to_write_and_survives_crash(
    spark, rig, tmp_path, crash_after_storing
):
    def run_stream():
        topic = FolderTopic(rig.topic.path, files_per_batch=1)
        table = AlertTable(spark, f"{tmp_path}/alerts")
        await_completion(
            lag.start_monitored_scorer(
                spark, topic, FOREST, table, rig.output, rig.progress
            )
        )

    rig.send(make_message(0, v1=1), make_message(1))
    rig.send(make_message(2), make_message(0, shard=1))
    started_at = time.time()
    with crash_after_storing():
        run_stream()
    run_stream()
    metrics = sorted(lag.read_lag_metrics(spark, rig.output).collect())
    assert [
        (row.batch_no, row.shard_id, row.messages, row.backlog) for row in metrics
    ] == [
        (0, 0, 2, 1),
        (0, 1, 0, 1),
        (1, 0, 1, 0),
        (1, 1, 1, 0),
    ]
    assert (
        started_at <= START_TIME.timestamp() + metrics[0].max_alert_delay <= time.time()
    )
    assert [row.max_alert_delay for row in metrics[1:]] == [None] * 3


def test_alert_delay_uses_arrival_time_for_old_messages(spark, rig, tmp_path):
    started_at = time.time()
    table = AlertTable(spark, f"{tmp_path}/alerts")
    rig.topic.append(make_df(spark, "txn_messages", [make_message(0, v1=1)]))
    await_completion(
        lag.start_monitored_scorer(
            spark, rig.topic, FOREST, table, rig.output, rig.progress
        )
    )
    assert (
        0
        < lag.read_lag_metrics(spark, rig.output).first().max_alert_delay
        < time.time() - started_at
    )


def test_await_completion_propagates_query_exception(rig):
    rig.send(make_message(0))
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        await_completion(
            records.start_parquet_sink(
                rig.messages().selectExpr("1 / msg_offset"), rig.output, rig.progress
            )
        )
