"""End-to-end tests for the application and its CLI. The exports and tables used here are synthetic."""

import json
import shlex
from pathlib import Path

import pytest

from cardsieve import cli
from cardsieve.jobs.reports import Dashboard
from cardsieve.plans import exports, streams_sql
from cardsieve.plans.inputs_sql import HAS_VALID_KEY, PARSED_LINES, IS_SCORABLE
from cardsieve.sources.alert_store import read_alerts
from cardsieve.sources.published import PublishedFolder
from cardsieve.streaming import bursts, monitors, records, rollover
from tests.comparing import to_sorted_pandas, assert_matches_sql, sql_to_pandas
from tests.made_up import HEADER, csv_line, make_txn


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session, expands {name} path placeholders and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tables = {
        "txns": "card_txns",
        "topic": "txn_messages",
        "alerts": "stored_alerts",
        "writes": "alert_writes",
    }
    table_paths = {
        name: f"{odd_dir}/{table}.parquet"
        for name, table in {**tables, "model": "forest_nodes"}.items()
    }

    def run_command(command):
        cli.main(shlex.split(command.format(tmp=tmp_path, data=odd_dir, **table_paths)))
        return capsys.readouterr().out.strip()

    return run_command


def test_end_to_end_pipeline_flags_fraud_in_csv_exports(spark, sample_dir):
    flagged_pdf = to_sorted_pandas(
        exports.detect_fraud_end_to_end(spark, sample_dir), "row_no"
    )
    scorable_sql = f"FROM {PARSED_LINES} WHERE {IS_SCORABLE} AND {HAS_VALID_KEY}"
    txns_pdf = sql_to_pandas(
        sample_dir, f"SELECT DISTINCT txn_time, amount, clazz {scorable_sql}"
    )
    keys = list(zip(flagged_pdf.txn_time, flagged_pdf.amount))
    assert keys == sorted(set(keys), reverse=True) and list(flagged_pdf.row_no) == list(
        range(1, len(keys) + 1)
    )
    assert len(flagged_pdf.merge(txns_pdf)) == len(flagged_pdf)
    assert (flagged_pdf.fraud_probability > 0.5).all() and flagged_pdf.high_risk.equals(
        flagged_pdf.fraud_probability > 0.8
    )
    fraud_pdf = txns_pdf[txns_pdf.clazz == 1]
    assert len(fraud_pdf.merge(flagged_pdf, on=["txn_time", "amount"])) >= 0.3 * len(
        fraud_pdf
    )
    assert (flagged_pdf.clazz == 1).mean() >= 0.65


def test_pipeline_stages_run_as_separate_commands(spark, run, tmp_path):
    rows = [
        make_txn(txn_time=i, clazz=i % 2, **{f"v{n}": i % 2 for n in range(1, 29)})
        for i in range(40)
    ]
    (tmp_path / "march.csv").write_text(
        "\n".join([HEADER, "cut,off", *map(csv_line, rows)])
    )

    assert (
        run("train --csv {tmp}/march.csv --model {tmp}/model")
        == "held-out AUC: 1.0; bad lines: 1; skipped rows: 0"
    )
    assert (
        run("publish --csv {tmp}/march.csv --topic {tmp}/topic")
        == "messages: 40; bad lines: 1"
    )
    score_command = "score --topic {tmp}/topic --model {tmp}/model --alerts {tmp}/alerts --progress {tmp}/progress --catch-up"
    assert (run(score_command), run(score_command)) == (
        "messages: 40; skipped: 0",
        "messages: 0; skipped: 0",
    )

    with pytest.raises(FileExistsError, match="already holds"):
        run("detect --csv {tmp}/march.csv --work {tmp}")

    files = sorted(
        Path(run("export-feed --alerts {tmp}/alerts --output {tmp}/feed")).glob(
            "part-*"
        )
    )
    feed = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [record["time"] for record in feed] == list(range(1, 40, 2))
    run("dashboard --alerts {tmp}/alerts --output {tmp}/dashboard")
    statistics_df = spark.read.parquet(
        run("locate --output {tmp}/dashboard") + "/statistics"
    )
    assert statistics_df.collect() == [(20, 1.0, 5.0, 5.0, 39.0)]

    run("ingest --csv {tmp}/march.csv --output {tmp}/typed")
    (bad_line,) = (
        PublishedFolder(spark, f"{tmp_path}/typed")
        .read("lines/area=quarantine")
        .collect()
    )
    assert (Path(bad_line.file_path).name, bad_line.line_no, bad_line.line_text) == (
        "march.csv",
        2,
        "cut,off",
    )


def test_replayed_history_is_read_in_bounded_batches(spark, run, tmp_path):
    topic = run("replay --txns {txns} --topic-folder {tmp}/topic --batch-size 300")
    stdout = run(
        "score --model {model} --alerts {tmp}/alerts --progress {tmp}/progress --catch-up --topic "
        + topic
    )
    assert stdout.startswith("messages: 440;")
    assert PublishedFolder(spark, f"{tmp_path}/alerts").latest().batch_id > 0


@pytest.mark.parametrize(
    "line, printed",
    [
        ("score-table --txns {txns} --model {model} --output {tmp}", "scored: "),
        (
            "backfill --txns {txns} --model {model} --alert-folder {tmp}",
            "stored alerts: ",
        ),
        ("upsert --alerts {alerts} --writes {writes} --output {tmp}", "inserted"),
        (
            "rescore --alerts {alerts} --txns {txns} --model {model} --output {tmp}",
            "deleted",
        ),
        ("compact-log --writes {writes} --output {tmp}", "keys: "),
        ("audit --topic-folder {topic} --output {tmp}", "malformed"),
        ("edition --alerts {alerts} --output {tmp}", ""),
        ("export-models --registry {data} --output {tmp}", "model-9"),
        ("trial --vary weights --txns {txns} --model {tmp}", "fraud_recall"),
        (
            "retrain --txns {txns} --registry {tmp}/registry --model {tmp}",
            "current model: 1",
        ),
    ],
    ids=lambda text: text.partition(" ")[0],
)
def test_batch_commands_publish_their_output(spark, run, tmp_path, line, printed):
    assert printed in run(line)
    assert PublishedFolder(spark, str(tmp_path)).exists()


@pytest.mark.parametrize(
    "line, read, statement",
    [
        (
            "score-latest --topic {topic} --registry {data} --alerts",
            read_alerts,
            "STREAM_ALERTS",
        ),
        (
            "watch-lag --topic-folder {topic} --model {model} --output {tmp}/lag --alerts",
            read_alerts,
            "STREAM_ALERTS",
        ),
        (
            "score-as-sent --topic {topic} --registry {data} --output",
            rollover.read_scores,
            "STREAM_MODEL_ROLLOVER",
        ),
        (
            "incidents --topic {topic} --model {model} --output",
            bursts.read_bursts,
            "STREAM_ALERT_BURSTS",
        ),
        (
            "watch-quality --topic {topic} --model {model} --output",
            monitors.read_summary,
            "STREAM_HOURLY_QUALITY",
        ),
        (
            "watch-rate --topic {topic} --model {model} --output",
            monitors.read_summary,
            "STREAM_SLIDING_ALERT_RATE",
        ),
        (
            "watch-drift --topic {topic} --model {model} --txns {txns} --output",
            monitors.read_summary,
            "STREAM_SCORE_DRIFT",
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_streaming_command_output_matches_reference_sql(
    spark, run, odd_dir, tmp_path, line, read, statement
):
    run(line + " {tmp}/output --progress {tmp}/progress --catch-up")
    assert_matches_sql(
        read(spark, f"{tmp_path}/output"), odd_dir, getattr(streams_sql, statement)
    )


def test_archive_notify_learn_and_dashboard_commands_persist_output(
    spark, run, odd_dir, tmp_path
):
    for command in [
        "archive --topic {topic} --model {model}",
        "notify --topic {topic} --model {model}",
        "learn --topic {topic} --txns {txns} --registry {data}",
        "live-dashboard --writes {writes} --alert-folder {tmp}/alerts",
    ]:
        subcommand = command.split()[0]
        run(
            f"{command} --output {tmp_path}/{subcommand} --progress {tmp_path}/{subcommand}-progress --catch-up"
        )
    assert records.read_archive(spark, f"{tmp_path}/archive").count() == len(
        sql_to_pandas(odd_dir, "FROM txn_messages")
    )
    assert not records.read_notifications(spark, f"{tmp_path}/notify").isEmpty()
    assert (
        not PublishedFolder(spark, f"{tmp_path}/learn").read("journal").first().promoted
    )
    assert (
        Dashboard(spark, f"{tmp_path}/live-dashboard").statistics().first().alert_count
        > 0
    )


def test_query_command_prints_or_saves_results(spark, run, tmp_path):
    assert "alert_count" in run("query alert_count --data {data}")
    run("query alert_count --data {data} --save {tmp}/saved")
    assert spark.read.parquet(f"{tmp_path}/saved").columns == ["alert_count"]


def test_dashboard_trigger_interval_is_three_seconds_unless_overridden():
    base_args = (
        "live-dashboard --writes w --alert-folder a --output o --progress p".split()
    )
    intervals = [
        cli.build_parser().parse_args(base_args + extra_args).every
        for extra_args in ([], ["--every", "1 hour"], ["--catch-up"])
    ]
    assert intervals == ["3 seconds", "1 hour", None]
