"""Tests for published folders, alert stores, topics and shared scratch storage."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from cardsieve.jobs.alert_upkeep import (
    AlertWriteLog,
    backfill_alerts,
    rescore_alerts,
    upsert_alerts,
)
from cardsieve.plans import steps
from cardsieve.schema import MESSAGE_SCHEMA
from cardsieve.session import apply_default_settings
from cardsieve.sources import keyed_table, published
from cardsieve.sources.alert_store import (
    AlertTable,
    Connector,
    DatabaseAlertTable,
    open_alert_store,
    read_alerts,
)
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    get_shared_root,
)
from cardsieve.sources.tables import create_small_dataframe
from cardsieve.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.made_up import (
    INF,
    START_TIME,
    add_file,
    make_forest,
    make_df,
    make_step_tree_nodes,
    make_txn,
)


def test_failed_write_preserves_previous_tables(spark, tmp_path):
    folder = PublishedFolder(spark, str(tmp_path))
    folder.replace(first=spark.range(1), second=spark.range(2))
    files_before = sorted(os.listdir(tmp_path))
    with pytest.raises(PySparkException):
        folder.replace(
            first=spark.range(5),
            second=spark.range(5).selectExpr("1 div (id - 4) AS id"),
        )
    assert (folder.read("first").count(), folder.read("second").count()) == (1, 2)
    assert sorted(os.listdir(tmp_path)) == files_before


def test_write_is_not_visible_until_committed(spark, tmp_path):
    writer = PublishedFolder(spark, str(tmp_path))
    reader = PublishedFolder(spark, str(tmp_path))
    with writer.commit() as path:
        spark.range(3).write.parquet(f"{path}/rows")
        assert not reader.exists()
    assert reader.read("rows").count() == 3


def test_writer_deletes_only_its_own_expired_snapshots(spark, tmp_path, setting):
    def publish(folder):
        with folder.commit() as path:
            return path

    previous_run_snapshot = publish(PublishedFolder(spark, str(tmp_path)))
    folder = PublishedFolder(spark, str(tmp_path))
    snapshots = [publish(folder) for _ in range(105)]
    assert folder.latest().path == snapshots[-1] and all(map(os.path.exists, snapshots))
    assert published.resolve_latest_version(spark, str(tmp_path)) == (
        106,
        snapshots[-1],
    )

    setting(published.RETENTION_SETTING, "0")
    snapshots.append(publish(folder))
    assert os.path.exists(previous_run_snapshot)
    assert list(filter(os.path.exists, snapshots)) == snapshots[-1:]


@pytest.mark.parametrize("broadcast_writes", [0, 100])
def test_upsert_keeps_precedence_and_skips_replayed_batches_after_compaction(
    spark, tmp_path, monkeypatch, broadcast_writes
):
    monkeypatch.setattr(keyed_table, "LARGE_SNAPSHOT_BYTES", 1)
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_WRITES", broadcast_writes)
    table = KeyedTable(spark, str(tmp_path), "id bigint, version bigint", ["id"])

    def upsert_batch(batch_id, version, key_range):
        table.upsert(
            spark.range(*key_range).withColumn("version", F.lit(version)),
            batch_id,
            F.array("version"),
        )

    upsert_batch(0, version=5, key_range=(0, 2))
    pre_compaction_df = table.read()
    table.compact()
    upsert_batch(0, version=9, key_range=(0, 4))
    upsert_batch(1, version=4, key_range=(1, 3))
    assert sorted(table.read().collect()) == [(0, 5), (1, 5), (2, 4)]
    upsert_batch(2, version=6, key_range=(0, 1))
    assert sorted(table.read().collect()) == [(0, 6), (1, 5), (2, 4)]
    assert sorted(pre_compaction_df.collect()) == [(0, 5), (1, 5)]


@pytest.mark.parametrize("stored_rows, compacted", [(10, True), (200_000, False)])
def test_compacts_only_when_batches_exceed_snapshot_size(
    spark, tmp_path, monkeypatch, stored_rows, compacted
):
    monkeypatch.setattr(keyed_table, "COMPACTION_CHECK_BATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(stored_rows))
    for batch_id in range(2):
        table.upsert(spark.range(-1, 5), batch_id)
    assert (table.folder.latest().batch_id is None) == compacted
    assert table.read().count() == stored_rows + 1


def test_upsert_is_idempotent_and_quarantines_null_keys(spark, tmp_path):
    stored_df = make_df(
        spark, "stored_alerts", [(1.0, 1.0, 0.9, 1.0, 1.0), (2.0, 2.0, 0.6, 1.0, 0.0)]
    )
    writes_df = make_df(
        spark,
        "alert_writes",
        [(0, 1.0, 1.0, 0.1, 0.0, None), (0, None, 3.0, 0.7, 1.0, 1.0)],
    )
    table = AlertTable(spark, str(tmp_path))
    for _ in range(2):
        upsert_alerts(stored_df, writes_df, table)
        stored_df = read_alerts(spark, str(tmp_path))
        assert sorted(stored_df.collect()) == [
            (1.0, 1.0, 0.1, 0.0, None),
            (2.0, 2.0, 0.6, 1.0, 0.0),
        ]
        assert table.folder.read("set_aside").collect() == [
            (0, None, 3.0, 0.7, 1.0, 1.0)
        ]


def test_backfill_is_idempotent_and_rescore_deletes_stale_alerts(spark, tmp_path):
    rows = [
        make_txn(v1=2.0),
        make_txn(v1=1.0),
        make_txn(),
        make_txn(txn_time=7.0, clazz=1.0),
        make_txn(v1=2.0, amount=INF),
    ]
    txns = make_df(spark, "card_txns", [(i, *row) for i, row in enumerate(rows)])
    table = AlertTable(spark, f"{tmp_path}/absent")
    for _ in range(2):
        stored_df = backfill_alerts(txns, make_forest(make_step_tree_nodes()), table)
        assert sorted(stored_df.collect()) == [
            (7.0, 5.0, 0.125, 0.0, 1.0),
            (100.0, 5.0, 0.625, 1.0, 0.0),
        ]
        assert [row.txn_id for row in table.folder.read("set_aside").collect()] == [4]

    rescore_alerts(
        table.read(), txns, make_forest(make_step_tree_nodes(shares=[0.25] * 3)), table
    )
    assert table.read().collect() == [(7.0, 5.0, 0.25, 0.0, 1.0)]


def test_log_compaction_preserves_current_state(spark, tmp_path):
    path = add_file(
        tmp_path,
        "alert_writes",
        [(1, 1.0, 1.0, 0.9, 1.0, 1.0)] * 2 + [(2, None, 1.0, 0.9, 1.0, 1.0)],
    )
    log = AlertWriteLog(spark, path, f"{tmp_path}/compacted")
    assert (
        log.compact().collect()
        == log.current().collect()
        == [(1.0, 1.0, 0.9, 1.0, 1.0, 1, 2)]
    )
    add_file(tmp_path, "alert_writes", [(3, 1.0, 1.0, 0.2, 0.0, None)])
    assert (
        log.current().collect()
        == log.compact().collect()
        == [(1.0, 1.0, 0.2, 0.0, None, 3, 3)]
    )
    assert log.folder.read("set_aside").count() == 1


def test_log_compaction_includes_late_and_split_batches(spark, tmp_path):
    path = add_file(tmp_path, "alert_writes", [(5, 1.0, 1.0, 0.9, 1.0, 1.0)])
    log = AlertWriteLog(spark, path, f"{tmp_path}/compacted")
    log.compact()
    add_file(
        tmp_path,
        "alert_writes",
        [(3, 2.0, 2.0, 0.6, 1.0, 0.0), (3, 1.0, 1.0, 1.0, 1.0, 1.0)],
    )
    add_file(tmp_path, "alert_writes", [(5, 3.0, 3.0, 0.7, 1.0, None)])
    expected = [
        (1.0, 1.0, 0.9, 1.0, 1.0, 5, 2),
        (2.0, 2.0, 0.6, 1.0, 0.0, 3, 1),
        (3.0, 3.0, 0.7, 1.0, None, 5, 1),
    ]
    for read_fn in (log.current, log.compact, log.compact, log.current):
        assert sorted(read_fn().collect()) == expected


def test_read_alerts_raises_on_missing_or_incompatible_table(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/foreign")
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty", "foreign"):
        with pytest.raises(AnalysisException):
            read_alerts(spark, f"{tmp_path}/{name}")


def test_database_write_deduplicates_by_key_and_quarantines_null_keys(spark, tmp_path):
    fake_connector = Connector("parquet", {"path": f"{tmp_path}/database"})
    table = DatabaseAlertTable(
        fake_connector, PublishedFolder(spark, f"{tmp_path}/keyless")
    )
    writes = [
        (1, 1.0, 2.0, 0.9, 1.0, 1.0),
        (2, 1.0, 2.0, 0.6, 1.0, None),
        (3, None, 2.0, 0.7, 1.0, 0.0),
    ]
    table.write_batch(make_df(spark, "alert_writes", writes), 0, F.array("batch_id"))
    assert spark.read.parquet(f"{tmp_path}/database").columns[0] == "time"
    assert spark.read.parquet(f"{tmp_path}/database").first().write_micros == 2
    assert fake_connector.read(spark).collect() == [writes[1][1:]]
    assert table.keyless.read("set_aside").collect() == [writes[2]]


def test_open_alert_store_parses_uris(spark, tmp_path):
    store = open_alert_store(
        spark, "cassandra://db.example:9042/cards/flagged?ttl=60", str(tmp_path)
    )
    assert store.connector.options == {
        "spark.cassandra.connection.host": "db.example:9042",
        "keyspace": "cards",
        "table": "flagged",
        "ttl": "60",
    }
    assert (
        open_alert_store(spark, f"{tmp_path}/alerts", str(tmp_path)).folder.root
        == f"{tmp_path}/alerts"
    )
    with pytest.raises(ValueError, match="keyspace/table"):
        open_alert_store(spark, "cassandra://db.example/cards", str(tmp_path))


def test_open_topic_parses_uris():
    kafka_topic = open_topic(
        "kafka://a.example:9092,b.example:9092/cards?maxOffsetsPerTrigger=50"
    )
    assert kafka_topic.read_options(cores=12) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "cards",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
        "minPartitions": "12",
    }
    for folder_topic in (
        FolderTopic("/topics/cards"),
        FolderTopic("hdfs:///topics/cards", files_per_batch=3),
    ):
        assert open_topic(folder_topic.address) == folder_topic


def test_converts_kafka_records_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = KafkaTopic.as_messages(
        create_small_dataframe(spark, [(b"", b"{}", "cards", 2, 7, START_TIME)], schema)
    )
    expected_df = create_small_dataframe(
        spark, [(2, 7, START_TIME, b"{}")], MESSAGE_SCHEMA
    )
    assert (messages_df.dtypes, messages_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_folder_topic_offsets_are_unique_per_shard(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", file_messages=3)
    for _ in range(2):
        topic.publish(
            spark.range(0, 20, numPartitions=3).selectExpr(
                "binary(string(id)) AS payload"
            )
        )
    assert (
        topic.read(spark).select("shard_id", "msg_offset").distinct().count()
        == topic.read(spark).count()
        == 40
    )


def test_scratch_folder_is_created_under_shared_root_and_cleaned_up(spark):
    with create_scratch_folder(spark, "trial") as path:
        assert os.path.dirname(path) == spark.conf.get(
            SHARED_FOLDER_SETTING
        ) and os.path.isdir(path)
    assert not os.path.exists(path)


def test_shared_folder_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(cluster_session)


def test_default_settings_do_not_override_session_config(spark, setting):
    setting("spark.sql.codegen.maxFields", "77")
    assert apply_default_settings(spark).conf.get("spark.sql.codegen.maxFields") == "77"


def test_query_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    steps.alert_count(session, odd_dir).collect()
    assert session.conf.getAll == conf_before
