"""Test job scalability: physical plans and the handling of hot keys, large models and task failures."""

import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cardsieve.models import voting
from cardsieve.models.logistic import fit_logistic
from cardsieve.operators import ordering
from cardsieve.operators.features import is_scorable
from cardsieve.operators.investigation import compute_traffic_context
from cardsieve.operators.keys import salt
from cardsieve.operators.matrices import Blocks
from cardsieve.operators.messages import encode_messages
from cardsieve.operators.scoring import score, score_or_null, with_leaves
from cardsieve.operators.topic_audit import compute_lateness, find_offset_gaps
from cardsieve.plans import inputs, messages_sql, reports, reports_sql
from cardsieve.plans.catalog import all_queries
from cardsieve.schema import FEATURES, TXN_COLUMNS, WIRE_FIELDS
from cardsieve.sources.scratch import checkpoint_rows
from cardsieve.sources.topics import FolderTopic
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_forest, random_nodes, reference_predict_proba


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["message_decode", "alert_project", "alert_reason_codes", "train_test_split"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, odd_dir, plan_of, name
):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(all_queries()[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["latest_per_key", "confusion_by_day", "alert_outcomes_by_day", "model_comparison"],
)
def test_aggregates_use_single_shuffle_and_partial_aggregation(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, odd_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    assert "payload" not in plan_of(all_queries()["topic_gap_audit"](spark, odd_dir))
    plan = plan_of(reports.daily_review_queue(spark, odd_dir))
    assert "EqualTo(prediction,1.0)" in plan and "clazz" not in plan
    assert "row_number(), 20, Partial" in plan


def test_filter_on_prediction_does_not_reevaluate_forest(spark, odd_dir, plan_of):
    scored_df = inputs.score_history(spark, odd_dir)
    assert (
        plan_of(scored_df.where("prediction = 1")).count("CASE WHEN")
        == plan_of(scored_df).count("CASE WHEN")
        > 0
    )


def test_renaming_columns_after_scorable_filter_avoids_plan_explosion(spark, odd_dir):
    scorable_df = (
        inputs.read_decoded_messages(spark, odd_dir)
        .where(is_scorable())
        .select(*TXN_COLUMNS)
    )
    assert (
        checkpoint_rows(scorable_df.toDF(*WIRE_FIELDS)).count() == scorable_df.count()
    )


def test_salt_distributes_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", F.lit(0))
    partition_sizes_df = (
        df.repartition("key", salt(df, "id")).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 40_000 / 3


def test_traffic_context_avoids_join_explosion_on_skewed_timestamps(spark):
    txns_df = spark.range(300_000).selectExpr(
        "double(id % 3) AS txn_time", "double(id) AS amount", "1D AS clazz"
    )
    context_df = compute_traffic_context(
        txns_df.withColumnRenamed("clazz", "fraud_probability"), txns_df
    )
    assert context_df.groupBy("same_key_txns", "nearby_txns").count().collect() == [
        (1, 300_000, 300_000)
    ]


def test_running_totals_handle_group_spanning_all_partitions(spark):
    df = spark.range(9_000).selectExpr("id", "int(id < 10) AS group_no", "1L AS rows")
    totals_df = ordering.with_running_totals(df, ["rows"], ["id"], ["group_no"])
    expected = [(i, i + 1, 10) for i in range(10)] + [
        (i, i - 9, 8_990) for i in range(10, 9_000)
    ]
    assert (
        sorted(totals_df.select("id", "rows_so_far", "rows_total").collect())
        == expected
    )


def test_falls_back_to_shuffle_join_above_broadcast_block_limit(
    spark, odd_dir, monkeypatch, setting, plan_of
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BLOCKS", 1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    feed_df = reports.alert_feed_export(spark, odd_dir)
    assert "Broadcast" not in plan_of(feed_df)
    assert_matches_sql(feed_df, odd_dir, reports_sql.ALERT_FEED_EXPORT)


def test_topic_audits_match_reference_sql_with_small_block_size(spark, odd_dir):
    gaps_df = find_offset_gaps(inputs.messages(spark, odd_dir), block_bits=2)
    assert_matches_sql(gaps_df, odd_dir, messages_sql.TOPIC_GAP_AUDIT)
    lateness_df = compute_lateness(
        inputs.read_decoded_messages(spark, odd_dir), block_bits=2
    )
    assert_matches_sql(lateness_df, odd_dir, messages_sql.MESSAGE_LATENESS)


def test_forest_too_large_to_compile_falls_back_to_tree_traversal(spark, odd_dir):
    forest = make_forest(random_nodes(random.Random(1), model_id=1, trees=40, depth=11))
    assert len(forest.nodes) > 5 * voting.MAX_COMPILED_NODES
    scored = (
        score(inputs.history(spark, odd_dir), forest)
        .select("fraud_probability", *FEATURES)
        .collect()
    )
    assert scored and all(
        probability == reference_predict_proba(forest, features)
        for probability, *features in scored
    )


def test_tree_traversal_matches_compiled_scoring_exactly(
    spark, filled_dir, monkeypatch
):
    def collect_votes_and_leaves():
        txns_df = inputs.history(spark, filled_dir)
        forest = inputs.current_model(spark, filled_dir)
        scored_df = score_or_null(txns_df, forest)
        leaves_df = with_leaves(scored_df.where("prediction = 1"), forest).select(
            "txn_id", "leaves"
        )
        return sorted(scored_df.select("txn_id", "fraud_votes").collect()), sorted(
            leaves_df.collect()
        )

    compiled_results = collect_votes_and_leaves()
    monkeypatch.setattr(voting, "MAX_COMPILED_NODES", 0)
    assert collect_votes_and_leaves() == compiled_results


def inject_task_failures(df):
    """Return the same rows, failing each task's first attempt after it has emitted all of its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("planned loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_dir, tmp_path):
    def collect_results(txns_df, topic_name):
        topic = FolderTopic(f"{tmp_path}/{topic_name}", file_messages=50)
        topic.publish(encode_messages(txns_df))
        numbered_df = ordering.with_row_number(
            txns_df.select("txn_id"), "row_no", "txn_id"
        )
        messages_df = topic.read(spark).drop("sent_at")
        min_shard_id = messages_df.agg(F.min("shard_id")).first()[0]
        normalized_df = messages_df.withColumn(
            "shard_id", F.col("shard_id") - min_shard_id
        )
        result_dfs = normalized_df, numbered_df, fit_logistic(txns_df, features=["v4"])
        return [result_df.collect() for result_df in result_dfs]

    df = inputs.history(spark, odd_dir)
    for actual, expected in zip(
        collect_results(inject_task_failures(df), "retried"),
        collect_results(df, "unbroken"),
    ):
        assert_same_rows(actual, expected)


def test_blocks_are_recomputed_after_cache_eviction(spark):
    with Blocks.of(
        spark.range(1000).selectExpr("double(id) AS value"), ["value"]
    ).kept() as blocks:
        cached_sum = blocks.sum(lambda block: block.sum(axis=0))
        spark.catalog.clearCache()
        assert cached_sum == blocks.sum(lambda block: block.sum(axis=0)) == 499_500
