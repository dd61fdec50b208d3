"""Test streaming retraining and model promotion to the scorer. All transactions and messages are synthetic."""

import pytest

from cardsieve.models.registry import ModelRegistry
from cardsieve.plans import inputs, streams
from cardsieve.plans.inputs_sql import DECODED, IS_SCORABLE
from cardsieve.sources.alert_store import AlertTable
from cardsieve.streaming.scorer import start_registry_scorer
from tests.comparing import sql_to_pandas
from tests.made_up import add_file, make_forest, make_message, make_step_tree_nodes


def make_concept_drift_messages(offsets):
    """Build messages where odd offsets are frauds signalled by v2, a feature the initial model does not use."""
    return [
        make_message(i, txn_time=i, v2=5 * (i % 2), v3=i // 2, clazz=i % 2)
        for i in offsets
    ]


def test_scorer_loads_newly_registered_model_without_restart(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    alert_table = AlertTable(spark, f"{tmp_path}/alerts")
    registry.register(make_forest(make_step_tree_nodes(1, [0.625] * 3)))
    add_file(tmp_path, "txn_messages", [make_message(0)])
    messages_df = inputs.read_message_stream(spark, str(tmp_path))
    query = start_registry_scorer(
        messages_df, registry, alert_table, f"{tmp_path}/progress", "0 seconds"
    )
    try:
        query.processAllAvailable()
        registry.register(make_forest(make_step_tree_nodes(2, [0.875] * 3)))
        add_file(tmp_path, "txn_messages", [make_message(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = alert_table.written(
        "msg_offset bigint, model_id bigint, fraud_probability double"
    )
    assert sorted(alerts_df.collect()) == [(0, 1, 0.625), (1, 2, 0.875)]


def test_retraining_dry_run_promotes_trained_forest_over_arbitrary_one(spark, odd_dir):
    first, second = sorted(streams.stream_retrain_and_promote(spark, odd_dir).collect())
    labelled_messages = sql_to_pandas(
        odd_dir, f"FROM {DECODED} WHERE clazz IN (0, 1) AND {IS_SCORABLE}"
    )
    assert first.labelled + second.labelled == len(labelled_messages)
    assert first.promoted and first.challenger_auc > 0.9
    assert (first.scoring_model_id, second.scoring_model_id) == (9, 10)
    assert ModelRegistry(spark, odd_dir).next_model_id() == 10


def test_retraining_dry_run_without_messages_promotes_no_model(spark, empty_dir):
    journal_df = streams.stream_retrain_and_promote(spark, empty_dir)
    assert journal_df.select("labelled", "promoted", "stored_alerts").collect() == [
        (0, False, 0)
    ]
