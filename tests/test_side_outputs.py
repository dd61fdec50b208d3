"""Test query side outputs by reading back saved artifacts, quarantined records and log messages."""

import logging
import math

import numpy as np
import pytest

from cardsieve.models.store import describe_model, load_forest, load_model
from cardsieve.operators.scoring import score
from cardsieve.plans import evaluation, features, inputs, messages, modelling
from cardsieve.plans.inputs_sql import DECODED, HAS_VALID_KEY, IS_SCORABLE
from cardsieve.schema import FEATURES
from cardsieve.sources.published import PublishedFolder
from tests.comparing import to_tuples, assert_same_rows, run_sql, sql_to_pandas


@pytest.fixture
def output(spark, tmp_path, monkeypatch):
    """Redirect query side outputs to a temporary directory and return it as a PublishedFolder."""
    for module in (evaluation, features, messages, modelling):
        monkeypatch.setattr(module, "result_folder", lambda *_: str(tmp_path))
    return PublishedFolder(spark, str(tmp_path))


def test_rejected_messages_are_quarantined_with_raw_payload(spark, odd_dir, output):
    messages.message_reject_audit(spark, odd_dir)
    invalid_messages_sql = (
        f"FROM {DECODED} WHERE NOT ({IS_SCORABLE} AND {HAS_VALID_KEY})"
    )
    rejected = run_sql(
        odd_dir, f"SELECT shard_id, msg_offset, payload {invalid_messages_sql}"
    )
    assert_same_rows(
        output.read("rows").select(rejected.column_names).collect(), to_tuples(rejected)
    )


@pytest.mark.parametrize(
    "query", [features.feature_vectors, evaluation.score_transactions]
)
def test_skipped_row_count_is_logged(spark, odd_dir, caplog, query):
    total, skipped = sql_to_pandas(
        odd_dir, f"SELECT count(*), count(*) FILTER (NOT {IS_SCORABLE}) FROM card_txns"
    ).values[0]
    with caplog.at_level(logging.INFO, "cardsieve"):
        query(spark, odd_dir)
    assert skipped and f"Read {total} transactions; {skipped} " in caplog.text


def test_refreshed_forest_is_saved_with_updated_fraud_rates(spark, odd_dir, output):
    rows = (
        evaluation.forest_node_refresh(spark, odd_dir)
        .select("tree_no", "node_no", "txns", "new_share")
        .collect()
    )
    saved = load_forest(spark, output.root)
    assert saved.model_id == inputs.current_model(spark, odd_dir).model_id + 1
    assert_same_rows(
        [
            (node.tree_no, node.node_no, node.train_rows, node.fraud_share)
            for node in saved.nodes
        ],
        rows,
    )


def test_depth_tuning_saves_forest_with_selected_depth(spark, sample_dir, output):
    selected = (
        modelling.forest_depth_tuning(spark, sample_dir)
        .where("chosen")
        .select("max_depth", "mean_auc")
        .first()
    )
    assert describe_model(spark, output.root)["measurements"] == selected.asDict()
    assert load_forest(spark, output.root).depth == selected.max_depth


def test_challenger_evaluation_saves_winning_model(spark, odd_dir, output):
    comparison_df = modelling.boosted_trees_challenger(spark, odd_dir)
    scored_df = score(
        inputs.history(spark, odd_dir).where("clazz IN (0, 1)"),
        load_model(spark, output.root),
    )
    expected_df = comparison_df.select(
        "txn_id", f"{comparison_df.first().winner}_probability"
    )
    assert_same_rows(
        scored_df.select("txn_id", "fraud_probability").collect(), expected_df.collect()
    )


def test_logistic_baseline_saves_coefficients(spark, sample_dir, output):
    odds_ratios = (
        modelling.logistic_baseline(spark, sample_dir)
        .select("term", "odds_ratio")
        .collect()
    )
    assert_same_rows(
        [
            (row.term, math.exp(row.coefficient))
            for row in output.read("rows").collect()
        ],
        odds_ratios,
    )


def test_saved_centroids_equal_cluster_means(spark, odd_dir, output):
    members = (
        modelling.fraud_pattern_clusters(spark, odd_dir)
        .toPandas()
        .merge(sql_to_pandas(odd_dir, "FROM card_txns"))
    )
    centroids = [row.centre for row in sorted(output.read("rows").collect())]
    np.testing.assert_allclose(
        centroids, members.groupby("pattern_no")[FEATURES].mean(), atol=1e-9
    )
