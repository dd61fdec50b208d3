"""Test partial dependence, scoring with missing features and similar-case search against brute-force references."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from cardsieve.operators import similar_cases
from cardsieve.plans import alerts, evaluation, inputs
from cardsieve.plans.inputs_sql import DECODED, LABELLED, IS_SCORABLE, SCORED_MESSAGES
from cardsieve.schema import FEATURES, MESSAGE_POSITION
from tests.comparing import to_sorted_pandas, assert_same_rows, sql_to_pandas
from tests.made_up import reference_predict_proba

FINITE_FEATURES_FILTER = " AND ".join(f"isfinite({name})" for name in FEATURES)


def test_partial_dependence_equals_mean_score_with_feature_fixed(spark, odd_dir):
    forest = inputs.current_model(spark, odd_dir)
    expected = []
    rows = sql_to_pandas(odd_dir, f"FROM card_txns WHERE {IS_SCORABLE}")[
        FEATURES
    ].values.tolist()
    for i, name in enumerate(FEATURES):
        thresholds = sorted(
            {node.threshold for node in forest.nodes if node.feature_index == i}
        )
        for range_no, (lower, upper) in enumerate(
            zip([None, *thresholds], [*thresholds, None]), 1
        ):
            row_count = sum(
                (lower is None or row[i] > lower) and (upper is None or row[i] <= upper)
                for row in rows
            )
            modified_rows = (
                [*row[:i], math.inf if upper is None else upper, *row[i + 1 :]]
                for row in rows
            )
            mean_score = sum(
                reference_predict_proba(forest, row) for row in modified_rows
            ) / len(rows)
            expected.append((name, range_no, lower, upper, row_count, mean_score))
    assert_same_rows(
        evaluation.feature_partial_dependence(spark, odd_dir).collect(), expected
    )


def test_scoring_traverses_both_branches_for_missing_features(spark, filled_dir):
    def score_node(tree, node, row, agg):
        if node.is_leaf:
            return node.fraud_share
        children = tree[node.left_no], tree[node.right_no]
        if not math.isnan(row[node.feature_index]):
            return score_node(
                tree, children[row[node.feature_index] > node.threshold], row, agg
            )
        values = [score_node(tree, child, row, agg) for child in children]
        return (
            agg(values)
            if agg
            else float(
                np.average(values, weights=[child.train_rows for child in children])
            )
        )

    trees = inputs.current_model(spark, filled_dir).trees
    expected = []
    messages = sql_to_pandas(filled_dir, f"FROM {DECODED}")[
        [*MESSAGE_POSITION, *FEATURES]
    ]
    for shard, offset, *row in messages.itertuples(index=False):
        if 0 < (missing_count := sum(map(math.isnan, row))) < len(FEATURES):
            scores = (
                sum(score_node(t, t[0], row, agg) for t in trees) / len(trees)
                for agg in (None, min, max)
            )
            expected.append((shard, offset, missing_count, *scores))
    actual = (
        evaluation.score_incomplete_messages(spark, filled_dir)
        .drop("txn_time", "amount", "clazz")
        .collect()
    )
    assert expected
    assert_same_rows(actual, expected)


def test_similar_cases_approximate_exact_nearest_neighbours(
    spark, filled_dir, monkeypatch
):
    monkeypatch.setattr(similar_cases, "CASES_PER_CELL", 60)
    monkeypatch.setattr(similar_cases, "TILE_ROWS", 50)
    actual = to_sorted_pandas(
        alerts.alert_similar_cases(spark, filled_dir), *MESSAGE_POSITION, "case_no"
    )
    cases = sql_to_pandas(
        filled_dir, f"FROM {LABELLED} WHERE {FINITE_FEATURES_FILTER}"
    ).set_index("txn_id")
    flagged = sql_to_pandas(
        filled_dir,
        f"FROM {SCORED_MESSAGES} WHERE prediction = 1 AND {FINITE_FEATURES_FILTER}",
    )
    points = flagged.set_index(MESSAGE_POSITION)[FEATURES]
    ratios = []
    assert len(actual) == 5 * len(points)
    for position, knn in actual.groupby(MESSAGE_POSITION):
        distances = (cases[FEATURES] - points.loc[position]).pow(2).sum(axis=1) ** 0.5
        assert (
            list(knn.case_no) == [1, 2, 3, 4, 5]
            and knn.txn_id.is_unique
            and knn.distance.is_monotonic_increasing
        )
        assert list(knn.distance) == pytest.approx(list(distances[knn.txn_id]))
        assert list(knn.case_clazz) == list(cases.clazz[knn.txn_id])
        ratios += list(distances[knn.txn_id] / distances.nsmallest(5).max())
    assert np.mean(np.array(ratios) <= 1) >= 0.9 and max(ratios) <= 2


def compute_distance_ratios(spark, query_points, case_points):
    """Return each case's distance divided by the exact fifth-nearest distance, for the first 500 query points."""

    def to_df(points, **columns):
        return spark.createDataFrame(
            pa.table({**columns, **dict(zip(FEATURES, points.T))})
        )

    messages_df = to_df(
        query_points,
        shard_id=np.zeros(len(query_points), int),
        msg_offset=np.arange(len(query_points)),
    )
    history_df = to_df(
        case_points,
        txn_id=np.arange(len(case_points)),
        clazz=np.zeros(len(case_points)),
    )
    actual = to_sorted_pandas(
        similar_cases.find_similar_cases(messages_df, history_df),
        "msg_offset",
        "case_no",
    )
    assert list(actual.case_no) == [1, 2, 3, 4, 5] * len(query_points)
    distances = (
        np.linalg.norm(case_points - point, axis=1) for point in query_points[:500]
    )
    return np.array(
        [
            row[ids] / np.sort(row)[4]
            for row, ids in zip(distances, actual.txn_id.values.reshape(-1, 5))
        ]
    )


def test_search_probes_few_cells_for_well_separated_clusters(spark, monkeypatch):
    original_cogroup = GroupedData.cogroup
    probe_counts = []

    def counting_cogroup(messages, cases):
        probe_counts.extend(tile["count"] for tile in messages.count().collect())
        return original_cogroup(messages, cases)

    monkeypatch.setattr(GroupedData, "cogroup", counting_cogroup)
    monkeypatch.setattr(similar_cases, "CASES_PER_CELL", 10)
    monkeypatch.setattr(similar_cases, "FIRST_CASES", 20)
    monkeypatch.setattr(similar_cases, "SAMPLED_MESSAGES", 50)
    # Synthetic features clustered around 100 centroids.
    rng = np.random.default_rng(1)
    points = 10 * rng.normal(size=(100, 28))[np.arange(6000) % 100] + rng.normal(
        size=(6000, 28)
    )
    ratios = compute_distance_ratios(spark, points[:2000], points[2000:])
    assert np.mean(ratios <= 1) >= 0.9 and ratios.max() <= 2
    assert sum(probe_counts) < 25 * 2000


def test_search_expands_when_neighbours_span_many_cells(spark, monkeypatch):
    monkeypatch.setattr(similar_cases, "CASES_PER_CELL", 10)
    monkeypatch.setattr(similar_cases, "FIRST_CASES", 1)
    # Synthetic features, uniformly distributed in three dimensions.
    points = np.random.default_rng(1).random((3000, 28)) * (np.arange(28) < 3)
    ratios = compute_distance_ratios(spark, points[:1500], points[1500:])
    assert np.mean(ratios <= 1) >= 0.98 and ratios.max() <= 2


def test_distance_ratio_is_at_most_two_with_zero_recall_target(spark, monkeypatch):
    monkeypatch.setattr(similar_cases, "CASES_PER_CELL", 20)
    monkeypatch.setattr(similar_cases, "FIRST_CASES", 1)
    monkeypatch.setattr(similar_cases, "RECALL", 0.0)
    # Synthetic features on a line, so many points lie near a cell boundary.
    points = np.random.default_rng(1).random((3000, 28)) * (np.arange(28) < 1)
    assert 1 < compute_distance_ratios(spark, points[:1500], points[1500:]).max() <= 2


def test_empty_tables(spark, empty_dir):
    assert alerts.alert_similar_cases(spark, empty_dir).isEmpty()
    assert evaluation.score_incomplete_messages(spark, empty_dir).isEmpty()
    assert {
        row[-2:]
        for row in evaluation.feature_partial_dependence(spark, empty_dir).collect()
    } == {(0, None)}
