"""Test the decision tree, logistic baseline, clustering, novelty scores, permutation importance and calibration.

Results are checked against brute-force references or on held-out rows.
"""

from fractions import Fraction

import numpy as np
import pytest

from cardsieve.models import novelty
from cardsieve.models.calibration import calibrate, fit_calibration
from cardsieve.models.explain import compute_permutation_importance
from cardsieve.models.logistic import NotConvergedError, fit_logistic
from cardsieve.models.patterns import cluster_frauds
from cardsieve.models.training import OneClassError
from cardsieve.plans import evaluation, inputs, modelling
from cardsieve.plans.inputs_sql import DECODED, LABELLED, IS_SCORABLE
from cardsieve.schema import FEATURES
from cardsieve.sources.tables import create_small_dataframe
from tests.comparing import to_sorted_pandas, assert_same_rows, sql_to_pandas
from tests.made_up import make_df, make_txn, reference_predict_proba

FINITE_FEATURES_FILTER = " AND ".join(f"isfinite({name})" for name in FEATURES)


def gini(labels) -> Fraction:
    """Return the Gini impurity multiplied by the row count."""
    fraud_count = int(labels.sum())
    return Fraction(2 * fraud_count * (len(labels) - fraud_count), max(len(labels), 1))


def build_reference_tree(values, labels, candidates, node_no=1):
    best_split, best_gain = None, 0
    for feature_index, threshold in candidates if node_no < 32 else []:
        left_mask = values[:, feature_index] <= threshold
        if (
            gain := gini(labels) - gini(labels[left_mask]) - gini(labels[~left_mask])
        ) > best_gain:
            best_split = (feature_index, threshold)
            best_gain = gain
    if best_split is None:
        yield node_no, None, None, len(labels), labels.sum()
        return
    left_mask = values[:, best_split[0]] <= best_split[1]
    yield node_no, FEATURES[best_split[0]], best_split[1], len(labels), labels.sum()
    yield from build_reference_tree(
        values[left_mask], labels[left_mask], candidates, 2 * node_no
    )
    yield from build_reference_tree(
        values[~left_mask], labels[~left_mask], candidates, 2 * node_no + 1
    )


def test_decision_tree_selects_best_split_at_every_node(spark, data_dir):
    rows = sql_to_pandas(data_dir, f"FROM {LABELLED} WHERE {IS_SCORABLE}")
    values = rows[FEATURES].values
    ranks = [-(-k * len(rows) // 32) for k in range(1, 32) if len(rows)]
    candidates = [
        (i, column[rank - 1])
        for i, column in enumerate(np.sort(values, axis=0).T)
        for rank in ranks
    ]
    expected = build_reference_tree(values, rows.clazz.values, candidates)
    assert_same_rows(modelling.decision_tree_grow(spark, data_dir).collect(), expected)


def test_logistic_fit_converges_to_zero_gradient(spark, filled_dir):
    rows = sql_to_pandas(filled_dir, f"FROM {LABELLED} WHERE {FINITE_FEATURES_FILTER}")
    txns_df = inputs.history(spark, filled_dir)
    model = to_sorted_pandas(fit_logistic(txns_df), "term").set_index("term")
    values = rows[FEATURES].values
    weights = model.coefficient[FEATURES].values
    residuals = (
        1 / (1 + np.exp(-values @ weights - model.coefficient["intercept"]))
        - rows.clazz.values
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    np.testing.assert_allclose(
        residuals @ (values - values.mean(axis=0)) / len(rows),
        -0.01 * weights,
        atol=1e-9,
    )
    assert set(model.txns) == {len(rows)}


def test_logistic_baseline_reports_odds_ratios(spark, sample_dir):
    baseline = to_sorted_pandas(modelling.logistic_baseline(spark, sample_dir), "term")
    fitted = to_sorted_pandas(
        fit_logistic(inputs.history(spark, sample_dir).repartition(3)), "term"
    )
    assert list(baseline.term) == sorted(["intercept", *FEATURES])
    np.testing.assert_allclose(
        baseline.odds_ratio, np.exp(fitted.coefficient), rtol=1e-9
    )


def test_logistic_fit_raises_on_non_convergence_or_single_class(spark, odd_dir):
    txns_df = inputs.history(spark, odd_dir)
    with pytest.raises(NotConvergedError):
        fit_logistic(txns_df, max_passes=2)
    with pytest.raises(OneClassError):
        fit_logistic(txns_df.where("clazz = 0"))


def test_fraud_clustering_converges(spark, filled_dir):
    members = to_sorted_pandas(
        modelling.fraud_pattern_clusters(spark, filled_dir), "txn_id"
    )
    frauds = sql_to_pandas(
        filled_dir,
        f"FROM card_txns WHERE clazz = 1 AND {FINITE_FEATURES_FILTER} ORDER BY txn_id",
    )
    assert members.txn_id.equals(frauds.txn_id)
    assert list(members.pattern_no.unique()) == [1, 2, 3, 4]
    centroids = frauds[FEATURES].groupby(members.pattern_no).mean().values
    distances = np.linalg.norm(frauds[FEATURES].values[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        members.distance, distances[members.index, members.pattern_no - 1], rtol=1e-6
    )
    assert (distances.argmin(axis=1) == members.pattern_no - 1).mean() >= 0.99


def test_fraud_clusters_explain_at_least_25_percent_of_variance(spark, sample_dir):
    clusters = cluster_frauds(inputs.history(spark, sample_dir))
    frauds = sql_to_pandas(
        sample_dir, f"FROM card_txns WHERE clazz = 1 AND {FINITE_FEATURES_FILTER}"
    )[FEATURES]
    total_sum_of_squares = ((frauds - frauds.mean()) ** 2).values.sum()
    assert (
        to_sorted_pandas(clusters.members, "txn_id").distance ** 2
    ).sum() <= 0.75 * total_sum_of_squares
    assert sum(centroid.txns for centroid in clusters.centres.collect()) == len(frauds)


@pytest.mark.parametrize(
    "values, patterns",
    [([], []), ([5, 5, 1], [1, 1, 2]), ([7] * 200 + [3, 1, 2], [1] * 200 + [2, 3, 4])],
)
def test_few_distinct_frauds_form_one_cluster_each(spark, values, patterns):
    df = make_df(
        spark,
        "card_txns",
        [(i, *make_txn(v1=float(value), clazz=1.0)) for i, value in enumerate(values)],
    )
    assert sorted(cluster_frauds(df).members.collect()) == [
        (i, cluster, 0.0) for i, cluster in enumerate(patterns)
    ]


def test_novelty_equals_mahalanobis_distance(spark, filled_dir):
    non_fraud = sql_to_pandas(
        filled_dir, f"FROM card_txns WHERE clazz = 0 AND {FINITE_FEATURES_FILTER}"
    )[FEATURES]
    messages = sql_to_pandas(
        filled_dir,
        f"FROM {DECODED} WHERE {FINITE_FEATURES_FILTER} ORDER BY shard_id, msg_offset",
    )
    z_scores = ((messages[FEATURES] - non_fraud.mean()) / non_fraud.std()).values
    expected = np.sqrt(
        (z_scores @ np.linalg.inv(np.corrcoef(non_fraud.T)) * z_scores).sum(axis=1)
    )
    actual = to_sorted_pandas(
        modelling.message_novelty_scores(spark, filled_dir), "shard_id", "msg_offset"
    )
    assert actual.drop(columns="novelty").equals(
        messages[["shard_id", "msg_offset", "clazz"]]
    )
    np.testing.assert_allclose(actual.novelty, expected, rtol=1e-8)


@pytest.mark.parametrize("v5", ["0.1D", "v4 - 3 * v6", "double(NULL)"])
def test_novelty_is_null_when_covariance_is_not_invertible(spark, odd_dir, v5):
    txns_df = inputs.history(spark, odd_dir)
    other_columns = [name for name in txns_df.columns if name != "v5"]
    profile = novelty.honest_profile(txns_df.selectExpr(*other_columns, f"{v5} AS v5"))
    assert novelty.with_novelty(txns_df, profile).select(
        "novelty"
    ).distinct().collect() == [(None,)]


def test_non_fraud_profile_save_load_round_trip(spark, odd_dir, tmp_path):
    profile = novelty.honest_profile(inputs.history(spark, odd_dir))
    novelty.save_profile(spark, profile, str(tmp_path))
    np.testing.assert_equal(
        vars(novelty.load_profile(spark, str(tmp_path))), vars(profile)
    )


def test_permutation_importance_averages_over_all_replacement_values(spark, odd_dir):
    rows = sql_to_pandas(odd_dir, f"FROM {LABELLED} WHERE {IS_SCORABLE}")
    forest = inputs.current_model(spark, odd_dir)
    values = rows[FEATURES]
    split_features = {
        FEATURES[node.feature_index] for path in forest.paths for node in path[:-1]
    }

    def mse(features):
        return (
            (
                np.array(
                    [reference_predict_proba(forest, row) for row in features.values]
                )
                - rows.clazz
            )
            ** 2
        ).mean()

    def mse_increase(name):
        frequencies = values[name].value_counts(normalize=True).items()
        return sum(
            frequency * mse(values.assign(**{name: value}))
            for value, frequency in frequencies
        ) - mse(values)

    expected = [
        (name, mse(values), mse_increase(name) if name in split_features else 0.0)
        for name in FEATURES
    ]
    assert_same_rows(
        evaluation.permutation_importance(spark, odd_dir).collect(), expected
    )


def test_permutation_importance_is_null_for_empty_input(spark, empty_dir):
    errors_df = compute_permutation_importance(
        inputs.history(spark, empty_dir), inputs.current_model(spark, empty_dir)
    )
    assert errors_df.collect() == [(name, None, None) for name in FEATURES]


def test_calibration_pools_scores_with_non_monotonic_fraud_rates(spark):
    labels_by_score = {
        0.1: [0, 0, 0, 0],
        0.4: [1, 1, 1, 0],
        0.6: [1, 0, 0, 0],
        0.9: [1, 1, None],
    }
    rows = [
        (probability, label)
        for probability, labels in labels_by_score.items()
        for label in labels
    ]
    scored_df = create_small_dataframe(
        spark, rows, "fraud_probability double, clazz double"
    )
    calibrated_df = calibrate(scored_df, fit_calibration(scored_df)).drop("clazz")
    assert dict(calibrated_df.collect()) == pytest.approx(
        {0.1: 0.0, 0.4: 0.5, 0.6: 0.5, 0.9: 1.0}
    )
    with pytest.raises(ValueError, match="labelled rows"):
        fit_calibration(scored_df.where("clazz IS NULL"))


def test_calibration_is_monotonic_and_reduces_held_out_error(spark, filled_dir):
    rows = to_sorted_pandas(
        modelling.score_recalibration(spark, filled_dir), "fraud_probability"
    )
    assert len(rows) == len(
        sql_to_pandas(filled_dir, f"FROM {LABELLED} WHERE {IS_SCORABLE}")
    )
    assert (
        rows.calibrated_probability.is_monotonic_increasing
        and rows.calibrated_probability.between(0, 1).all()
    )
    held_out = rows[rows.held_out]
    errors = (
        held_out[["fraud_probability", "calibrated_probability"]]
        .sub(held_out.clazz, axis=0)
        .pow(2)
        .mean()
    )
    assert errors.calibrated_probability < errors.fraud_probability
