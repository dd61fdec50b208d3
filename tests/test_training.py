"""Tests for fitting, saving and loading forests, using held-out metrics and a reference tree traversal in Python."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import class_probability
from cardsieve.jobs.exports import train_from_exports
from cardsieve.jobs.history import retrain_forest
from cardsieve.models import experiments, forest
from cardsieve.models.forest import Node
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.store import (
    as_forest,
    describe_model,
    load_classifier,
    load_forest,
    load_model,
    save_classifier,
)
from cardsieve.models.training import OneClassError, TrainingSet, fit_in_parallel
from cardsieve.operators.features import resolve_feature_columns, is_held_out
from cardsieve.operators.scoring import score, score_or_null
from cardsieve.plans import evaluation, exports, features, inputs, modelling, steps
from cardsieve.plans.inputs_sql import ALL_MODELS, LABELLED, PARSED_LINES, IS_SCORABLE
from cardsieve.plans.inputs_sql import scored as scored_sql
from cardsieve.schema import FEATURES, TXN_COLUMNS, WIRE_FIELDS
from cardsieve.sources.published import resolve_latest_version
from tests import made_up
from tests.comparing import (
    to_sorted_pandas,
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    sql_to_pandas,
)
from tests.made_up import (
    HEADER,
    INF,
    NAN,
    add_file,
    csv_line,
    make_forest,
    make_df,
    make_step_tree_nodes,
    make_txn,
    reference_predict_proba,
)

USABLE_TXNS_SQL = f"FROM {LABELLED} WHERE {IS_SCORABLE} ORDER BY txn_id"


def make_separable_txns(spark, labels):
    """Build transactions one second apart whose classes are perfectly separable on v1."""
    rows = [
        (i, *make_txn(txn_time=float(i), v1=2 * label - 1.0, clazz=float(label)))
        for i, label in enumerate(labels)
    ]
    return make_df(spark, "card_txns", rows)


def assert_about_30_percent(mask):
    assert abs(mask.sum() - 0.3 * len(mask)) <= 5 * math.sqrt(0.21 * len(mask))


def test_training_from_exports(spark, filled_dir):
    results = to_sorted_pandas(
        exports.train_fraud_model(spark, filled_dir), "file_id", "line_no"
    )
    valid_txns = sql_to_pandas(
        filled_dir,
        f"FROM {PARSED_LINES} WHERE clazz IN (0, 1) AND {IS_SCORABLE} ORDER BY ALL",
    )
    assert results[["file_id", "line_no", "clazz"]].equals(
        valid_txns[["file_id", "line_no", "clazz"]]
    )
    assert_about_30_percent(results.held_out)
    assert (results.prediction == (results.fraud_probability > 0.5)).all()
    held_out = results[results.held_out]
    assert set(results.auc) == {
        round(pairwise_auc(held_out.clazz, held_out.fraud_probability), 4)
    }
    assert results.auc[0] > 0.8


def test_training_counts_skipped_rows_and_keeps_previous_model_on_failure(
    spark, tmp_path
):
    valid_txns = [make_txn(v1=2.0 * label, clazz=label) for label in [0, 1] * 20]
    invalid_txns = [
        make_txn(v2=None),
        make_txn(v2=NAN),
        make_txn(clazz=None),
        make_txn(clazz=-1),
    ]
    (tmp_path / "both.csv").write_text(
        "\n".join([HEADER, *map(csv_line, valid_txns + invalid_txns), "1,2", ""])
    )
    (tmp_path / "honest.csv").write_text(
        "\n".join([HEADER, *map(csv_line, valid_txns[::2])])
    )
    model_dir = f"{tmp_path}/model"

    report = train_from_exports(spark, f"{tmp_path}/both.csv", model_dir)
    assert (
        report.scored.count(),
        report.bad_lines,
        report.skipped_rows,
        report.auc,
    ) == (40, 1, 4, 1.0)
    assert describe_model(spark, model_dir)["features"] == FEATURES
    saved_forest = load_forest(spark, model_dir)
    with pytest.raises(OneClassError, match="0 frauds"):
        train_from_exports(spark, f"{tmp_path}/honest.csv", model_dir)
    assert load_forest(spark, model_dir) == saved_forest


def test_exported_forest_is_well_formed_and_has_high_auc(spark, filled_dir):
    nodes = [
        Node(*row)
        for row in modelling.forest_retrain_export(spark, filled_dir).collect()
    ]
    exported = make_forest(nodes)
    assert {node.model_id for node in nodes} == {
        sql_to_pandas(filled_dir, "FROM forest_models").model_id.max() + 1
    }
    assert {node.tree_no for node in nodes} == set(range(20))
    assert {node for path in exported.paths for node in path} == set(nodes)
    assert max(map(len, exported.paths)) <= 6
    assert len({tree[0].feature_index for tree in exported.trees}) > 1
    for node in nodes:
        tree = exported.trees[node.tree_no]
        assert 0 <= node.fraud_share <= 1
        if node.is_leaf:
            assert (node.feature_index, node.left_no, node.right_no) == (-1, -1, -1)
        else:
            assert (
                node.train_rows
                == tree[node.left_no].train_rows + tree[node.right_no].train_rows
            )
    valid_txns = sql_to_pandas(filled_dir, USABLE_TXNS_SQL)
    assert (
        pairwise_auc(
            valid_txns.clazz,
            [
                reference_predict_proba(exported, row)
                for row in valid_txns[FEATURES].values
            ],
        )
        > 0.93
    )


def test_saving_model_replaces_previous_model(spark, tmp_path):
    txns = make_separable_txns(spark, [0, 1] * 10)
    for model_id in (8, 4):
        retrain_forest(txns, model_id, str(tmp_path))
    assert load_forest(spark, str(tmp_path)).model_id == 4


def test_fit_is_deterministic_and_survives_save_and_load(spark, odd_dir):
    txns = inputs.history(spark, odd_dir)
    fitted_scores = to_sorted_pandas(
        TrainingSet.of(txns.repartition(5)).fit_forest().score(txns), "txn_id"
    )
    reloaded_scores = to_sorted_pandas(steps.model_score(spark, odd_dir), "txn_id")
    assert reloaded_scores.txn_id.equals(
        sql_to_pandas(
            odd_dir, f"FROM card_txns WHERE {IS_SCORABLE} ORDER BY txn_id"
        ).txn_id
    )
    assert reloaded_scores.fraud_probability.equals(fitted_scores.fraud_probability)


def test_distributed_fit_is_independent_of_partitioning(
    spark, sample_dir, tmp_path, setting
):
    single_file_df = inputs.history(spark, sample_dir)
    single_file_df.repartition(5).write.parquet(f"{tmp_path}/five")
    forests = []
    for txns, shuffle_partitions in [
        (single_file_df, "2"),
        (spark.read.parquet(f"{tmp_path}/five"), "11"),
    ]:
        setting("spark.sql.shuffle.partitions", shuffle_partitions)
        training_set = TrainingSet.of(txns)
        assert (
            training_set.examples.select(F.spark_partition_id()).distinct().count() > 1
        )
        forests.append(as_forest(spark, training_set.fit_forest()))
    assert forests[0] == forests[1]


def test_saved_model_loads_in_spark_ml_with_matching_scores(spark, odd_dir, tmp_path):
    txns = inputs.history(spark, odd_dir)
    save_classifier(spark, TrainingSet.of(txns).fit_forest(), str(tmp_path))
    spark_ml_df = PipelineModel.load(
        f"{resolve_latest_version(spark, str(tmp_path))[1]}/spark_ml"
    ).transform(txns.toDF("id", *WIRE_FIELDS))
    cardsieve_df = score(txns, load_forest(spark, str(tmp_path))).select(
        "txn_id", "fraud_probability", "prediction"
    )
    assert_same_rows(
        spark_ml_df.select("id", class_probability(), "prediction").collect(),
        cardsieve_df.collect(),
    )


def test_exported_node_tables_have_matching_scores_in_spark_ml(spark, data_dir):
    scores_by_model_sql = scored_sql("card_txns", models=ALL_MODELS)
    expected_sql = f"SELECT model_id, txn_id, fraud_probability, prediction FROM {scores_by_model_sql}"
    assert_matches_sql(
        evaluation.forest_portable_export(spark, data_dir), data_dir, expected_sql
    )


def test_forest_favours_informative_features_and_has_high_held_out_auc(spark, odd_dir):
    importances = dict(steps.forest_train(spark, odd_dir).collect())
    assert list(importances) == FEATURES and sum(importances.values()) == pytest.approx(
        1
    )
    noise_features = ["v7", "v8", "v9"]
    assert (
        sum(importances[name] for name in noise_features)
        < len(noise_features) / len(FEATURES) / 2
    )

    held_out = to_sorted_pandas(steps.class_probability(spark, odd_dir), "txn_id")
    split = to_sorted_pandas(features.train_test_split(spark, odd_dir), "txn_id")
    scorable = sql_to_pandas(
        odd_dir, f"SELECT txn_id FROM card_txns WHERE {IS_SCORABLE}"
    )
    assert list(held_out.txn_id) == list(
        split[split.subset == "test"].merge(scorable).txn_id
    )
    assert pairwise_auc(held_out.clazz, held_out.fraud_probability) > 0.9


def test_imported_spark_ml_model_has_matching_scores(spark, odd_dir, tmp_path):
    txns = inputs.history(spark, odd_dir).where("clazz IN (0, 1)")
    wire_format_df = txns.select("txn_id", *TXN_COLUMNS).toDF("txn_id", *WIRE_FIELDS)
    assembler = VectorAssembler(inputCols=["V9", "V5", "V20"], outputCol="features")
    model = Pipeline(
        stages=[assembler, RandomForestClassifier(labelCol="Class", seed=2)]
    ).fit(wire_format_df)
    model.save(f"{tmp_path}/model")

    expected = to_sorted_pandas(
        model.copy()
        .transform(wire_format_df)
        .select("txn_id", class_probability().alias("p")),
        "txn_id",
    )
    actual = to_sorted_pandas(
        score(txns, load_forest(spark, f"{tmp_path}/model")), "txn_id"
    )
    np.testing.assert_allclose(actual.fraud_probability, expected.p, atol=1e-12)

    Pipeline(stages=[assembler]).fit(wire_format_df).save(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="two-class random forest"):
        load_forest(spark, f"{tmp_path}/other")


def test_feature_equal_to_threshold_takes_left_branch(spark):
    values = [-INF, 0.0, 1e-300, 1.0, INF, NAN, None]
    txns = make_df(
        spark, "card_txns", [(i, *make_txn(v1=value)) for i, value in enumerate(values)]
    )
    scored = sorted(
        score(
            txns, make_forest(make_step_tree_nodes(shares=(0.25, 0.5, 0.75)))
        ).collect()
    )
    assert [row.fraud_probability for row in scored] == [0.25, 0.25, 0.5, 0.5, 0.75]
    assert [row.prediction for row in scored] == [0, 0, 0, 0, 1]


def test_class_probability_is_null_for_unknown_class(spark):
    vectors_df = spark.range(1).select(
        array_to_vector(F.array(F.lit(1.0))).alias("probability")
    )
    assert vectors_df.select(
        class_probability(label=0), class_probability()
    ).first() == (1.0, None)


def test_forest_loading_enforces_node_limit(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_LOADED_NODES", 7)
    nodes_df = make_df(
        spark, "forest_nodes", [*make_step_tree_nodes(1), *make_step_tree_nodes(2)]
    )
    latest = forest.get_latest_forest(
        nodes_df, loaded=make_forest(make_step_tree_nodes(1))
    )
    assert (
        latest == make_forest(make_step_tree_nodes(2))
        and forest.get_latest_forest(nodes_df, loaded=latest) is latest
    )
    with pytest.raises(ValueError, match="More than 7"):
        forest.collect_forests(nodes_df)


def test_registered_forest_becomes_current_model(spark, tmp_path):
    for name in ("forest_models", "forest_nodes"):
        add_file(tmp_path, name, [])
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.next_model_id() == 1
    registry.register(make_forest(make_step_tree_nodes(3)))
    assert (registry.current(), registry.next_model_id()) == (
        make_forest(make_step_tree_nodes(3)),
        4,
    )
    with pytest.raises(ValueError, match="not newer"):
        registry.register(make_forest(make_step_tree_nodes(3)))


def test_missing_registry_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ModelRegistry(spark, f"{tmp_path}/mistyped").forests()


def test_interrupted_registration_can_be_retried(spark, tmp_path):
    add_file(tmp_path, "forest_nodes", make_step_tree_nodes(1))
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not newer"):
        registry.register(make_forest(make_step_tree_nodes(1, shares=[0.5] * 3)))
    registry.register(make_forest(make_step_tree_nodes(1)))
    assert registry.next_model_id() == 2
    assert spark.read.parquet(f"{tmp_path}/forest_nodes.parquet").count() == len(
        make_step_tree_nodes()
    )


def test_feature_selection_preserves_order_and_is_case_sensitive(spark):
    df = spark.range(1).selectExpr("1 AS Time", "1 AS V2", "1 AS value", "1 AS V10")
    assert resolve_feature_columns(df, "V") == ["V2", "V10"]
    assert resolve_feature_columns(df, names=["V10", "Time"]) == ["V10", "Time"]
    for invalid_kwargs in ({"prefix": "X"}, {"names": ["V3"]}):
        with pytest.raises(ValueError):
            resolve_feature_columns(df, **invalid_kwargs)


def test_train_test_split_is_unbiased_and_independent_of_partitioning(
    spark, filled_dir
):
    split = to_sorted_pandas(features.train_test_split(spark, filled_dir), "txn_id")
    assert split[["txn_id", "clazz"]].equals(
        sql_to_pandas(filled_dir, "SELECT txn_id, clazz FROM card_txns ORDER BY 1")
    )
    is_test = split.subset == "test"
    midpoint = len(split) // 2
    masks_by_label = [mask for _, mask in is_test.groupby(split.clazz, dropna=False)]
    for mask in [is_test, is_test[:midpoint], is_test[midpoint:], *masks_by_label]:
        assert_about_30_percent(mask)

    split_columns = {
        "same": is_held_out(["txn_id"]),
        "other": is_held_out(["txn_id"], seed=2),
    }
    repartitioned = to_sorted_pandas(
        inputs.history(spark, filled_dir).repartition(7).withColumns(split_columns),
        "txn_id",
    )
    assert (repartitioned.same == is_test).all() and not (
        repartitioned.other == is_test
    ).all()


def test_truncated_deep_forest_matches_shallow_forest(spark, sample_dir):
    def extract_rules(model):
        return [
            [(node.feature_index, node.threshold, node.fraud_share) for node in path]
            for path in model.paths
        ]

    training_set = TrainingSet.of(inputs.history(spark, sample_dir))
    deep_forest = as_forest(spark, training_set.fit_forest(8))
    for depth in (3, 5):
        assert extract_rules(deep_forest.cut_at(depth, model_id=1)) == extract_rules(
            as_forest(spark, training_set.fit_forest(depth))
        )


@pytest.fixture
def odd_dir_in_three_folds(tmp_path):
    """Write the edge-case tables with renumbered transaction IDs, since the original IDs all fall in one fold."""
    tables = made_up.make_edge_case_tables()
    tables["card_txns"] = [
        (txn_id // 3, *values) for txn_id, *values in tables["card_txns"]
    ]
    return made_up.write_tables(tmp_path, tables)


def test_depth_tuning_raises_when_all_ids_fall_in_one_fold(spark, odd_dir):
    with pytest.raises(OneClassError):
        modelling.forest_depth_tuning(spark, odd_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir_in_three_folds"])
def test_depth_tuning(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    results = to_sorted_pandas(
        modelling.forest_depth_tuning(spark, input_dir), "max_depth", "fold_no"
    )
    valid_txns = sql_to_pandas(input_dir, USABLE_TXNS_SQL)
    folds = (
        valid_txns.groupby(valid_txns.txn_id % 3)
        .clazz.agg(["count", "sum"])
        .reset_index()
        .values.tolist()
    )
    expected = [[depth, *fold] for depth in (3, 5, 8) for fold in folds]
    assert (
        results[["max_depth", "fold_no", "test_txns", "test_frauds"]].values.tolist()
        == expected
    )
    assert (results.auc > 0.88).all()
    np.testing.assert_allclose(
        results.mean_auc, results.groupby("max_depth").auc.transform("mean")
    )
    assert (
        results.chosen
        == (results.max_depth == results.max_depth[results.mean_auc.idxmax()])
    ).all()


def test_depth_tuning_scans_input_once_to_count_and_once_per_fit_and_evaluation(
    spark, counting_reads
):
    txns, rows_read = counting_reads(make_separable_txns(spark, [0, 1] * 15))
    experiments.tune_depth(txns)
    assert rows_read.value == 30 * (1 + 4 + 3)


def test_training_clips_only_extreme_and_infinite_feature_values(spark):
    rows = [
        (np.inf, 1.5, 0.0),
        (2.5, -np.inf, 1.0),
        (-1e305, 1e305, 0.0),
        (1e300, -3.5, 1.0),
    ]
    training_set = TrainingSet.of(
        spark.createDataFrame(rows, "v1 double, v2 double, clazz double"), ["v1", "v2"]
    )
    vectors = sorted(list(vector) for vector, _ in training_set.examples.collect())
    assert vectors == [[-1e300, 1e300], [2.5, -1e300], [1e300, -3.5], [1e300, 1.5]]


def test_large_fits_run_sequentially_and_unpersist_training_data(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    events = []

    def spy_fit(estimator, train_df):
        events.append("start")
        model = original_fit(estimator, train_df)
        events.append("end")
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr("cardsieve.models.training.LARGE_FIT_ROWS_PER_CORE", 0)
    training_set = TrainingSet.of(make_separable_txns(spark, [0, 1] * 10))
    fit_in_parallel(spark, training_set.fit_forest, [1, 2])
    assert events == ["start", "end"] * 2
    assert not training_set.examples.storageLevel.useDisk


def test_class_weights_improve_fraud_recall(spark, sample_dir):
    results = to_sorted_pandas(
        modelling.forest_class_weighted(spark, sample_dir), "txn_id"
    )
    assert results.txn_id.equals(sql_to_pandas(sample_dir, USABLE_TXNS_SQL).txn_id)
    assert_about_30_percent(results.held_out)
    held_out = results[results.held_out]
    positive_rate_by_class = held_out.groupby("clazz").prediction.mean()
    assert positive_rate_by_class[1] >= 0.55 and positive_rate_by_class[0] <= 0.05
    assert pairwise_auc(held_out.clazz, held_out.fraud_probability) > 0.88
    assert held_out.fraud_probability.mean() > 2 * held_out.clazz.mean()


def test_balanced_classes_have_equal_total_weight(spark, odd_dir):
    trial = experiments.balance_classes(inputs.history(spark, odd_dir))
    results = to_sorted_pandas(trial.rows, "txn_id")
    train = results[~results.held_out]
    held_out = results[results.held_out]
    np.testing.assert_allclose(
        train.row_weight, len(train) / 2 / train.groupby("clazz").clazz.transform(len)
    )
    assert held_out.row_weight.isna().all()
    assert trial.measurements == pytest.approx(
        {
            "auc": pairwise_auc(held_out.clazz, held_out.fraud_probability),
            "alert_precision": held_out.clazz[held_out.prediction == 1].mean(),
            "fraud_recall": held_out.prediction[held_out.clazz == 1].mean(),
        }
    )


def test_challenger_comparison_selects_model_with_higher_auc(spark, filled_dir):
    results = to_sorted_pandas(
        modelling.boosted_trees_challenger(spark, filled_dir), "txn_id"
    )
    assert results.txn_id.equals(sql_to_pandas(filled_dir, USABLE_TXNS_SQL).txn_id)
    held_out = results[results.held_out]
    forest_auc = pairwise_auc(held_out.clazz, held_out.forest_probability)
    boosted_auc = pairwise_auc(held_out.clazz, held_out.boosted_probability)
    assert min(forest_auc, boosted_auc) > 0.85
    assert set(results.winner) == {"boosted" if boosted_auc > forest_auc else "forest"}
    assert not results.forest_probability.equals(results.boosted_probability)


def test_boosted_trees_can_be_saved_and_loaded(spark, tmp_path):
    txns = make_separable_txns(spark, [0, 1] * 10)
    boosted_model = TrainingSet.of(txns).fit_boosted(max_depth=1)
    save_classifier(spark, boosted_model, str(tmp_path), check_on=txns)
    assert sorted(
        load_classifier(spark, str(tmp_path)).score(txns).collect()
    ) == sorted(boosted_model.score(txns).collect())
    with pytest.raises(ValueError, match="not a forest"):
        load_forest(spark, str(tmp_path))

    new_txns = make_df(
        spark,
        "card_txns",
        [(i, *make_txn(v1=value)) for i, value in enumerate([-INF, 1.0, None, NAN])],
    )
    for score_fn, expected in [(score, [0, 1]), (score_or_null, [0, 1, None, None])]:
        assert [
            row.prediction
            for row in sorted(
                score_fn(new_txns, load_model(spark, str(tmp_path))).collect()
            )
        ] == expected


def test_backtest_scores_each_block_with_model_trained_on_earlier_blocks(
    spark, filled_dir
):
    results = to_sorted_pandas(
        modelling.forest_time_backtest(spark, filled_dir), "txn_id"
    )
    ordered_txns = sql_to_pandas(
        filled_dir,
        f"FROM ({USABLE_TXNS_SQL}) WHERE isfinite(txn_time) ORDER BY txn_time, txn_id",
    )
    ordered_txns["block_no"] = 4 * ordered_txns.index // len(ordered_txns)
    ordered_txns["train_txns"] = ordered_txns.block_no.searchsorted(
        ordered_txns.block_no
    )
    columns = ["txn_id", "block_no", "train_txns", "clazz"]
    assert results[columns].values.tolist() == sorted(
        ordered_txns[ordered_txns.block_no > 0][columns].values.tolist()
    )
    assert all(
        pairwise_auc(block.clazz, block.fraud_probability) > 0.85
        for _, block in results.groupby("block_no")
    )


def test_backtest_does_not_leak_future_labels(spark):
    txns = make_separable_txns(spark, [0] * 10 + [0, 1] * 15)
    scored_df, auc_by_block = experiments.backtest(txns)
    assert auc_by_block == {1: None, 2: 1.0, 3: 1.0}
    assert scored_df.where("fraud_probability IS NULL").groupBy(
        "block_no"
    ).count().collect() == [(1, 10)]

    _, auc_by_block = experiments.backtest(
        txns.withColumn("clazz", F.expr("if(txn_id < 20, clazz, 1 - clazz)"))
    )
    assert auc_by_block[2] == 0.0


@pytest.mark.parametrize(
    "trial",
    [
        experiments.tune_depth,
        experiments.balance_classes,
        experiments.challenge_with_boosting,
    ],
)
def test_experiments_reject_single_class_input(spark, trial):
    with pytest.raises(OneClassError):
        trial(make_separable_txns(spark, [1] * 12))
