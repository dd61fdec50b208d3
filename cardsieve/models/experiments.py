"""Random forest experiments: depth tuning, class weighting, comparison with gradient boosting, and backtesting."""

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.functions.verdicts import (
    count_labels,
    count_outcomes,
    precision_and_recall,
    prediction,
)
from cardsieve.models.store import as_forest, save_classifier
from cardsieve.models.training import (
    Classifier,
    OneClassError,
    TrainingSet,
    fit_in_parallel,
)
from cardsieve.operators.features import is_held_out, filter_trainable_rows
from cardsieve.operators.ordering import with_row_number
from cardsieve.operators.ranking_quality import (
    compute_exact_auc,
    compute_exact_auc_by_group,
    ranking_metrics,
)
from cardsieve.operators.scoring import score_with_models
from cardsieve.sources.scratch import checkpoint_rows
from cardsieve.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExperimentResult:
    """An experiment's result rows, the selected model, and the metrics to save with it."""

    rows: DataFrame
    classifier: Classifier
    measurements: dict[str, float | None]

    def save(self, folder: str) -> None:
        """Save the model with its metrics, and log them."""
        save_classifier(
            self.rows.sparkSession, self.classifier, folder, **self.measurements
        )
        log.info("Saved the model in %s: %s", folder, self.measurements)


def tune_depth(
    txns: DataFrame, depths: tuple[int, ...] = (3, 5, 8), folds: int = 3
) -> ExperimentResult:
    """Cross-validate each depth, and refit the best on all rows. Ties go to the shallower forest.

    Each fold needs only one fit, at the maximum depth. The shallower forests are derived by pruning it.
    """
    spark = txns.sparkSession
    df = filter_trainable_rows(txns).withColumn("fold", F.pmod("txn_id", F.lit(folds)))
    fold_counts = df.groupBy("fold").agg(*count_labels()).collect()

    def count_labels_excluding(*excluded: int | None) -> list[int]:
        return [
            sum(row[label] for row in fold_counts if row.fold not in excluded)
            for label in ("frauds", "honest")
        ]

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        # Rows with a null id belong to no fold, so they are only used in the final refit.
        training = TrainingSet.of(
            df.where(~in_fold), counts=count_labels_excluding(fold, None)
        )
        deepest = as_forest(spark, training.fit_forest(max(depths)))
        scored = score_with_models(
            df.where(in_fold),
            [deepest.cut_at(depth, model_id=depth) for depth in depths],
        )
        return scored.select(
            F.col("model_id").alias("depth"), "fold", "clazz", "fraud_probability"
        )

    metrics = ranking_metrics(
        reduce(DataFrame.union, fit_in_parallel(spark, score_fold, range(folds))),
        ["depth", "fold"],
    )
    results = dict.fromkeys(product(sorted(depths), range(folds)), (0, 0, None))
    results.update(
        {
            (row.depth, row.fold): (row.frauds + row.honest, row.frauds, row.auc)
            for row in metrics.collect()
        }
    )

    def mean_auc(depth: int) -> float | None:
        aucs = [
            auc
            for (max_depth, _), (_, _, auc) in results.items()
            if max_depth == depth and auc is not None
        ]
        return fmean(aucs) if aucs else None

    best_depth = max(sorted(depths), key=lambda depth: mean_auc(depth) or 0.0)
    results_df = create_small_dataframe(
        spark,
        [
            (depth, fold, *result, mean_auc(depth), depth == best_depth)
            for (depth, fold), result in results.items()
        ],
        "max_depth int, fold_no int, test_txns bigint, test_frauds bigint, auc double, mean_auc double, chosen boolean",
    )
    best_model = TrainingSet.of(df, counts=count_labels_excluding()).fit_forest(
        best_depth
    )
    return ExperimentResult(
        results_df,
        best_model,
        {"max_depth": best_depth, "mean_auc": mean_auc(best_depth)},
    )


def balance_classes(txns: DataFrame) -> ExperimentResult:
    """Fit the forest with balanced class weights, accepting more false positives for fewer false negatives."""
    df = _split(txns)
    training = TrainingSet.of(df.where("NOT held_out"))
    forest = training.fit_forest(balanced=True)
    weight = F.when(~F.col("held_out"), training.balanced_weight())
    scored = checkpoint_rows(
        forest.score(df).select(
            "txn_id",
            "clazz",
            "held_out",
            weight.alias("row_weight"),
            "fraud_probability",
        )
    ).withColumn("prediction", prediction())
    test_df = scored.where("held_out")
    metric_cols = precision_and_recall()
    metrics = test_df.agg(
        *count_outcomes("caught", "false_alarms", "missed")
    ).withColumns(metric_cols)
    return ExperimentResult(
        scored,
        forest,
        {
            "auc": compute_exact_auc(test_df),
            **metrics.select(*metric_cols).first().asDict(),
        },
    )


def challenge_with_boosting(txns: DataFrame) -> ExperimentResult:
    """Fit a forest and gradient-boosted trees on the same split and select by holdout AUC. Ties go to the forest."""
    df = _split(txns)
    training = TrainingSet.of(df.where("NOT held_out"))
    trainers = {"forest": training.fit_forest, "boosted": training.fit_boosted}
    models = dict(
        zip(
            trainers,
            fit_in_parallel(txns.sparkSession, lambda fit: fit(), trainers.values()),
        )
    )
    for name, model in models.items():
        df = model.score(df, name)
    scored = checkpoint_rows(df.select("txn_id", "clazz", "held_out", *models))

    scores_by_model = scored.where("held_out").unpivot(
        "clazz", list(models), "model", "fraud_probability"
    )
    auc_by_model = compute_exact_auc_by_group(scores_by_model, "model")
    winner = max(models, key=lambda name: auc_by_model.get(name) or 0.0)
    results_df = scored.withColumnsRenamed(
        {name: f"{name}_probability" for name in models}
    )
    metrics = {f"{name}_auc": auc_by_model.get(name) for name in models}
    return ExperimentResult(
        results_df.withColumn("winner", F.lit(winner)), models[winner], metrics
    )


def backtest(
    txns: DataFrame, num_blocks: int = 4
) -> tuple[DataFrame, dict[int, float | None]]:
    """Split rows into equal-sized chronological blocks, and score each with a forest trained on the earlier blocks.

    Returns the scored rows and each block's ROC AUC. A block whose training data has only one class gets null scores.
    """
    valid_df = filter_trainable_rows(txns).where(is_finite("txn_time"))
    splits = _compute_time_splits(valid_df, num_blocks)

    def score_block(block: int) -> DataFrame:
        (train_count, is_train), (_, is_before_end) = splits[block : block + 2]
        test_df = valid_df.where(is_before_end & ~is_train)
        try:
            scored = (
                TrainingSet.of(valid_df.where(is_train)).fit_forest().score(test_df)
            )
        except OneClassError as error:
            log.warning("Block %d is not scored: %s", block, error)
            scored = test_df.withColumn("fraud_probability", F.lit(None).cast("double"))
        block_df = scored.withColumns(
            {"block_no": F.lit(block), "train_txns": F.lit(train_count).cast("bigint")}
        )
        return block_df.select(
            "txn_id", "block_no", "train_txns", "clazz", "fraud_probability"
        )

    scored = checkpoint_rows(
        reduce(
            DataFrame.union,
            fit_in_parallel(txns.sparkSession, score_block, range(1, num_blocks)),
        )
    )
    auc_by_block = compute_exact_auc_by_group(
        scored.where(F.col("fraud_probability").isNotNull()), "block_no"
    )
    return scored, {block: auc_by_block.get(block) for block in range(1, num_blocks)}


def _compute_time_splits(txns: DataFrame, num_blocks: int) -> list[tuple[int, Column]]:
    """Return the count of earlier rows and a predicate for them at each block's start and at the last block's end.

    Only times and ids are sorted to find the boundaries, so the feature columns are never shuffled.
    """
    ranked = with_row_number(
        checkpoint_rows(txns.select("txn_time", "txn_id")), "rank", "txn_time", "txn_id"
    )
    total = ranked.count()
    offsets = [-(-total * block // num_blocks) for block in range(num_blocks + 1)]
    predicates = {}
    for rank, time, txn_id in ranked.where((F.col("rank") - 1).isin(offsets)).collect():
        boundary = F.struct(
            F.lit(time).alias("txn_time"), F.lit(txn_id).cast("bigint").alias("txn_id")
        )
        # The txn_time predicate is pushed down to skip later row groups. Parquet orders -0.0 below 0.0, so add 0.0 to
        # normalise negative zero.
        predicates[rank - 1] = (F.col("txn_time") <= time + 0.0) & (
            F.struct("txn_time", "txn_id") < boundary
        )
    return [(offset, predicates.get(offset, F.lit(True))) for offset in offsets]


def _split(txns: DataFrame) -> DataFrame:
    return filter_trainable_rows(txns).withColumn("held_out", is_held_out(["txn_id"]))
