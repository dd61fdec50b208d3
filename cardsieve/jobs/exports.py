"""Jobs that ingest CSV exports, train on them and publish them as messages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.json_payload import fields_to_json, payload_bytes
from cardsieve.functions.verdicts import is_labelled
from cardsieve.models.store import load_forest, save_classifier
from cardsieve.models.training import TrainingSet
from cardsieve.operators.csv_lines import is_bad_line, is_good_line, parse_csv_lines
from cardsieve.operators.features import is_held_out, is_scorable, filter_trainable_rows
from cardsieve.operators.ranking_quality import AUC_DECIMAL_PLACES, compute_exact_auc
from cardsieve.operators.scoring import score
from cardsieve.schema import TXN_COLUMNS
from cardsieve.sources.csv_exports import (
    feature_columns,
    field_columns,
    read_exports,
    with_line_ids,
)
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import (
    checkpoint_rows,
    create_scratch_folder,
    create_session_folder,
    written,
)
from cardsieve.sources.text_files import read_lines
from cardsieve.sources.topics import Topic

log = logging.getLogger(__name__)

LINE_KEY_COLUMNS = ["file_id", "line_no"]


@dataclass(frozen=True)
class ParsedExports:
    """Materialized ``read_exports`` output, its feature columns and counts of lines excluded from training."""

    lines: DataFrame
    features: list[str]
    bad_lines: int
    skipped_rows: int


@dataclass(frozen=True)
class TrainingReport:
    """Training results. ``scored`` is lazy and has each usable row with ``held_out`` and the saved model's scores."""

    scored: DataFrame
    auc: float | None
    bad_lines: int
    skipped_rows: int


@dataclass(frozen=True)
class PublishReport:
    messages: int
    bad_lines: int


def ingest_lines(
    lines_df: DataFrame,
    output: str,
    lineage_cols: Sequence[str] = tuple(LINE_KEY_COLUMNS),
) -> DataFrame:
    """Ingest raw lines (file_id, line_no, line_text) in one pass and return the published table.

    Valid lines are written as typed rows to ``lines/area=transactions``. Malformed lines go to
    ``lines/area=quarantine`` with their raw text and the reason in ``status``. Blank lines and headers are dropped.
    """
    records_df = (
        parse_csv_lines(lines_df)
        .where(is_good_line() | is_bad_line())
        .select(
            *lineage_cols,
            "status",
            *TXN_COLUMNS,
            F.when(is_bad_line(), F.col("line_text")).alias("line_text"),
            F.when(is_bad_line(), "quarantine").otherwise("transactions").alias("area"),
        )
    )
    folder = PublishedFolder(lines_df.sparkSession, output)
    with folder.commit() as path:
        records_df.write.partitionBy("area").parquet(f"{path}/lines")
    return folder.read("lines", records_df.schema).drop("area")


def ingest_exports(spark: SparkSession, csv_dir: str, output: str) -> DataFrame:
    """Run ``ingest_lines`` on a folder of CSV files, keeping each line's source file path."""
    return ingest_lines(
        with_line_ids(checkpoint_rows(read_lines(spark, csv_dir))),
        output,
        [*LINE_KEY_COLUMNS, "file_path"],
    )


def parse_exports(spark: SparkSession, csv_dir: str, scratch_dir: str) -> ParsedExports:
    """Parse the files once using their headers and write them to Parquet in ``scratch_dir``, dropping the raw text."""
    lines_df = read_exports(spark, csv_dir).drop("line_text")
    observation = Observation()
    feature_cols = feature_columns(lines_df)
    is_trainable = (is_labelled() & is_scorable(feature_cols)).eqNullSafe(True)
    observed_df = lines_df.select(
        "*", *field_columns(lines_df, [*feature_cols, "clazz"])
    ).observe(
        observation,
        F.count_if(is_bad_line()).alias("bad_lines"),
        F.count_if(is_good_line() & ~is_trainable).alias("skipped_rows"),
    )
    return ParsedExports(
        written(observed_df.select(*lines_df.columns), f"{scratch_dir}/lines"),
        feature_cols,
        **observation.get,
    )


def train_from_exports(
    spark: SparkSession, csv_dir: str, model_dir: str
) -> TrainingReport:
    """Train a random forest on 70% of the usable rows, save it and evaluate the saved model on the held-out 30%.

    The features are the columns whose names start with a capital V.
    """
    return train_from_parsed_exports(
        parse_exports(spark, csv_dir, create_session_folder(spark, "exports")),
        model_dir,
    )


def train_from_parsed_exports(exports: ParsedExports, model_dir: str) -> TrainingReport:
    spark = exports.lines.sparkSession
    feature_cols = exports.features
    txns_df = with_line_ids(exports.lines).select(
        *LINE_KEY_COLUMNS, *field_columns(exports.lines, [*feature_cols, "clazz"])
    )
    labelled_df = filter_trainable_rows(txns_df, feature_cols).withColumn(
        "held_out", is_held_out(LINE_KEY_COLUMNS)
    )
    log.info(
        "Left out %d bad lines and %d rows without a label or a feature",
        exports.bad_lines,
        exports.skipped_rows,
    )

    save_classifier(
        spark,
        TrainingSet.of(labelled_df.where("NOT held_out"), feature_cols).fit_forest(),
        model_dir,
    )
    scored_df = score(labelled_df, load_forest(spark, model_dir))
    raw_auc = compute_exact_auc(scored_df.where("held_out"))
    auc = None if raw_auc is None else round(raw_auc, AUC_DECIMAL_PLACES)
    log.info("Saved the model in %s; held-out AUC: %s", model_dir, auc)
    predictions_df = scored_df.select(
        *LINE_KEY_COLUMNS, "clazz", "held_out", "fraud_probability", "prediction"
    )
    return TrainingReport(predictions_df, auc, exports.bad_lines, exports.skipped_rows)


def publish_exports(spark: SparkSession, csv_dir: str, topic: Topic) -> PublishReport:
    """Publish each valid line as a JSON message with the header's field names. Blocks until all are delivered."""
    return _publish_lines(read_exports(spark, csv_dir), topic)


def train_and_publish(
    spark: SparkSession, csv_dir: str, model_dir: str, topic: Topic
) -> float | None:
    """Train on the exports and publish them as messages, parsing the files only once. Returns the held-out AUC."""
    with create_scratch_folder(spark, "exports") as scratch_dir:
        exports = parse_exports(spark, csv_dir, scratch_dir)
        auc = train_from_parsed_exports(exports, model_dir).auc
        _publish_lines(exports.lines, topic)
    return auc


def _publish_lines(lines_df: DataFrame, topic: Topic) -> PublishReport:
    observation = Observation()
    observed_df = lines_df.observe(
        observation,
        F.count_if(is_good_line()).alias("messages"),
        F.count_if(is_bad_line()).alias("bad_lines"),
    )
    payload = payload_bytes(
        fields_to_json(F.col("fields"), lines_df.schema["fields"].dataType)
    )
    topic.publish(observed_df.where(is_good_line()).select(payload.alias("payload")))
    log.info(
        "Published %(messages)d messages; left out %(bad_lines)d bad lines",
        observation.get,
    )
    return PublishReport(**observation.get)
