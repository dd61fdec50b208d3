"""Queries over the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.json_payload import payload_text
from cardsieve.jobs.application import detect_fraud
from cardsieve.jobs.exports import (
    ingest_lines,
    parse_exports,
    publish_exports,
    train_from_exports,
)
from cardsieve.operators.csv_lines import infer_column_types, is_good_line
from cardsieve.operators.messages import decode_messages
from cardsieve.plans import inputs
from cardsieve.schema import TXN_COLUMNS
from cardsieve.sources.csv_exports import field_columns
from cardsieve.sources.scratch import result_folder
from cardsieve.sources.topics import FolderTopic


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data line with its status and typed values. Invalid lines are also quarantined."""
    return ingest_lines(
        inputs.csv_lines(spark, data_dir), result_folder(spark, "ingest")
    ).drop("line_text")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions using each CSV file's own header, as the training and publishing jobs do."""
    with inputs.csv_files(spark, data_dir) as csv_dir:
        lines = parse_exports(spark, csv_dir, result_folder(spark, "exports")).lines
    return lines.where(is_good_line()).select(*field_columns(lines, TXN_COLUMNS))


def csv_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and feature columns, to detect exports that would break training."""
    return infer_column_types(inputs.csv_lines(spark, data_dir))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then return every usable line with the saved model's prediction and the holdout AUC."""
    with inputs.csv_files(spark, data_dir) as csv_dir:
        report = train_from_exports(spark, csv_dir, result_folder(spark, "model"))
    return report.scored.withColumn("auc", F.lit(report.auc).cast("double"))


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid line as a JSON message, then read back each message's payload text and decoded fields."""
    topic = FolderTopic(result_folder(spark, "topic"))
    with inputs.csv_files(spark, data_dir) as csv_dir:
        publish_exports(spark, csv_dir, topic)
    return decode_messages(topic.read(spark)).select(
        payload_text(F.col("payload")).alias("payload"), *TXN_COLUMNS
    )


def detect_fraud_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: train, publish, score the stream, and return the flagged transactions, newest first."""
    with inputs.csv_files(spark, data_dir) as csv_dir:
        return detect_fraud(spark, csv_dir, result_folder(spark, "detection"))
