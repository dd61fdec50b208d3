"""Individual pipeline steps as queries, for inspecting intermediate results or polling a single metric."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.json_payload import payload_text, transaction_to_json
from cardsieve.functions.verdicts import is_alert, prediction
from cardsieve.jobs.reports import export_feed
from cardsieve.models.store import load_classifier, save_classifier
from cardsieve.models.training import Classifier, TrainingSet
from cardsieve.operators import report
from cardsieve.operators.alerts import get_latest_alerts, select_alerts
from cardsieve.operators.features import (
    resolve_feature_columns,
    feature_vector,
    is_held_out,
    is_scorable,
)
from cardsieve.operators.messages import decode_messages, encode_messages
from cardsieve.plans import inputs
from cardsieve.schema import ALERT_COLUMNS, MESSAGE_POSITION, TXN_COLUMNS
from cardsieve.sources.alert_store import read_alerts
from cardsieve.sources.scratch import result_folder
from cardsieve.sources.tables import create_small_dataframe, table_path
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.records import start_parquet_sink
from cardsieve.streaming.running import run_once


def feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model's feature columns from the historical transactions."""
    txns = inputs.history(spark, data_dir)
    return txns.select("txn_id", *resolve_feature_columns(txns))


def invalid_row_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out historical transactions with a null or NaN feature."""
    return inputs.history(spark, data_dir).where(is_scorable())


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable transaction's Spark ML feature vector as an array."""
    txns = inputs.history(spark, data_dir).where(is_scorable())
    return txns.select(
        "txn_id",
        vector_to_array(feature_vector(resolve_feature_columns(txns))).alias(
            "features"
        ),
    )


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training split and return its impurity-based feature importances."""
    forest = _fit_on_training_split(inputs.history(spark, data_dir))
    return create_small_dataframe(
        spark, forest.importances().items(), "feature string, importance double"
    )


def class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training split and return the fraud probability of each held-out transaction."""
    txns = inputs.history(spark, data_dir)
    scored = _fit_on_training_split(txns).score(txns.where(is_held_out(["txn_id"])))
    return scored.select("txn_id", "clazz", "fraud_probability")


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a forest, then score the historical transactions with Spark ML."""
    txns = inputs.history(spark, data_dir)
    model_dir = result_folder(spark, "model")
    save_classifier(spark, TrainingSet.of(txns).fit_forest(), model_dir)
    scored = load_classifier(spark, model_dir).score(txns)
    return scored.select(
        "txn_id", "clazz", "fraud_probability", prediction().alias("prediction")
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each historical transaction to its JSON message payload."""
    return inputs.history(spark, data_dir).select(
        "txn_id", transaction_to_json().alias("payload")
    )


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical transactions to a new topic, then read and decode the messages."""
    topic = FolderTopic(result_folder(spark, "topic"))
    topic.publish(encode_messages(inputs.history(spark, data_dir)))
    return decode_messages(topic.read(spark)).select(*TXN_COLUMNS)


def message_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return each message's position, send time and payload size."""
    messages = inputs.read_message_stream(spark, data_dir)
    return _materialize_stream(
        spark,
        messages.select(
            *MESSAGE_POSITION, "sent_at", F.length("payload").alias("payload_bytes")
        ),
    )


def payload_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    messages = inputs.messages(spark, data_dir)
    return messages.select(
        *MESSAGE_POSITION, payload_text(F.col("payload")).alias("payload_text")
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's 31 fields and flag whether its payload is a valid JSON object."""
    return inputs.read_decoded_messages(spark, data_dir).select(
        *MESSAGE_POSITION, "well_formed", *TXN_COLUMNS
    )


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic as a flat table of transactions without message metadata."""
    return inputs.read_decoded_messages(spark, data_dir).select(*TXN_COLUMNS)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored stream output before alert filtering."""
    return _materialize_stream(
        spark,
        inputs.score_message_stream(spark, data_dir).select(
            *MESSAGE_POSITION, *ALERT_COLUMNS
        ),
    )


def alert_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical transactions that raise an alert, with all feature columns."""
    return inputs.score_history(spark, data_dir).where(is_alert()).drop("fraud_votes")


def alert_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project historical alerts onto the alert table schema, before deduplication by key."""
    return select_alerts(inputs.score_history(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert for each key in the write log."""
    return get_latest_alerts(inputs.alert_writes(spark, data_dir), "batch_id")


def alert_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored alerts, including false negatives."""
    return read_alerts(spark, table_path(data_dir, "stored_alerts"))


def predicted_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts flagged by the model, unsorted."""
    return inputs.feed(spark, data_dir)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted alerts with row numbers, oldest first."""
    return report.sort_oldest_first(inputs.feed(spark, data_dir), "feed_no")


def alert_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the JSON feed and return each record as raw text."""
    files = export_feed(
        inputs.stored_alerts(spark, data_dir), result_folder(spark, "feed")
    )
    return spark.read.text(files).toDF("record")


def fixed_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted alerts with probabilities rounded to the dashboard's precision."""
    return report.round_probability(inputs.feed(spark, data_dir))


def high_risk_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted alerts with unrounded probabilities and a high-risk flag."""
    return report.tag_high_risk(inputs.feed(spark, data_dir))


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of predicted alerts."""
    return _select_feed_statistic(spark, data_dir, "alert_count")


def avg_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fraud probability of the predicted alerts."""
    return _select_feed_statistic(spark, data_dir, "avg_probability")


def avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount of the predicted alerts."""
    return _select_feed_statistic(spark, data_dir, "avg_amount")


def max_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum amount of the predicted alerts, clamped to at least 0."""
    return _select_feed_statistic(spark, data_dir, "max_amount")


def latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction time of the latest predicted alert, clamped to at least 0."""
    return _select_feed_statistic(spark, data_dir, "latest_time")


def _fit_on_training_split(txns: DataFrame) -> Classifier:
    return TrainingSet.of(txns.where(~is_held_out(["txn_id"]))).fit_forest()


def _select_feed_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return report.compute_feed_statistics(inputs.feed(spark, data_dir)).select(name)


def _materialize_stream(spark: SparkSession, rows: DataFrame) -> DataFrame:
    output_dir = result_folder(spark, "stream")
    run_once(spark, lambda checkpoint: start_parquet_sink(rows, output_dir, checkpoint))
    return spark.read.schema(rows.schema).parquet(output_dir)
