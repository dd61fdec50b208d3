"""Serialization and deserialization of transaction messages for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.json_payload import (
    parse_json_permissive,
    payload_bytes,
    payload_text,
    extract_transaction,
    transaction_to_json,
)
from cardsieve.functions.verdicts import has_alert_key
from cardsieve.operators.features import is_scorable
from cardsieve.operators.projection import with_columns_evaluated_once
from cardsieve.schema import FEATURES


def encode_messages(txns: DataFrame) -> DataFrame:
    """Serialize each transaction to a JSON ``payload``."""
    return txns.select(payload_bytes(transaction_to_json()).alias("payload"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the 31 transaction columns. Unparseable data becomes null and never fails the job."""
    text_df = messages.withColumn("_text", payload_text(F.col("payload")))
    parsed_df = text_df.withColumn("_reading", parse_json_permissive(F.col("_text")))
    decoded_df = with_columns_evaluated_once(
        parsed_df, _txn=extract_transaction(F.col("_text"), F.col("_reading"))
    )
    return decoded_df.select(
        *messages.columns, F.col("_txn").isNotNull().alias("well_formed"), "_txn.*"
    )


def message_outcome() -> Column:
    """Return the first validation failure that prevents storing a decoded message as an alert, or ``ok``."""
    return (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in FEATURES)),
            "missing_feature",
        )
        .when(~is_scorable(), "nan_feature")
        .when(~has_alert_key(), "no_key")
        .otherwise("ok")
    )
