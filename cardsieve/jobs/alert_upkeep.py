"""Batch jobs that populate and maintain the alert table.

Each job publishes a full snapshot atomically, so readers never see a partial update. Rows rejected for lacking a
valid key are published in the same commit as ``set_aside``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import has_alert_key
from cardsieve.operators.alerts import (
    compact_writes,
    get_latest_alerts,
    merge_rescored,
    merge_writes,
    select_alerts,
)
from cardsieve.operators.scoring import Model, score
from cardsieve.schema import ALERT_SCHEMA, ALERT_WRITE_SCHEMA
from cardsieve.sources.alert_store import AlertTable
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import checkpoint_rows

_MERGED_SCHEMA = f"{ALERT_SCHEMA}, merge_result string"
_COMPACTED_SCHEMA = f"{ALERT_SCHEMA}, batch_id bigint, write_count bigint"


def backfill_alerts(txns_df: DataFrame, model: Model, table: AlertTable) -> DataFrame:
    """Upsert historical alerts as the stream would and return the table. Keeps the highest txn_id per key."""
    alerts_df = checkpoint_rows(select_alerts(score(txns_df, model), "txn_id"))
    merged_df = get_latest_alerts(
        alerts_df.unionByName(table.read(), allowMissingColumns=True), "txn_id"
    )
    table.replace(merged_df, set_aside=alerts_df.where(~has_alert_key()))
    return table.read()


def upsert_alerts(
    existing_df: DataFrame, writes_df: DataFrame, table: AlertTable
) -> DataFrame:
    """Merge writes into the existing alerts, overwrite ``table`` and return it with each key's ``merge_result``."""
    table.replace(
        merge_writes(existing_df, writes_df),
        set_aside=writes_df.where(~has_alert_key()),
    )
    return table.folder.read("rows", _MERGED_SCHEMA)


def rescore_alerts(
    existing_df: DataFrame, txns_df: DataFrame, model: Model, table: AlertTable
) -> DataFrame:
    """Merge a new model's scores into the existing alerts, overwrite ``table`` and return current and deleted rows."""
    merged_df = checkpoint_rows(
        merge_rescored(existing_df, score(txns_df.where(has_alert_key()), model))
    )
    is_deleted = F.col("merge_result") == "deleted"
    table.replace(merged_df.where(~is_deleted), deleted=merged_df.where(is_deleted))
    return table.folder.read("rows", _MERGED_SCHEMA).union(
        table.folder.read("deleted", _MERGED_SCHEMA)
    )


class AlertWriteLog:
    """An append-only Parquet log of alert writes and its compacted snapshot. Files may arrive in any order.

    Each compaction records the files it processed in the same commit. All other files are still pending.
    """

    def __init__(self, spark: SparkSession, log_path: str, compacted_path: str):
        self.spark = spark
        self.log_path = log_path
        self.folder = PublishedFolder(spark, compacted_path)

    def current(self) -> DataFrame:
        """Return the latest write per key across the compacted snapshot and pending files."""
        return compact_writes(self._writes_and_files()[0])

    def compact(self) -> DataFrame:
        """Merge pending files into the compacted snapshot and return it. The log itself is not modified."""
        writes_df, files_df = self._writes_and_files()
        self.folder.replace(
            rows=compact_writes(writes_df),
            set_aside=writes_df.where(~has_alert_key()),
            files=files_df,
        )
        return self.folder.read("rows", _COMPACTED_SCHEMA)

    def _writes_and_files(self) -> tuple[DataFrame, DataFrame]:
        log_df = self.spark.read.schema(ALERT_WRITE_SCHEMA).parquet(self.log_path)
        file_path = F.col("_metadata.file_path")
        files_df = log_df.select(file_path).distinct()
        if not self.folder.exists():
            return log_df, files_df
        latest = [self.folder.latest()]
        compacted_df, invalid_key_df = (
            self.folder.read(name, _COMPACTED_SCHEMA, latest)
            for name in ("rows", "set_aside")
        )
        processed_files_df = self.folder.read("files", "file_path string", latest)
        # This collects only paths Spark has already listed. Filtering on them prunes the other files from the scan.
        pending_df = log_df.where(
            file_path.isin(
                [
                    row.file_path
                    for row in files_df.subtract(processed_files_df).collect()
                ]
            )
        )
        return (
            compacted_df.union(invalid_key_df).unionByName(
                pending_df, allowMissingColumns=True
            ),
            files_df.union(processed_files_df).distinct(),
        )
