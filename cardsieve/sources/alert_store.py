"""Alert storage keyed by (txn_time, amount), backed by Parquet or by a database through a Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import has_alert_key
from cardsieve.operators.keys import get_max_row_per_key
from cardsieve.schema import (
    ALERT_COLUMNS,
    ALERT_FIELDS,
    ALERT_KEY,
    ALERT_SCHEMA,
    ALERT_VALUES,
)
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import checkpoint_rows


class AlertTable(KeyedTable):
    """Parquet-backed alert table. Alerts without a finite key are quarantined in a side table of their batch."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ALERT_SCHEMA, ALERT_KEY)

    def write_batch(self, alerts: DataFrame, batch_id: int, precedence: Column) -> None:
        self.upsert(
            alerts.where(has_alert_key()),
            batch_id,
            precedence,
            set_aside=alerts.where(~has_alert_key()),
        )

    def written(self, schema: str = ALERT_SCHEMA) -> DataFrame:
        """Return all streamed alerts with a valid key, including superseded versions."""
        return self.folder.read_batches("rows", schema)

    def set_aside(self, schema: str = ALERT_SCHEMA) -> DataFrame:
        """Return all streamed alerts quarantined for a missing or invalid key."""
        return self.folder.read_batches("set_aside", schema)


@dataclass(frozen=True)
class Connector:
    """Spark data source format and options for a database table with the columns ``ALERT_FIELDS``."""

    source_format: str
    options: Mapping[str, str]

    def append(self, alerts: DataFrame, write_micros: Column) -> None:
        records = alerts.select(*ALERT_COLUMNS, write_micros.cast("bigint")).toDF(
            *ALERT_FIELDS, "write_micros"
        )
        options = {"writetime": "write_micros", **self.options}
        records.write.format(self.source_format).options(**options).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        records = spark.read.format(self.source_format).options(**self.options).load()
        return records.select(*ALERT_FIELDS).toDF(*ALERT_COLUMNS)


@dataclass(frozen=True)
class DatabaseAlertTable:
    """Alert table in a database where appends are upserts on the primary key (time, amount).

    The first precedence element (the send time, for the scorer) becomes the row's write timestamp. The database keeps
    the highest, so a late-arriving message cannot overwrite a newer one. Ties across batches follow the database's
    own rules. Alerts without a valid key would be rejected, so they are quarantined in the ``keyless`` folder.
    """

    connector: Connector
    keyless: PublishedFolder

    def claim(self, progress: str) -> None:
        self.keyless.claim(progress)

    def write_batch(self, alerts: DataFrame, batch_id: int, precedence: Column) -> None:
        valid_df = alerts.where(has_alert_key()).withColumn("precedence", precedence)
        self.connector.append(
            get_max_row_per_key(valid_df, ALERT_KEY, ["precedence", *ALERT_VALUES]),
            F.col("precedence")[0],
        )
        self.keyless.add_batch(batch_id, set_aside=alerts.where(~has_alert_key()))


AlertStore = AlertTable | DatabaseAlertTable


def resolve_connector(address: str) -> Connector | None:
    """The connector for ``cassandra://host:port/keyspace/table?option=value``; None for any other address."""
    url = urlsplit(address)
    if url.scheme != "cassandra":
        return None
    keyspace, _, table = url.path.strip("/").partition("/")
    if not (url.netloc and keyspace and table):
        raise ValueError(
            "Expected an address of the form cassandra://host/keyspace/table"
        )
    options = {
        "spark.cassandra.connection.host": url.netloc,
        "keyspace": keyspace,
        "table": table,
    }
    return Connector(
        "org.apache.spark.sql.cassandra", {**options, **dict(parse_qsl(url.query))}
    )


def open_alert_store(
    spark: SparkSession, address: str, keyless_path: str
) -> AlertStore:
    """Open the alert store at a database URL or folder for writing. Only database stores use ``keyless_path``."""
    if connector := resolve_connector(address):
        return DatabaseAlertTable(connector, PublishedFolder(spark, keyless_path))
    return AlertTable(spark, address)


def read_alerts(spark: SparkSession, address: str) -> DataFrame:
    """Read a point-in-time snapshot of the alerts in a database, an ``AlertTable`` or a plain Parquet table.

    Raises if the table is missing, unreadable or lacks an alert column, so that an outage is not mistaken for an
    absence of fraud.
    """
    if connector := resolve_connector(address):
        return checkpoint_rows(connector.read(spark))
    table = AlertTable(spark, address)
    return (
        table.read()
        if table.folder.exists()
        else spark.read.parquet(address).select(*ALERT_COLUMNS)
    )
