"""Score a message stream and write alerts. The job is stateless and shuffle-free, so it scales with the source."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.alerts import PREVIEW_ROWS, select_alerts
from cardsieve.operators.features import observe_skipped_rows
from cardsieve.operators.keys import get_max_row_per_key
from cardsieve.operators.messages import decode_messages
from cardsieve.operators.scoring import Model, score
from cardsieve.schema import (
    ALERT_COLUMNS,
    ALERT_KEY,
    ALERT_SCHEMA,
    ARRIVAL_ORDER,
    MESSAGE_POSITION,
    TXN_COLUMNS,
)
from cardsieve.sources.alert_store import AlertStore, AlertTable
from cardsieve.sources.scratch import cached
from cardsieve.streaming.running import start, start_foreach_batch

log = logging.getLogger(__name__)


def score_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Decode and score messages. Unscorable messages are dropped and counted in the query's observed metrics."""
    return score(
        observe_skipped_rows(decode_messages(messages), "messages", model.features),
        model,
    )


def start_scorer(
    messages: DataFrame,
    model: Model,
    table: AlertStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert alerts from a message stream, keeping the most recently sent per key regardless of when it arrives."""
    table.claim(checkpoint_dir)
    alerts = select_alerts(score_messages(messages, model), *ARRIVAL_ORDER)
    return start_foreach_batch(
        alerts, partial(store_alerts, table=table), checkpoint_dir, trigger_interval
    )


def start_registry_scorer(
    messages: DataFrame,
    registry: ModelRegistry,
    table: AlertStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_scorer``, but score each micro-batch with the registry's current model and record its ID."""
    table.claim(checkpoint_dir)
    return start(
        decode_scorable_txns(messages).writeStream.foreachBatch(
            make_registry_scorer(registry, table)
        ),
        checkpoint_dir,
        trigger_interval,
    )


def decode_scorable_txns(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Decode transactions with their ``ARRIVAL_ORDER`` columns, counting unscorable ones in the observed metrics."""
    return observe_skipped_rows(decode_messages(messages), "messages").select(
        *ARRIVAL_ORDER, *TXN_COLUMNS, *extra_cols
    )


def make_registry_scorer(
    registry: ModelRegistry, table: AlertStore
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that scores ``decode_scorable_txns`` output with the current model and writes alerts."""
    model = None

    def score_batch(txns: DataFrame, batch_id: int) -> None:
        nonlocal model
        model = registry.current(loaded=model)
        lineage_cols = {
            "batch_no": F.lit(batch_id).cast("bigint"),
            "model_id": F.lit(model.model_id).cast("bigint"),
        }
        with cached(select_alerts(score(txns, model), *ARRIVAL_ORDER)) as alerts:
            store_alerts(alerts.withColumns(lineage_cols), batch_id, table)

    return score_batch


def store_alerts(alerts: DataFrame, batch_id: int, table: AlertStore) -> None:
    """Write a micro-batch of alerts and log a preview. The alerts must include the ``ARRIVAL_ORDER`` columns."""
    table.write_batch(alerts, batch_id, _send_order())
    if preview_rows := alerts.select(*ALERT_COLUMNS).head(PREVIEW_ROWS):
        lines = (
            "".join(f"{value!s:>22}" for value in row)
            for row in [ALERT_COLUMNS, *preview_rows]
        )
        log.info(
            "Alerts of batch %d (at most %d shown):\n%s",
            batch_id,
            PREVIEW_ROWS,
            "\n".join(lines),
        )


def read_alert_history(table: AlertTable) -> DataFrame:
    """Return every alert written by the scorer with its ``status``: current, replaced or set_aside.

    Current alerts are joined on message position, which is unique, so a hot alert key does not skew the join.
    """
    schema = f"sent_at timestamp, shard_id bigint, msg_offset bigint, {ALERT_SCHEMA}"
    history = table.written(schema)
    current_alerts = get_max_row_per_key(history, ALERT_KEY, ARRIVAL_ORDER).select(
        *MESSAGE_POSITION, F.lit("current").alias("status")
    )
    keyed_alerts = history.join(current_alerts, MESSAGE_POSITION, "left").fillna(
        {"status": "replaced"}
    )
    keyless_alerts = table.set_aside(schema).withColumn("status", F.lit("set_aside"))
    return keyed_alerts.unionByName(keyless_alerts).select(
        *MESSAGE_POSITION, *ALERT_COLUMNS, "status"
    )


def _send_order() -> Column:
    return F.array(F.unix_micros("sent_at"), *MESSAGE_POSITION)
