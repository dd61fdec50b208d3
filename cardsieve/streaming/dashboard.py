"""Refresh the dashboard as alerts arrive.

A streaming aggregate cannot retract an overwritten alert from a maximum, and the series and table views list
every alert anyway. The views are therefore rebuilt from the alert table whenever it changes.
"""

from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.jobs.reports import Dashboard
from cardsieve.sources.alert_store import AlertTable, read_alerts
from cardsieve.streaming.running import start_foreach_batch

REFRESH_SECONDS = 3
REFRESH_INTERVAL = f"{REFRESH_SECONDS} seconds"


def start_live_dashboard(
    alert_updates: DataFrame,
    table: AlertTable,
    dashboard: Dashboard,
    checkpoint_dir: str,
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Upsert alert updates, ordered by their ``batch_id`` column, and publish the dashboard after non-empty batches."""
    table.claim(checkpoint_dir)

    def refresh_dashboard(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.write_batch(batch, batch_id, F.array("batch_id"))
            dashboard.publish(table.read(), rounded=False)

    return start_foreach_batch(alert_updates, refresh_dashboard, checkpoint_dir, every)


def poll_alert_table(
    address: str,
    dashboard: Dashboard,
    stop_event: Event,
    poll_seconds: float = REFRESH_SECONDS,
) -> None:
    """Refresh the dashboard from an alert table written by another job (e.g. the scorer) until ``stop_event`` is set.

    File-backed tables trigger a refresh only when their files change; database tables do so on every poll.
    """
    published_files: set[str] = set()
    while not stop_event.is_set():
        alerts = read_alerts(dashboard.folder.spark, address)
        current_files = set(alerts.inputFiles())
        if not current_files or current_files != published_files:
            dashboard.publish(alerts)
            published_files = current_files
        stop_event.wait(poll_seconds)
