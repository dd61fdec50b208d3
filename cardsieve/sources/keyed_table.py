"""Merge-on-read upserts for Parquet: micro-batches are appended as is and deduplicated by key at read time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.keys import get_max_row_per_key
from cardsieve.sources.published import Commit, PublishedFolder

COMPACTION_CHECK_BATCHES = 64
MAX_UNCOMPACTED_BATCHES = 2048

# Avoid shuffling snapshots of at least this size by broadcasting the updated keys, up to this many written rows.
LARGE_SNAPSHOT_BYTES = 16 * 2**20
MAX_BROADCAST_WRITES = 2_000_000

RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table with one row per key: the latest snapshot merged with subsequent micro-batches. Keys must be non-null.

    Every write has a numeric ``precedence`` array. The highest precedence per key is kept regardless of batch, with
    ties broken by the greatest values in column order. Any upsert supersedes rows loaded by ``replace``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        self.folder = PublishedFolder(spark, path, pointer=False)
        self.key = key
        self._stored_schema = f"precedence array<bigint>, {schema}"

    def claim(self, progress: str) -> None:
        """Create the table if needed and bind it to the stream whose checkpoint location is ``progress``."""
        self.folder.claim(progress)

    def replace(self, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self.folder.replace(rows=rows, **side_tables)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        precedence: Column | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Upsert one micro-batch. Write cost depends only on the batch. By default, later batches take precedence."""
        if precedence is None:
            precedence = F.array(F.lit(batch_id))
        updates_df = rows.withColumn("precedence", precedence.cast("array<bigint>"))
        self.folder.add_batch(batch_id, rows=updates_df, **side_tables)
        if (
            batch_id + 1
        ) % COMPACTION_CHECK_BATCHES == 0 and self._is_worth_compacting():
            self.compact()

    def compact(self) -> None:
        """Merge the batches into a new snapshot. Readers see the same rows before, during and after compaction."""
        self.folder.replace(rows=self._resolved())

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result.

        ``row_filter`` runs before deduplication. If it drops a key's current row, it must drop all rows for that key.
        """
        return self._resolved(row_filter).drop("precedence")

    def _is_worth_compacting(self) -> bool:
        """Return whether uncompacted batches justify a rewrite: they reach the count limit or 20% of the table size."""
        snapshot, batches = self._live_commits()
        return len(batches) >= MAX_UNCOMPACTED_BATCHES or 4 * self.folder.size(
            batches
        ) >= self.folder.size(snapshot)

    def _live_commits(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the batches committed after it."""
        batches = []
        for commit in self.folder.commits():
            if commit.batch_id is None:
                return [commit], batches
            batches.append(commit)
        return [], batches

    def _resolved(self, row_filter: RowFilter | None = None) -> DataFrame:
        snapshot, batches = self._live_commits()
        snapshot_df, updates_df = (
            self.folder.read("rows", self._stored_schema, commits)
            for commits in (snapshot, batches)
        )
        if row_filter:
            snapshot_df, updates_df = row_filter(snapshot_df), row_filter(updates_df)
        if not batches:
            return snapshot_df
        if (
            self.folder.size(snapshot) < LARGE_SNAPSHOT_BYTES
            or updates_df.count() > MAX_BROADCAST_WRITES
        ):
            return self._winners(snapshot_df.unionByName(updates_df))
        updated_keys = F.broadcast(updates_df.select(*self.key).distinct())
        matched_df, unmatched_df = (
            snapshot_df.join(updated_keys, self.key, how)
            for how in ("left_semi", "left_anti")
        )
        return self._winners(matched_df.unionByName(updates_df)).unionByName(
            unmatched_df
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_max_row_per_key(
            rows, self.key, [name for name in rows.columns if name not in self.key]
        )
