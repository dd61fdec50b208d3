"""Atomic output publishing using commit markers.

Each write goes to a new subfolder and is committed by creating an empty marker of the same name under ``_commits``.
Data is never overwritten in place, so failed or retried writes leave earlier output readable, even on object stores.
``latest.json`` points external readers to the latest snapshot. Each folder supports only one writer at a time.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.sources.files import HadoopFileSystem, OwnFolder
from cardsieve.sources.tables import create_small_dataframe

POINTER_FILE = "latest.json"
# How long a writer retains its own superseded snapshots so that in-flight reads can finish.
RETENTION_SETTING = "spark.cardsieve.keepReplacedSeconds"
DEFAULT_RETENTION_SECONDS = 3600


class CheckpointMismatchError(ValueError):
    """Raised when a stream starts with a checkpoint that does not match its output folder."""


@dataclass(frozen=True)
class Commit:
    """A snapshot that supersedes all earlier commits, or a micro-batch that appends to them."""

    number: int
    batch_id: int | None
    path: str


class PublishedFolder:
    """A folder of commits, each containing one or more named tables.

    Disable ``pointer`` when micro-batches follow snapshots, since the snapshot alone would give readers stale data.
    """

    def __init__(self, spark: SparkSession, root: str, pointer: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)
        self._pointer = pointer
        self._own_snapshot: OwnFolder | None = None
        self._replaced: deque[tuple[float, OwnFolder]] = deque()

    def commits(self) -> Iterator[Commit]:
        """Yield completed commits, newest first."""
        for marker in self._markers(f"{self.root}/_commits"):
            number, commit_type, _ = marker.split("-")
            batch_id = (
                None
                if commit_type == "snapshot"
                else int(commit_type.removeprefix("batch"))
            )
            yield Commit(int(number), batch_id, f"{self.root}/{marker}")

    def exists(self) -> bool:
        """Return whether the folder has any commits or is bound to a stream."""
        return any(self.commits()) or self._files.exists(f"{self.root}/_stream")

    def latest(self) -> Commit:
        for commit in self.commits():
            return commit
        raise FileNotFoundError(f"Nothing has been published in {self.root}")

    def size(self, commits: Iterable[Commit]) -> int:
        """Return the total size in bytes of the given commits."""
        return sum(self._files.size(commit.path) for commit in commits)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is committed. Ids increase monotonically, so only the latest is checked."""
        latest_batch_id = next(
            (
                commit.batch_id
                for commit in self.commits()
                if commit.batch_id is not None
            ),
            None,
        )
        return latest_batch_id is not None and batch_id <= latest_batch_id

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[str]:
        """Yield a new output folder and commit it if the block exits without an error."""
        number = next((commit.number + 1 for commit in self.commits()), 0)
        commit_type = "snapshot" if batch_id is None else f"batch{batch_id}"
        folder = self._files.new_folder(self.root, f"{number:010d}-{commit_type}")
        try:
            yield folder.path
        except Exception:
            folder.remove()
            raise
        # Limit each folder to 100 markers so that finding the latest stays fast after millions of batches.
        self._files.create(
            f"{self.root}/_commits/{number // 10_000:06d}/{number // 100:08d}/{folder.name}"
        )
        if batch_id is None:
            self._switch_to(folder, number)

    def replace(self, **tables: DataFrame) -> None:
        """Atomically publish Parquet tables as a snapshot that supersedes all earlier commits."""
        self._write(None, tables)

    def add_batch(self, batch_id: int, **tables: DataFrame) -> None:
        """Atomically publish one micro-batch's Parquet tables. Idempotent: redelivered batches are skipped."""
        if not self.has_batch(batch_id):
            self._write(batch_id, tables)

    def read(
        self,
        name: str,
        schema: str | StructType | None = None,
        commits: Iterable[Commit] | None = None,
    ) -> DataFrame:
        """Read the named table from the given commits, defaulting to the latest commit."""
        paths = [
            f"{commit.path}/{name}"
            for commit in ([self.latest()] if commits is None else commits)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def read_batches(self, name: str, schema: str) -> DataFrame:
        """Read the named table across all committed micro-batches."""
        return self.read(
            name,
            schema,
            (commit for commit in self.commits() if commit.batch_id is not None),
        )

    def claim(self, checkpoint: str) -> None:
        """Bind this folder to the stream using ``checkpoint``, or raise ``CheckpointMismatchError`` on a conflict.

        Batch ids are scoped to one checkpoint. With a different checkpoint, new batches would be skipped as
        duplicates; a different folder would be missing the batches already committed.
        """
        checkpoint_fs = HadoopFileSystem(self.spark, checkpoint)
        owner_ids = set(self._files.names(f"{self.root}/_stream"))
        stream_ids = set(checkpoint_fs.names(f"{checkpoint}/_stream"))
        if owner_ids and owner_ids == stream_ids:
            return
        if owner_ids or any(checkpoint_fs.names(f"{checkpoint}/offsets")):
            raise CheckpointMismatchError(
                f"The progress in {checkpoint} does not belong to {self.root}"
            )
        if not stream_ids:
            stream_ids = {uuid.uuid4().hex}
            checkpoint_fs.create(f"{checkpoint}/_stream/{min(stream_ids)}")
        self._files.create(f"{self.root}/_stream/{min(stream_ids)}")

    def _switch_to(self, snapshot: OwnFolder, number: int) -> None:
        if self._pointer:
            self._files.replace(
                f"{self.root}/{POINTER_FILE}",
                json.dumps({"edition": number + 1, "folder": snapshot.name}),
            )
        now = time.monotonic()
        if self._own_snapshot:
            self._replaced.append((now, self._own_snapshot))
        self._own_snapshot = snapshot
        retention_seconds = float(
            self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        while self._replaced and now - self._replaced[0][0] >= retention_seconds:
            self._replaced.popleft()[1].remove()

    def _markers(self, folder: str) -> Iterator[str]:
        for name in reversed(self._files.names(folder)):
            yield from self._markers(f"{folder}/{name}") if name.isdigit() else [name]

    def _write(self, batch_id: int | None, tables: dict[str, DataFrame]) -> None:
        with self.commit(batch_id) as path:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}")


def resolve_latest_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """Return the latest version number and path from the pointer file, as an external reader would resolve them."""
    pointer = json.loads(
        HadoopFileSystem(spark, root).read_text(f"{root}/{POINTER_FILE}")
    )
    return pointer["edition"], f"{root}/{pointer['folder']}"


def publish_table(df: DataFrame, output: str) -> DataFrame:
    """Publish a single table as a new snapshot and read it back."""
    folder = PublishedFolder(df.sparkSession, output)
    folder.replace(rows=df)
    return folder.read("rows", df.schema)
