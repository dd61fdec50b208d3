"""Lightweight file operations on Spark's configured file system. None of them transfers table data."""

import uuid

from pyspark.sql import SparkSession

_NATIVE_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def create(self, path: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        _write(self._system.create(self._path(path), False), text)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace(self, path: str, text: str) -> None:
        """Atomically overwrite a small file, so that readers see either the old or the new contents."""
        target = self._system.makeQualified(self._path(path))
        scheme = self._system.getUri().getScheme()
        # Use the raw local file system because a checksum file cannot be updated atomically with the data.
        fs = self._system.getRawFileSystem() if scheme == "file" else self._system
        # Object store writes are already atomic. File systems need a temporary file and a rename.
        write_path = (
            self._path(target.getParent(), f".{uuid.uuid4().hex}")
            if scheme in _NATIVE_RENAME_SCHEMES
            else target
        )
        _write(fs.create(write_path, True), text)
        if write_path is not target and not fs.rename(write_path, target):
            hadoop = self._jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(target.toUri(), fs.getConf()).rename(
                write_path, target, options
            )

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        return OwnFolder(self, parent, prefix)


class OwnFolder:
    """A uniquely named folder created by this run. These are the only paths the library deletes."""

    def __init__(self, files: HadoopFileSystem, parent: str, prefix: str):
        self._files = files
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        files.make_folder(self.path)

    def remove(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._files._system.deleteOnExit(self._files._path(self.path))

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self.remove()


def _write(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
