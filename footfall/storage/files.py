"""File operations that DataFrame readers and writers lack, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names, excluding those Spark hides. Empty if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if the target exists or the rename fails."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = _resolve_hadoop_path(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _write_temp_file(fs, hadoop_path, content: bytes) -> None:
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def _pending(path: str) -> str:
    return f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.pending"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = _pending(path)
    _write_temp_file(*_resolve_hadoop_path(spark, temp_path), content)
    move(spark, temp_path, path)


def overwrite_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically overwrite a small file, so readers see either the old or the new content."""
    fs, temp_path = _resolve_hadoop_path(spark, _pending(path))
    target_path = _resolve_hadoop_path(spark, path)[1]
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # Skip the checksum sidecar file, which cannot be replaced atomically with the data.
        fs = fs.getRawFileSystem()
    _write_temp_file(fs, temp_path, content)
    if not fs.rename(temp_path, target_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


class ManagedDirectories:
    """Tracks directories created by this process. The library never deletes anything else."""

    # Shared by all instances, because restarting a job within the process creates a new instance.
    _made: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def make(self, path: str) -> str:
        """Create and track a directory. Does not take ownership of an existing one."""
        if not exists(self._spark, path):
            make_directory(self._spark, path)
            self._made.add(path)
        return path

    @contextmanager
    def drafting(self, path: str) -> Iterator[str]:
        """Yield a hidden staging directory, renamed to ``path`` only if the block succeeds."""
        staging_path = self.make(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        try:
            yield staging_path
            self.publish(staging_path, path)
        finally:
            self.remove(staging_path)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staging directory to ``target_path``, which must not exist."""
        move(self._spark, staging_path, target_path)
        if self._owns(staging_path):
            self._made.add(target_path)

    def remove(self, path: str) -> None:
        """Delete a directory if this process created it or its parent; otherwise do nothing."""
        if self._owns(path):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.discard(path)

    def _owns(self, path: str) -> bool:
        return path in self._made or path.rpartition("/")[0] in self._made

    def remove_on_exit(self, path: str) -> None:
        """Mark a directory for deletion on application exit if this process created it."""
        if path in self._made:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.deleteOnExit(hadoop_path)
