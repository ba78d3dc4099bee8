"""Utilities for folders and small metadata files on any file system that Spark is configured for."""

import atexit
import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def generate_unique_name() -> str:
    """Return a short random name for use in a folder name or catalog identifier."""
    return uuid.uuid4().hex[:12]


@cache
def _get_local_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def new_scratch_path(spark: SparkSession) -> str:
    """The path of a new folder inside `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting unset; it then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = _get_local_temp_folder()
    return f"{checkpoint_dir.rstrip('/')}/tallyhouse/{generate_unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. This truncates lineage and tolerates executor loss."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


def _materialize_to_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for jobs that already materialize every step."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(conf_key, previous_value)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(jvm_path).toString()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> set[str]:
        """Return the names of the files and subfolders."""
        return {
            entry.getPath().getName()
            for entry in self._files.listStatus(self._entry(""))
        }

    def make(self, name: str = "") -> str:
        """Create a subfolder, or the folder itself, if it does not exist, and return its path."""
        self._files.mkdirs(self._entry(name))
        return f"{self.path}/{name}".rstrip("/")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary file and renaming it."""
        temp_path = self._entry(f"{name}.{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not create {self.path}/{name}")


class Scratch(Folder):
    """A temporary folder on shared storage for intermediate results, deleted when the `with` block exits.

    DataFrames used after the block must not depend on its files; pass the final result through `materialize`.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._hadoop_path(self.path), True)

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize a DataFrame in this folder. The result is valid until the `with` block exits."""
        return _materialize_to_parquet(
            rows, f"{self.path}/{generate_unique_name()}", compression
        )


def _log_entry_filename(entry_id: int) -> str:
    return f"{entry_id:09d}.json"


class ProgressLog:
    """A durable, append-only log of sequentially numbered JSON entries that tracks a job's progress."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Count the entries by binary search, since listing the folder would slow down as the log grows."""

        def is_missing(entry_id: int) -> bool:
            return not self._folder.has(_log_entry_filename(entry_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def entry(self, entry_id: int) -> dict[str, Any]:
        """Read the entry with the given ID. IDs start at 1."""
        return json.loads(self._folder.read_text(_log_entry_filename(entry_id)))

    def append(self, **payload: Any) -> int:
        """Append an entry and return its ID."""
        entry_id = len(self) + 1
        self._folder.write_text(_log_entry_filename(entry_id), json.dumps(payload))
        return entry_id
