"""Versioned tables with atomic replacement, so readers never see a partial write."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder, ProgressLog, generate_unique_name

# Codes and labels fit in a small dictionary page. Dictionary-encoding IDs or free text costs more time than it saves.
# Size statistics are disabled because Spark does not read them.
_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 64 * 2**10,
    "parquet.size.statistics.enabled": False,
}


@dataclass(frozen=True)
class TableVersion:
    """The path, schema, file format and commit metadata of one table version."""

    path: str
    schema: StructType
    file_format: str = "parquet"
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version of the table."""
        return spark.read.schema(self.schema).format(self.file_format).load(self.path)

    def read_partition(self, spark: SparkSession, column: str, value: str) -> DataFrame:
        """Read one partition by path, so Spark plans with that partition's size. Omits the partition column."""
        schema = StructType([field for field in self.schema if field.name != column])
        if not Folder(spark, self.path).has(f"{column}={value}"):
            return self.read(spark).drop(column).limit(0)
        return (
            spark.read.schema(schema)
            .format(self.file_format)
            .load(f"{self.path}/{column}={value}")
        )


class VersionedTable:
    """A table stored as one subfolder per version, plus a commit log.

    A failed write is never committed, so readers never see it. Files are never overwritten or
    deleted, so queries still reading an older version are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._commits = ProgressLog(spark, f"{path}/_commits")

    def history(self) -> Iterator[TableVersion]:
        """Yield the committed versions, newest first."""
        for commit_id in range(len(self._commits), 0, -1):
            commit = self._commits.entry(commit_id)
            schema = StructType.fromJson(commit["schema"])
            yield TableVersion(
                f"{self._path}/{commit['folder']}",
                schema,
                commit["format"],
                commit["notes"],
            )

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there are no commits."""
        return next(self.history(), None)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been stored at {self._path}")
        return version.read(self._spark)

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> TableVersion:
        """Write `df` as a new, uncommitted version. Partition columns come last in its schema."""
        path = f"{self._path}/{len(self._commits) + 1:09d}-{generate_unique_name()}"
        df.write.partitionBy(*partition_by).format(file_format).options(
            **_PARQUET_OPTIONS
        ).save(path)
        ordered_fields = sorted(
            df.schema, key=lambda column: column.name in partition_by
        )
        return TableVersion(path, StructType(ordered_fields), file_format)

    def commit(self, staged: TableVersion, **notes: Any) -> None:
        """Commit a staged version, making it visible to readers."""
        folder = staged.path.rpartition("/")[2]
        self._commits.append(
            folder=folder,
            format=staged.file_format,
            notes=notes,
            schema=staged.schema.jsonValue(),
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Atomically replace the table's contents with `df` and return a DataFrame that reads the new version."""
        staged = self.stage(df)
        self.commit(staged, **notes)
        return staged.read(self._spark)
