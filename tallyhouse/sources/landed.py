"""Text files in the landing zone, and the per-feed bronze tables they are loaded into.

A line may have a metadata prefix with its record ID, line number and original path, each preceded by an ASCII record
separator. Files restored from the archive have this prefix. Lines without it are versioned by path, then line order.
"""

from collections.abc import Collection
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import alias_columns, union_with_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import SortedSlices
from tallyhouse.sources.feeds import (
    ALL_FEEDS,
    BAD,
    EMPTY,
    GOOD,
    HEADER,
    UNLISTED_FEED,
    top_level_folder,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.versions import TableVersion, VersionedTable

# `file_offset` and `row_id` preserve line order within a file, even if it is split across tasks.
LINE_SCHEMA = "file_path string, record_id bigint, line_number int, file_offset bigint, row_id bigint, line_text string"

_SEPARATOR = "\x1e"
_METADATA_PREFIX_PATTERN = r"\A\x1e-?[0-9]+\x1e-?[0-9]+\x1e[^\x1e]*\x1e"
_LINE_KINDS = (GOOD, BAD, EMPTY, HEADER)


def write_landing_files(landing_lines: DataFrame, landing_dir: str) -> None:
    """Append archived lines to a landing folder as text files partitioned by `feed/year/month/file`."""
    folder = top_level_folder("file_path")
    partition_cols = {
        "feed": F.when(
            folder.isin(*(feed.folder for feed in ALL_FEEDS)), folder
        ).otherwise(UNLISTED_FEED.folder),
        "year": F.regexp_extract("file_path", "/([0-9]{4})/([0-9]{2})/", 1),
        "month": F.regexp_extract("file_path", "/([0-9]{4})/([0-9]{2})/", 2),
        # The path is untrusted input and may be too long or unsafe, so partition by its hash.
        "file": F.sha1("file_path"),
    }
    escaped_text = F.replace(
        F.replace("line_text", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    line = F.concat_ws(
        _SEPARATOR,
        F.lit(""),
        "record_id",
        "line_number",
        F.url_encode("file_path"),
        escaped_text,
    )
    output_df = (
        landing_lines.distinct()
        .select(*alias_columns(**partition_cols), line)
        .hint("rebalance", "file")
    )
    output_df.write.mode("append").partitionBy(*partition_cols).text(landing_dir)


class FeedFolder:
    """Recursive reader for the text files in one feed's folder."""

    def __init__(self, spark: SparkSession, path: str, feed_name: str):
        self.path = Folder(spark, path).path
        self._feed_name = feed_name
        self._raw = spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)

    def names(self) -> set[str]:
        """Return each file's path relative to the feed folder."""
        root_length = len(
            self.path.partition(":")[2].removeprefix(f"//{urlsplit(self.path).netloc}")
        )
        return {
            unquote(urlsplit(file_uri).path)[root_length:]
            for file_uri in self._raw.inputFiles()
        }

    def lines(self, relative_paths: Collection[str] | None = None) -> DataFrame:
        """Read the folder's lines in `LINE_SCHEMA`. If `relative_paths` is given, only those files are opened."""
        full_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        relative_path = F.substr(full_path, F.lit(len(self.path) + 1))
        raw_df = (
            self._raw
            if relative_paths is None
            else self._raw.filter(relative_path.isin(list(relative_paths)))
        )
        parts = F.when(
            F.col("value").rlike(_METADATA_PREFIX_PATTERN),
            F.split("value", _SEPARATOR, 5),
        )
        return raw_df.select(
            *alias_columns(
                file_path=F.coalesce(
                    F.try_url_decode(parts[3]),
                    F.concat(F.lit(self._feed_name), relative_path),
                ),
                record_id=parts[1].try_cast("bigint"),
                line_number=parts[2].try_cast("int"),
                file_offset="_metadata.file_block_start",
                row_id=F.monotonically_increasing_id(),
                line_text=F.coalesce(
                    F.replace(
                        F.replace(parts[4], F.lit("%0A"), F.lit("\n")),
                        F.lit("%25"),
                        F.lit("%"),
                    ),
                    "value",
                ),
            )
        )


class FeedTable:
    """A feed's parsed lines, stored as a series of loads that are each partitioned by `line_kind`."""

    def __init__(self, spark: SparkSession, storage: VersionedTable):
        self._spark = spark
        self._storage = storage

    def loads(self) -> list[TableVersion]:
        """Return the latest full load and all subsequent incremental loads, newest first."""
        loads = []
        for version in self._storage.history():
            loads.append(version)
            if not version.notes.get("continues"):
                break
        return loads

    def store(
        self, parsed_df: DataFrame, continues: bool = False, **notes: Any
    ) -> None:
        """Commit a load, appending to the table if `continues` is true and replacing it otherwise."""
        version = self._storage.stage(parsed_df, partition_by=["line_kind"])
        for kind in _LINE_KINDS:
            Folder(self._spark, version.path).make(f"line_kind={kind}")
        self._storage.commit(version, continues=continues, **notes)

    def path_of(self, kind: str) -> str:
        """Return a glob matching one `line_kind` partition across all loads."""
        path_parts = [load.path.rpartition("/") for load in self.loads()]
        if not path_parts:
            raise FileNotFoundError(
                "The source has no landing_lines, and this feed has not been loaded into bronze."
            )
        names = ",".join(name for _, _, name in path_parts)
        return f"{path_parts[0][0]}/{names if len(path_parts) == 1 else '{' + names + '}'}/line_kind={kind}"

    def lines(self, kind: str) -> DataFrame:
        """Read one `line_kind` partition across all loads."""
        path = self.path_of(kind)
        return self._spark.read.schema(
            StructType(self._storage.latest().schema.fields[:-1])
        ).parquet(path)

    def line_counts(self) -> DataFrame:
        """Count the total, good, bad and empty lines stored for each file, excluding headers."""
        lines = union_with_label(
            "line_kind",
            {kind: self.lines(kind).select("file_path") for kind in _LINE_KINDS},
        )
        return lines.groupBy(
            "file_path", top_level_folder("file_path").alias("folder")
        ).agg(
            F.count_if(F.col("line_kind") != HEADER).alias("total_lines"),
            *(
                F.count_if(F.col("line_kind") == kind).alias(f"{kind}_lines")
                for kind in (GOOD, BAD, EMPTY)
            ),
        )

    def records(self) -> DataFrame:
        """Return the valid records, assigning any missing `record_id` in path and line order across all loads."""
        records = self.lines(GOOD)
        missing_id_df = records.filter("record_id IS NULL")
        if missing_id_df.isEmpty():
            return records
        split_key = ["file_path", "file_offset"]
        splits = missing_id_df.groupBy(*split_key).agg(
            *alias_columns(first_row=F.min("row_id"), last_row=F.max("row_id"))
        )
        id_ranges = (
            SortedSlices.of(splits, split_key)
            .with_running_sum("last_id", F.expr("last_row - first_row + 1"))
            .rows()
        )
        joined_df = lookup_join(records, id_ranges, split_key)
        record_id = F.expr("coalesce(record_id, last_id - (last_row - row_id))")
        return joined_df.withColumn("record_id", record_id).select(*records.columns)
