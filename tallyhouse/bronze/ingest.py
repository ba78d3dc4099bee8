"""Ingest landed JSON and CSV files into bronze tables, quarantining malformed lines."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import catalog
from tallyhouse.sources.extracts import RAW_LANDING_LINES
from tallyhouse.sources.feeds import (
    ALL_FEEDS,
    BAD,
    BUDGET_FEED,
    GOOD,
    HEADER,
    JSON_FEEDS,
    UNLISTED_FEED,
    Feed,
    top_level_folder,
)
from tallyhouse.sources.files import Folder, Scratch
from tallyhouse.sources.landed import LINE_SCHEMA, FeedFolder, write_landing_files


def write_bronze_feed(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, **metadata: Any
) -> None:
    """Parse a feed's lines and write them to its bronze and quarantine tables as a single load.

    One write, partitioned by `line_kind`, produces both tables, so each line is parsed once and the tables
    stay consistent with each other.
    """
    line_kind = F.col("line_kind")
    parsed = feed.parse(lines).withColumn(
        "line_kind", F.when(feed.is_header(), HEADER).otherwise(line_kind)
    )
    raw_text = F.when((line_kind == BAD) | F.lit(not feed.fields), F.col("line_text"))
    warehouse.feed_table(feed).store(
        parsed.withColumn("line_text", raw_text), **metadata
    )


def _register_feed(warehouse: Warehouse, feed: Feed) -> None:
    table = warehouse.feed_table(feed)
    name = f"{warehouse.schema('bronze')}.{feed.folder}"
    valid_lines = table.lines(GOOD)
    records = valid_lines.select(
        "file_path", "record_id", *feed.fields or ["line_text"]
    )
    catalog.set_table_location(
        warehouse.spark, name, table.path_of(GOOD), records.schema
    )
    quarantined = valid_lines.select("file_path", "line_text")
    catalog.set_table_location(
        warehouse.spark, f"{name}_quarantine", table.path_of(BAD), quarantined.schema
    )


def _load_new_files(warehouse: Warehouse, feed: Feed, path: str | None) -> None:
    """Incrementally load new files, or fully reload the table if it was loaded from a different folder."""
    loads = warehouse.feed_table(feed).loads()
    if path is None:
        if not loads:
            write_bronze_feed(
                warehouse,
                feed,
                warehouse.spark.createDataFrame([], LINE_SCHEMA).limit(0),
            )
        return
    folder = FeedFolder(warehouse.spark, path, feed.folder)
    is_incremental = bool(loads) and loads[0].notes.get("folder") == folder.path
    new_files = folder.names().difference(
        *(load.notes["files"] for load in loads if is_incremental)
    )
    if new_files or not is_incremental:
        lines = folder.lines(new_files if is_incremental else None)
        write_bronze_feed(
            warehouse,
            feed,
            lines,
            continues=is_incremental,
            folder=folder.path,
            files=sorted(new_files),
        )


def load_landed_files(
    warehouse: Warehouse, landing_dir: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Load new files from a landing folder into bronze, and return line counts for every file loaded so far.

    Each feed has a subfolder, e.g. `logistics/2025/03/pull.json` or `feed=logistics/pull.json`. Landed files must
    be immutable; corrections must arrive as new files.
    """
    landing = Folder(warehouse.spark, landing_dir)
    subfolders = (
        (feed, name) for feed in feeds for name in (f"feed={feed.folder}", feed.folder)
    )
    paths = {
        feed: f"{landing.path}/{name}" for feed, name in subfolders if landing.has(name)
    }
    if not landing.has(""):
        raise FileNotFoundError(f"There is no landing folder {landing.path}.")
    warehouse.create_schema("bronze")

    def load_feed(feed: Feed) -> DataFrame:
        _load_new_files(warehouse, feed, paths.get(feed))
        _register_feed(warehouse, feed)
        return warehouse.feed_table(feed).line_counts()

    return union_all(run_concurrently(warehouse.spark, load_feed, feeds))


def bronze_json_ingest(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Restore the archived JSON files, load them into one bronze table per feed, and count their lines."""
    warehouse = Warehouse(spark, source_dir, **options)
    with Scratch(spark) as landing:
        write_landing_files(
            warehouse.read(RAW_LANDING_LINES).filter(
                top_level_folder("file_path") != BUDGET_FEED.folder
            ),
            landing.path,
        )
        return load_landed_files(warehouse, landing.path, (*JSON_FEEDS, UNLISTED_FEED))


def bronze_budget_csv_ingest(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Load budget CSV lines into bronze, quarantine malformed ones, and return both valid and quarantined rows."""
    warehouse = Warehouse(spark, source_dir, **options)
    lineage_columns = ["record_id", "file_path", "line_number"]
    lines = (
        BUDGET_FEED.lines(warehouse.read(RAW_LANDING_LINES))
        .select(*lineage_columns, "line_text")
        .distinct()
    )
    warehouse.create_schema("bronze")
    write_bronze_feed(warehouse, BUDGET_FEED, lines)
    _register_feed(warehouse, BUDGET_FEED)
    table = warehouse.feed_table(BUDGET_FEED)
    return union_all(
        table.lines(line_kind).select(
            *lineage_columns,
            F.lit(line_kind == GOOD).alias("is_good"),
            *BUDGET_FEED.fields,
        )
        for line_kind in (GOOD, BAD)
    )
