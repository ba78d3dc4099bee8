"""The warehouse: a directory of raw extracts, a table storage location and an as-of date."""

import logging
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.plans.datasets import AS_OF, Input, SourceCount, Table, View
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.extracts import RAW_LANDING_LINES, Extract
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.files import Folder, new_scratch_path, generate_unique_name
from tallyhouse.sources.lake import SourceFolder
from tallyhouse.sources.landed import FeedTable
from tallyhouse.sources.versions import TableVersion, VersionedTable

DEFAULT_AS_OF = date(2026, 7, 1)

LAYER_COMMENTS = {
    "raw": "Extracts as they landed",
    "bronze": "Source records under declared schemas",
    "silver": "Cleaned, typed and deduplicated tables",
    "gold": "Business marts",
}

_log = logging.getLogger(__name__)


class Warehouse:
    """Resolves dataset declarations to DataFrames, and stores tables.

    Every job takes `(spark, source_dir, **options)` and forwards its options to this class.

    Args:
        spark: The Spark session.
        source_dir: The directory of raw extracts.
        location: The root path for stored tables. If omitted, a temporary warehouse is created in a new
            directory under `spark.checkpoint.dir`, with its own catalog schemas.
        as_of: The reference date for overdue orders, inventory ageing and audit columns.
        schema_prefix: The prefix for the `bronze`, `silver` and `gold` schema names in the catalog.
        source_format: The file format of the extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        *,
        location: str | None = None,
        as_of: date = DEFAULT_AS_OF,
        schema_prefix: str = "",
        source_format: str = "parquet",
    ):
        self.spark = spark
        self.source = SourceFolder(spark, source_dir, source_format)
        self.location = Folder(spark, str(location or new_scratch_path(spark))).path
        self.as_of = as_of
        self.schema_prefix = (
            schema_prefix if location else f"scratch_{generate_unique_name()}_"
        )
        # A temporary warehouse starts with no schemas, so it can skip catalog lookups until it creates one.
        self._may_have_schemas = bool(location)
        self._given: dict[Extract | Feed | View, DataFrame] = {}

    def with_inputs(
        self, overrides: Mapping[Extract | Feed | View, DataFrame]
    ) -> "Warehouse":
        """Return a copy of the warehouse that overrides these extracts, feeds and views with the given DataFrames."""
        warehouse = copy(self)
        warehouse._given = {**self._given, **overrides}
        return warehouse

    @property
    def origin(self) -> dict[str, str]:
        """The lineage metadata that a stored table must match to be used by this warehouse."""
        return {"source_dir": self.source.path, "as_of": self.as_of.isoformat()}

    def storage(self, namespace: str, name: str) -> VersionedTable:
        """Return the named versioned table in a layer, or in another namespace such as `validation`."""
        return VersionedTable(self.spark, f"{self.location}/{namespace}/{name}")

    def feed_table(self, feed: Feed) -> FeedTable:
        """Return the bronze table into which a feed's files are loaded."""
        return FeedTable(self.spark, self.storage("bronze", feed.folder))

    def stored_version(self, table: Table) -> TableVersion | None:
        """Return the table's latest version if it was built from these extracts for this as-of date, else None."""
        version = self.storage(table.layer, table.name).latest()
        if version and version.notes["origin"] != self.origin:
            _log.warning(
                "Not using the stored %s: it was built from %s.",
                table.full_name,
                version.notes["origin"],
            )
            return None
        return version

    def read(self, dataset: Extract | Feed | View) -> DataFrame:
        """Return a dataset as a DataFrame. A table is read from storage if available, and computed otherwise.

        A feed's records come from the raw landing archive, or from bronze if the source has no archive.
        """
        if dataset in self._given:
            return self._given[dataset]
        if isinstance(dataset, Extract):
            return self.source.read(dataset)
        if isinstance(dataset, Feed):
            is_archived = self.source.has(RAW_LANDING_LINES)
            return (
                dataset.records(self.read(RAW_LANDING_LINES))
                if is_archived
                else self.feed_table(dataset).records()
            )
        if isinstance(dataset, Table) and (version := self.stored_version(dataset)):
            return version.read(self.spark).drop(*self._stamps(dataset))
        return self.apply(dataset.build, *dataset.reads)

    def apply(
        self, transform: Callable[..., DataFrame], *inputs: Input, **kwargs: Any
    ) -> DataFrame:
        """Resolve the inputs and pass them to a transformation. Multiple derived inputs are planned concurrently."""

        def resolve(source: Input) -> DataFrame | date:
            return self.as_of if source is AS_OF else self.read(source)

        has_multiple_views = sum(isinstance(source, View) for source in inputs) > 1
        args = (
            run_concurrently(self.spark, resolve, inputs)
            if has_multiple_views
            else map(resolve, inputs)
        )
        return transform(*args, **kwargs)

    def report(
        self, transform: Callable[..., DataFrame], *inputs: Input, **kwargs: Any
    ) -> DataFrame:
        """Apply a transformation for job output, casting decimals to double."""
        return cast_decimals_to_double(self.apply(transform, *inputs, **kwargs))

    def result(self, dataset: View) -> DataFrame:
        """Read a dataset for job output, dropping `stored_only` columns and casting decimals to double."""
        excluded_columns = dataset.stored_only if isinstance(dataset, Table) else ()
        return cast_decimals_to_double(self.read(dataset).drop(*excluded_columns))

    def count(
        self, metrics: Sequence[SourceCount], known: Mapping[SourceCount, int]
    ) -> dict[SourceCount, int]:
        """Return each metric's total. Those not already in `known` are computed in a single scan per source."""
        metrics_by_source: dict[Extract | Feed, list[SourceCount]] = {}
        for metric in metrics:
            if metric not in known:
                metrics_by_source.setdefault(metric.source, []).append(metric)

        def compute_totals(source: Extract | Feed) -> dict[SourceCount, int]:
            pending = metrics_by_source[source]
            df = self.read(source).filter(
                reduce(or_, (metric.applies() for metric in pending))
            )
            return dict(
                zip(
                    pending,
                    df.agg(*(metric.total() for metric in pending)).first(),
                    strict=True,
                )
            )

        totals = reduce(
            or_,
            run_concurrently(self.spark, compute_totals, metrics_by_source),
            dict(known),
        )
        return {metric: totals[metric] for metric in metrics}

    def refresh(self, table: Table) -> DataFrame:
        """Rebuild, validate and replace one stored table, and return its rows as job output."""
        self.commit(table, self.stage(table))
        return self.result(table)

    def stage(self, table: Table) -> TableVersion:
        """Build a table, add audit columns and write a staged version that is not yet visible to readers."""
        df = self.apply(table.build, *table.reads).withColumns(self._stamps(table))
        return self.storage(table.layer, table.name).stage(df, table.partition_by)

    def commit(
        self,
        table: Table,
        staged: TableVersion,
        counted: Mapping[SourceCount, int] | None = None,
        **notes: Any,
    ) -> None:
        """Validate a staged table and publish it as the current version. Totals in `counted` are not recomputed."""
        if table.validate or table.numbers:
            summary = self._summary(table, staged, counted or {})
            self.storage("validation", table.full_name).replace(
                summary, validates=staged.path
            )
        self.storage(table.layer, table.name).commit(
            staged, origin=self.origin, **notes
        )
        self.register(table, staged)
        _log.info("Stored %s at %s", table.full_name, staged.path)

    def register(self, table: Table, version: TableVersion) -> None:
        """Point the table's catalog entry at a version, if its layer has a schema in the catalog."""
        if self._may_have_schemas and self._owns_schema(table.layer):
            catalog.set_table_location(
                self.spark,
                f"{self.schema(table.layer)}.{table.name}",
                version.path,
                version.schema,
            )

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for a layer."""
        return self.schema_prefix + layer

    def create_schema(self, layer: str) -> str:
        """Create a layer's schema if it does not exist, and return its name."""
        catalog.create_schema(
            self.spark,
            self.schema(layer),
            f"{self.location}/{layer}",
            LAYER_COMMENTS[layer],
        )
        if not self._owns_schema(layer):
            raise ValueError(
                f"Schema {self.schema(layer)} belongs to another location; pass a schema_prefix."
            )
        self._may_have_schemas = True
        return self.schema(layer)

    def _summary(
        self, table: Table, staged: TableVersion, counted: Mapping[SourceCount, int]
    ) -> DataFrame:
        df = staged.read(self.spark)
        summary = (
            cast_decimals_to_double(table.validate(df))
            if table.validate
            else df.groupBy().count()
        )
        if not table.numbers:
            return summary
        overflow_count = sum(self.count(table.numbers, counted).values())
        return summary.withColumn("unfit_numbers", F.lit(overflow_count).cast("long"))

    def _owns_schema(self, layer: str) -> bool:
        return (
            catalog.get_schema_location(self.spark, self.schema(layer))
            == f"{self.location}/{layer}"
        )

    def _stamps(self, table: Table) -> dict[str, Column]:
        if table.layer == "gold":
            return {"run_date": F.lit(self.as_of)}
        return {
            "ingestion_date": F.lit(self.as_of),
            "source_system": F.lit(table.source_system),
        }
