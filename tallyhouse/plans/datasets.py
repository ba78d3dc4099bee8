"""Dataset declarations that bind a DataFrame transformation to its inputs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_where
from tallyhouse.functions.parsing import is_true, is_unfit_number
from tallyhouse.sources.extracts import Entity, Extract
from tallyhouse.sources.feeds import Feed


class Setting(Enum):
    """An input that is a run parameter rather than a dataset."""

    AS_OF = "as_of"


AS_OF = Setting.AS_OF


@dataclass(frozen=True)
class SourceCount(ABC):
    """A count metric over a source's raw rows. Metrics on the same source can share a single scan."""

    source: Extract | Feed

    @abstractmethod
    def applies(self) -> Column:
        """Return a predicate matching the rows that contribute to the count."""

    @abstractmethod
    def total(self) -> Column:
        """Return the aggregate expression for the count. Non-matching rows must not affect it."""


@dataclass(frozen=True)
class NumericFields(SourceCount):
    """Columns of a source, or of one of its entities, that a table parses as numbers."""

    columns: tuple[str, ...]
    entity: Entity | None = None

    def unfit_counts(self) -> Column:
        """Count the values in a row that overflow the supported numeric precision."""
        return sum(is_true(is_unfit_number(name)).cast("int") for name in self.columns)

    def applies(self) -> Column:
        """Match rows with an overflowing value, restricted to record versions of `entity` if it is set."""
        has_overflow = self.unfit_counts() > 0
        return self.entity.is_version() & has_overflow if self.entity else has_overflow

    def total(self) -> Column:
        """Return an aggregate that counts overflowing values across all record versions."""
        return sum_where(self.applies(), self.unfit_counts())


@dataclass(frozen=True, eq=False, kw_only=True)
class View:
    """A dataset that is recomputed on each use.

    Attributes:
        build: The transformation. It takes one argument for each entry of `reads`.
        reads: The inputs: raw extracts, feeds, other datasets and settings.
    """

    build: Callable[..., DataFrame]
    reads: tuple["Input", ...]

    def tables_read(self) -> Iterator["Table"]:
        """Yield the tables that this dataset reads directly or through views, once per reference."""
        for source in self.reads:
            if isinstance(source, Table):
                yield source
            elif isinstance(source, View):
                yield from source.tables_read()


@dataclass(frozen=True, eq=False, kw_only=True)
class Table(View):
    """A dataset that is materialized in the warehouse.

    Attributes:
        layer: `silver` or `gold`.
        name: The table name within the layer.
        validate: Computes a validation summary of the stored rows, which is saved with every rebuild.
        numbers: The numeric source fields. The summary counts their overflowing values in `unfit_numbers`.
        source_system: The value of the `source_system` audit column.
        partition_by: Low-cardinality partition columns that readers filter on. Each value gets a directory.
        stored_only: Columns that are stored in the table but excluded from job output.
    """

    layer: str
    name: str
    validate: Callable[[DataFrame], DataFrame] | None = None
    numbers: tuple[NumericFields, ...] = ()
    source_system: str | None = None
    partition_by: tuple[str, ...] = ()
    stored_only: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        """The layer-qualified table name, such as `silver_vendors`."""
        return f"{self.layer}_{self.name}"


Input = Extract | Feed | View | Setting
