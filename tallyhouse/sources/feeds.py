"""Line-delimited text feeds in the landing zone, and the parser for each feed folder.

Parsing adds the feed's fields and a `line_kind`: `empty` for a line with only spaces, `good` for one complete
record and `bad` for anything else, such as a truncated line or an error page. Fields are null unless the line is good.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import decode, first_match

GOOD = "good"
BAD = "bad"
EMPTY = "empty"
HEADER = "header"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_LINE_SENTINEL = "_end_of_line"
# Captures the text before the next number outside a string literal (group 1) and the number itself (group 2).
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)
# Inside a quoted CSV field, quotes are escaped by doubling and backslashes are literal.
_CSV_DIALECT = {"escape": '"'}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def top_level_folder(file_path: str) -> Column:
    """Return the part of a landing file's path before the first slash."""
    return F.substring_index(file_path, "/", 1)


def _classify_line(is_record: Column) -> Column:
    return first_match(
        [(GOOD, is_record), (EMPTY, F.trim("line_text") == "")], BAD
    ).alias("line_kind")


def _with_parsed_column(lines: DataFrame, parsed: Column) -> DataFrame:
    """Add a `parsed` column through a generator expression, so filters on it don't re-parse the line."""
    return lines.withColumn("parsed", F.explode(F.array(parsed)))


@dataclass(frozen=True)
class Feed(ABC):
    """A folder of landing files whose records share a schema."""

    folder: str
    fields: tuple[str, ...]

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse `line_text`, adding `line_kind` and the feed's fields. Supports streaming DataFrames."""

    def is_header(self) -> Column:
        """Return a predicate that matches header lines."""
        return F.lit(False)

    def lines(self, landing_lines: DataFrame) -> DataFrame:
        """Filter the landing lines to this feed. Uses a prefix match so the filter is pushed down to the file scan."""
        path = F.col("file_path")
        return landing_lines.filter(
            path.startswith(f"{self.folder}/") | (path == self.folder)
        )

    def records(self, landing_lines: DataFrame) -> DataFrame:
        """Parse this feed's lines and return the valid records."""
        return self.parse(self.lines(landing_lines)).filter(F.col("line_kind") == GOOD)


@dataclass(frozen=True)
class JsonFeed(Feed):
    """A feed with one JSON object per line. Missing fields are null and undeclared fields are ignored.

    Attributes:
        flags: The boolean fields. A non-boolean value becomes null without invalidating the line.
    """

    flags: tuple[str, ...] = ()

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse `line_text`, adding `line_kind` and the feed's fields.

        Spark's parser ignores anything after the first JSON value. To detect trailing content, the line is
        wrapped in an array and followed by a sentinel, which is reached only if the line is a single value.
        The sentinel is the line's hash, so the input cannot spoof it. Unquoted numbers are quoted first to
        preserve their original formatting.
        """
        text = F.col("line_text")
        sentinel = F.xxhash64("line_text").cast("string")
        quoted = F.when(
            text.rlike(r":\s*[0-9-]"),
            F.regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
        ).otherwise(text)
        field_defs = [
            f"{name}: {'variant' if name in self.flags else 'string'}"
            for name in (*self.fields, _END_OF_LINE_SENTINEL)
        ]
        json_array = F.concat(
            F.lit("["),
            quoted,
            F.lit(f',{{"{_END_OF_LINE_SENTINEL}":"'),
            sentinel,
            F.lit('"}]'),
        )
        values = F.from_json(
            json_array, f"array<struct<{', '.join(field_defs)}>>", _STRICT_JSON_OPTIONS
        )

        is_single_value = (F.size("parsed") == 2) & (
            F.get("parsed", 1)[_END_OF_LINE_SENTINEL] == sentinel
        )
        records = _with_parsed_column(
            _with_parsed_column(lines, values),
            F.when(is_single_value, F.get("parsed", 0)),
        )
        fields = [
            self._value(F.col("parsed")[name], name).alias(name) for name in self.fields
        ]
        return records.select(
            *lines.columns, _classify_line(F.col("parsed").isNotNull()), *fields
        )

    def _value(self, field: Column, name: str) -> Column:
        if name in self.flags:
            return decode(F.to_json(field), {"true": True, "false": False})
        return field


@dataclass(frozen=True)
class CsvFeed(Feed):
    """A feed of CSV files with a header line. A valid line has exactly the declared number of fields."""

    def is_header(self) -> Column:
        """Match the first line of each file, falling back to comparing field names if the line number is null."""
        matches_field_names = F.lower(
            F.regexp_replace("line_text", r'[\s"]', "")
        ) == ",".join(self.fields)
        return F.coalesce(F.col("line_number") == 1, matches_field_names)

    def lines(self, landing_lines: DataFrame) -> DataFrame:
        """Filter the landing lines to this feed, excluding each file's header."""
        return super().lines(landing_lines).filter(F.col("line_number") != 1)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse `line_text`, adding `line_kind` and the feed's fields. Empty fields become null.

        The field count is validated first, because Spark's parser fails the whole job on a line with very many fields.
        """
        text = F.col("line_text")
        has_all_fields = text.rlike(
            rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(self.fields) - 1}}}\z"
        )
        schema = ", ".join(f"{name} string" for name in self.fields)
        values = F.from_csv(F.when(has_all_fields, text), schema, _CSV_DIALECT)
        return _with_parsed_column(lines, values).select(
            *lines.columns, _classify_line(F.col("parsed").isNotNull()), "parsed.*"
        )


BUDGET_FEED = CsvFeed(
    "budget",
    fields=(
        "cost_center",
        "cost_center_name",
        "gl_account",
        "gl_description",
        "fiscal_period",
        "budget_amount",
        "currency",
        "plant",
        "company_code",
    ),
)
LOGISTICS_FEED = JsonFeed(
    "logistics",
    fields=(
        "shipment_id",
        "vendor_id",
        "plant_code",
        "carrier",
        "service",
        "rate_usd",
        "est_delivery_days",
        "delivery_guaranteed",
        "run_date",
    ),
    flags=("delivery_guaranteed",),
)
NOTIFICATION_FEED = JsonFeed(
    "maint_notification",
    fields=(
        "MaintenanceNotification",
        "TechnicalObject",
        "MaintenancePlant",
        "MaintPriority",
        "MaintPriorityDesc",
        "NotificationText",
        "MaintenanceObjectIsDown",
        "MaintObjectDowntimeDuration",
        "MaintObjDowntimeDurationUnit",
        "IsDeleted",
        "NotificationCreationDate",
        "NotificationCompletionDate",
    ),
    flags=("MaintenanceObjectIsDown", "IsDeleted"),
)
MAINTENANCE_ORDER_FEED = JsonFeed(
    "maint_order",
    fields=(
        "MaintenanceOrder",
        "MaintenanceNotification",
        "Equipment",
        "MaintenancePlant",
        "SystemStatusText",
        "ScheduledBasicStartDate",
        "ScheduledBasicEndDate",
        "MaintOrderCreationDateTime",
    ),
)
MAINTENANCE_COMPONENT_FEED = JsonFeed(
    "maint_component",
    fields=(
        "MaintenanceOrder",
        "MaintenanceOrderOperation",
        "MaintenanceOrderComponent",
        "Material",
        "Supplier",
        "MaintOrdOpCompRequiredQuantity",
        "MaintOrderOpComponentPrice",
        "IsMarkedForDeletion",
    ),
    flags=("IsMarkedForDeletion",),
)

JSON_FEEDS = (
    LOGISTICS_FEED,
    NOTIFICATION_FEED,
    MAINTENANCE_ORDER_FEED,
    MAINTENANCE_COMPONENT_FEED,
)
ALL_FEEDS = (*JSON_FEEDS, BUDGET_FEED)
# Catch-all for JSON in folders that have no declared schema yet. Its table retains the raw text.
UNLISTED_FEED = JsonFeed("unlisted", fields=())
