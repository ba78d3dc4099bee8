"""Execute assistant-generated SQL with a read-only guard.

This prevents accidental writes but is not a sandbox: also give the assistant's session read-only credentials.
"""

import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.plans.rebuild import ALL_TABLES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import ALL_EXTRACTS

DEFAULT_ROW_LIMIT = 100

# Keywords that identify a write statement.
_WRITE_KEYWORDS_PATTERN = re.compile(
    r"\b(DROP|DELETE|TRUNCATE|ALTER|INSERT|UPDATE)\b", re.IGNORECASE
)
_WHITESPACE_OR_COMMENT_PATTERN = r"(?:\s|--[^\n]*|/\*.*?\*/)*+"
_EXPLAIN_PATTERN = re.compile(
    rf"{_WHITESPACE_OR_COMMENT_PATTERN}EXPLAIN\b{_WHITESPACE_OR_COMMENT_PATTERN}(?:(?:EXTENDED|FORMATTED|CODEGEN|COST)\b)?",
    re.IGNORECASE | re.DOTALL,
)

# Statements covering every result status, for smoke testing the guard on a new deployment.
PROBE_STATEMENTS = (
    "SELECT * FROM po_items",
    "SELECT plant, max(landed_at) AS last_update FROM po_items GROUP BY plant",
    "SELECT DISTINCT supplier_id, cost_center FROM journal_entries",
    "drop table po_items",
    "INSERT INTO po_items SELECT * FROM po_items",
    "SELECT no_such_column FROM po_items",
)


@dataclass(frozen=True)
class QueryResult:
    """The result of executing a SQL statement.

    Attributes:
        status: `success`, `refused` or `error`.
        row_count: Total number of rows in the result, on success.
        rows: Result rows up to the row limit, on success.
        message: The reason the statement was refused or failed.
    """

    status: str
    row_count: int | None = None
    rows: list[Row] | None = None
    message: str | None = None


def _is_query(parser: JavaObject, statement: str) -> bool:
    """Return whether a single valid statement is a query. Spark's query grammar excludes a trailing semicolon."""
    for terminator in re.finditer(r";|\Z", statement):
        with suppress(ParseException):
            parser.parseQuery(statement[: terminator.start()])
            return True
    return False


class ReadOnlySqlExecutor:
    """Executes read-only SQL against the raw extracts (`po_items`) and warehouse tables (`gold_spend_pareto`).

    Each is lazily registered as a temporary view in a separate session when a statement first references or lists it.
    """

    def __init__(self, spark: SparkSession, source_dir: str, **options):
        self._warehouse = Warehouse(spark.newSession(), source_dir, **options)
        self._unseen = {extract.name: extract for extract in ALL_EXTRACTS}
        self._unseen |= {table.full_name: table for table in ALL_TABLES}

    def run(self, statement: str, row_cap: int = DEFAULT_ROW_LIMIT) -> QueryResult:
        """Execute one statement and return at most `row_cap` rows. Spark errors are returned rather than raised."""
        if write_match := _WRITE_KEYWORDS_PATTERN.search(statement):
            return QueryResult(
                "refused",
                message=f"{write_match.group().upper()} is not allowed; statements may only read.",
            )
        try:
            df = self._plan(statement)
            rows = df.take(row_cap)
            return QueryResult(
                "success", len(rows) if len(rows) < row_cap else df.count(), rows
            )
        except (PySparkException, Py4JJavaError) as exc:
            return QueryResult("error", message=str(exc))

    def _plan(self, statement: str) -> DataFrame:
        """Return the statement's DataFrame, validating its type first because Spark executes commands eagerly."""
        spark = self._warehouse.spark
        parser = spark._jsparkSession.sessionState().sqlParser()
        plan_type = parser.parsePlan(statement).nodeName()
        if plan_type == "ExplainCommand" and (
            explain_match := _EXPLAIN_PATTERN.match(statement)
        ):
            self._plan(statement[explain_match.end() :])
        elif not plan_type.startswith(("Show", "Describe")) and not _is_query(
            parser, statement
        ):
            raise PySparkException("Only queries, EXPLAIN, SHOW and DESCRIBE may run.")

        referenced_tables = self._unseen.keys() & re.findall(r"\w+", statement.lower())
        for name in (
            list(self._unseen)
            if plan_type.startswith(("ShowTables", "ShowViews"))
            else referenced_tables
        ):
            with suppress(AnalysisException, FileNotFoundError):
                self._warehouse.read(self._unseen[name]).createOrReplaceTempView(name)
                del self._unseen[name]
        return spark.sql(statement)


def guarded_adhoc_sql(
    spark: SparkSession,
    source_dir: str,
    *,
    statements: Sequence[str] = PROBE_STATEMENTS,
    row_cap: int = DEFAULT_ROW_LIMIT,
    **options,
) -> DataFrame:
    """Execute statements sequentially with the read-only guard, and return the status and row counts of each."""
    executor = ReadOnlySqlExecutor(spark, source_dir, **options)
    results = [executor.run(statement, row_cap) for statement in statements]
    summary_rows = [
        (
            statement_no,
            result.status,
            result.row_count,
            None if result.rows is None else len(result.rows),
        )
        for statement_no, result in enumerate(results, start=1)
    ]
    return spark.createDataFrame(
        summary_rows,
        "statement_no int, status string, row_count bigint, returned_rows bigint",
    )
