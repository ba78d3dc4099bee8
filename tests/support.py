"""Test helpers for building raw extracts and comparing results."""

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count, takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse import crosscheck
from tallyhouse.sources.extracts import ALL_EXTRACTS, Extract

AS_OF = date(2026, 7, 1)

# These columns are populated by the data lake itself, so they are never null or corrupted.
_NON_NULL_COLUMNS = {
    "record_id",
    "landed_at",
    "entity_set",
    "file_path",
    "line_number",
    "line_text",
    "message_id",
    "message_role",
    "sent_at",
    "session_id",
    "user_id",
}


def to_erp_date(iso_date: str) -> str:
    """Convert an ISO date to the ERP's `/Date(<epoch milliseconds>)/` format."""
    return (
        f"/Date({(date.fromisoformat(iso_date) - date(1970, 1, 1)).days * 86_400_000})/"
    )


def day(offset: int) -> date:
    """Return the date `offset` days after the as-of date."""
    return AS_OF + timedelta(days=offset)


def table(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build records from space-separated column names and value tuples, applying `defaults` to each record."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def path_of(extract: Extract, source_dir: Path | str) -> str:
    """Return the Parquet path of an extract in a source directory."""
    return f"{source_dir}/{extract.name}.parquet"


def make_raw_table(extract: Extract, records: Iterable[dict]) -> pa.Table:
    """Build a raw Arrow table. By default, each row is a newer version and arrives a day after the previous row."""
    sequence_column = extract.columns[0]
    raw_records = [
        {
            sequence_column: i,
            extract.arrival_column: datetime(2025, 1, 1) + timedelta(days=i),
            **record,
        }
        for i, record in enumerate(records, start=1)
    ]
    assert all(set(record) <= set(extract.columns) for record in raw_records)
    return pa.Table.from_pylist(raw_records, to_arrow_schema(extract.schema))


def make_raw_df(
    spark: SparkSession, extract: Extract, records: Iterable[dict]
) -> DataFrame:
    """Return the result of `make_raw_table` as a DataFrame."""
    return spark.createDataFrame(make_raw_table(extract, records), extract.schema)


def write_source(folder: Path, **records: Sequence[dict]) -> str:
    """Write the given rows per extract to a source directory and return its path. Other extracts are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for extract in ALL_EXTRACTS:
        pq.write_table(
            make_raw_table(extract, records.get(extract.name, ())),
            path_of(extract, folder),
        )
    return str(folder)


def read_source(source_dir: str) -> dict[str, list[dict]]:
    """Read all rows from a source directory in the format accepted by `write_source`."""
    return {
        extract.name: pq.read_table(path_of(extract, source_dir)).to_pylist()
        for extract in ALL_EXTRACTS
    }


def write_corrupted_source(source_dir: str, folder: Path) -> str:
    """Write a deliberately corrupted copy of a source directory and return its path.

    Injects nulls, empty strings, padding, case changes, non-ASCII characters, extra versions and duplicates,
    then shuffles the rows. Rows with the same sequence number remain exact duplicates.
    """
    rng = random.Random(7)

    def corrupt_record(record: dict) -> dict:
        corrupted = dict(record)
        for name, value in record.items():
            if (
                name not in _NON_NULL_COLUMNS
                and value is not None
                and rng.random() < 0.04
            ):
                variants = (
                    ["", f" {value} ", value.swapcase(), f"{value}é😀"]
                    if isinstance(value, str)
                    else []
                )
                corrupted[name] = rng.choice([None, None, *variants])
        return corrupted

    tables = read_source(source_dir)
    for extract in ALL_EXTRACTS:
        sequence_column = extract.columns[0]
        deduped = list(
            {
                record[sequence_column]: record for record in tables[extract.name]
            }.values()
        )
        new_ids = count(max(record[sequence_column] for record in deduped) + 1)
        versions = [
            {**record, sequence_column: next(new_ids)}
            for record in rng.sample(deduped, len(deduped) // 10)
        ]
        records = [corrupt_record(record) for record in deduped + versions]
        records += rng.choices(records, k=len(records) // 10)
        tables[extract.name] = rng.sample(records, len(records))
    return write_source(folder, **tables)


def run_crosscheck_sql(source_dir: str, name: str) -> pa.Table:
    """Run the named cross-check query in DuckDB against a source directory."""
    with duckdb.connect() as connection:
        for extract in ALL_EXTRACTS:
            connection.read_parquet(path_of(extract, source_dir)).create_view(
                extract.name
            )
        return pa.table(connection.sql(crosscheck.build_standalone_sql(name)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns of a small DataFrame as a dict, asserting that the keys are unique."""
    pairs = rows(df, key, value)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point error caused by summation order."""
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema, True).simpleString()
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: (
                [repr(row[name]) for name in exact_cols],
                [round(row[name] or 0, 4) for name in float_cols],
            ),
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        for name in float_cols:
            pair = (actual_row[name], expected_row[name])
            if None not in pair and math.isclose(*pair, rel_tol=1e-11, abs_tol=1e-9):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


@contextmanager
def counting_scans(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the file and directory scans run in the block, keyed by basename and populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_queries_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = status_store.executionsList().reverseIterator()
        while queries.hasNext():
            yield queries.next()

    scans = Counter()
    last_execution_id = next(
        (query.executionId() for query in iter_queries_newest_first()), -1
    )
    yield scans
    for query in takewhile(
        lambda query: query.executionId() > last_execution_id,
        iter_queries_newest_first(),
    ):
        nodes = status_store.planGraph(query.executionId()).allNodes()
        for i in range(nodes.size()):
            scans.update(
                re.findall(
                    r"Location: \w+\(1 paths\)\[[^]]*/([^]/]+)\]", nodes.apply(i).desc()
                )
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
