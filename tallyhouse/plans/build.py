"""Build tables in dependency order, and resume interrupted builds."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyhouse.plans.datasets import SourceCount, Table, View
from tallyhouse.plans.threads import MAX_CONCURRENT_JOBS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.files import ProgressLog, generate_unique_name


class BuildStoppedError(RuntimeError):
    """Raised when a build is stopped on request before all its tables are committed."""


def _get_upstream_tables(dataset: View) -> set[Table]:
    direct_deps = set(dataset.tables_read())
    return direct_deps.union(*(_get_upstream_tables(table) for table in direct_deps))


def _run_in_dependency_order(
    spark: SparkSession, action: Callable[[Table], None], tables: Sequence[Table]
) -> None:
    """Run the action for each table after it has completed for that table's dependencies in `tables`.

    Tables with the most dependents are scheduled first, so that the build does not end in a long serial chain.
    """
    deps = {table: _get_upstream_tables(table).intersection(tables) for table in tables}
    dependent_counts = Counter(chain.from_iterable(deps.values()))
    sorter = TopologicalSorter(deps)
    sorter.prepare()
    ready, running = [], {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        while sorter.is_active():
            ready = sorted(
                [*ready, *sorter.get_ready()],
                key=lambda table: (dependent_counts[table], len(deps[table])),
            )
            while ready and len(running) < MAX_CONCURRENT_JOBS:
                table = ready.pop()
                running[
                    pool.submit(inheritable_thread_target(spark)(action), table)
                ] = table
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(running.pop(future))


def _log_run_start(warehouse: Warehouse, resume: bool) -> tuple[str, int]:
    """Log the start of a run, and return its build ID and its run number within that build."""
    log = ProgressLog(warehouse.spark, f"{warehouse.location}/runs")
    build_id, run_number = generate_unique_name(), 1
    if (
        resume
        and log
        and (last_run := log.entry(len(log)))["origin"] == warehouse.origin
    ):
        build_id = last_run["build"]
        run_number = last_run["run"] + 1
    log.append(build=build_id, run=run_number, origin=warehouse.origin)
    return build_id, run_number


def build_tables(
    warehouse: Warehouse,
    tables: Sequence[Table],
    *,
    resume: bool = False,
    should_stop: Callable[[Table], bool] = lambda table: False,
    counted: Mapping[SourceCount, int] | None = None,
) -> None:
    """Build, validate and replace each table once, in dependency order.

    Args:
        warehouse: The warehouse to read from and write to.
        tables: The tables to build.
        resume: Resume the last build if it used the same extracts and as-of date, skipping its committed tables.
            Each table's commit records which build and run wrote it.
        should_stop: Called before each table is committed, for instance to honour a maintenance window.
        counted: Source counts that the caller has just computed. The remaining validation counts share
            a single scan of each source.

    Raises:
        BuildStoppedError: If `should_stop` returns True. Readers still see that table's previous version.
    """
    build_id, run_number = _log_run_start(warehouse, resume)

    def is_committed(table: Table) -> bool:
        version = warehouse.stored_version(table)
        return version is not None and version.notes.get("build") == build_id

    pending = [table for table in tables if not is_committed(table)]
    overflow_counts = warehouse.count(
        [fields for table in pending for fields in table.numbers], counted or {}
    )

    def build_table(table: Table) -> None:
        staged = warehouse.stage(table)
        if should_stop(table):
            raise BuildStoppedError(
                f"Run {run_number} stopped before {table.full_name} was complete."
            )
        warehouse.commit(table, staged, overflow_counts, build=build_id, run=run_number)

    _run_in_dependency_order(warehouse.spark, build_table, pending)


def materialize_shared_tables(warehouse: Warehouse, consumers: Iterable[View]) -> None:
    """Materialize missing tables that would otherwise be computed more than once across the consumers."""
    ref_counts: Counter[Table] = Counter()
    to_visit = [table for consumer in consumers for table in consumer.tables_read()]
    while to_visit:
        table = to_visit.pop()
        if warehouse.stored_version(table) is None:
            ref_counts[table] += 1
            if ref_counts[table] == 1:
                to_visit.extend(table.tables_read())

    shared = [table for table, count in ref_counts.items() if count > 1]
    _run_in_dependency_order(
        warehouse.spark,
        lambda table: warehouse.commit(table, warehouse.stage(table)),
        shared,
    )


def materialize_missing_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Materialize any of the tables that are not stored yet, along with their shared dependencies."""
    materialize_shared_tables(
        warehouse,
        [table for table in tables if warehouse.stored_version(table) is None],
    )
    missing = [table for table in tables if warehouse.stored_version(table) is None]
    _run_in_dependency_order(
        warehouse.spark,
        lambda table: warehouse.commit(table, warehouse.stage(table)),
        missing,
    )
