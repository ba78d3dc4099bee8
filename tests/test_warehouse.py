"""Tests for building, stopping, resuming and reading the warehouse, and for its CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.gold.spend import SPEND_ANALYTICS
from tallyhouse.jobs import all_jobs
from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.plans.build import BuildStoppedError, build_tables
from tallyhouse.plans.datasets import Table
from tallyhouse.plans.rebuild import ALL_TABLES, warehouse_full_rebuild
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.reports.dashboards import SECTIONS, select_sections, dashboard_refresh
from tallyhouse.silver.inventory import STOCK_POSITION_KEY
from tallyhouse.silver.movements import MATERIAL_PLANT_KEY
from tallyhouse.silver.production import PLANNED_ORDERS, silver_planned_orders
from tallyhouse.sources.extracts import RAW_PLANT_ORDERS, RAW_PO_HEADERS
from tests.support import (
    AS_OF,
    assert_same_table,
    counting_scans,
    rows,
    run_crosscheck_sql,
    write_source,
)


@pytest.fixture
def built(spark, sample_source, built_location):
    return Warehouse(spark, sample_source, location=built_location)


@pytest.fixture
def chain():
    """Return three tables in a linear dependency chain and a list that records their build calls."""
    build_calls = []

    def make_table(name, upstream):
        def build(df):
            build_calls.append(name)
            return df.select("record_id")

        return Table(layer="gold", name=name, build=build, reads=(upstream,))

    first = make_table("first", RAW_PO_HEADERS)
    second = make_table("second", first)
    return [make_table("third", second), second, first], build_calls


@pytest.fixture
def open_warehouse(spark, tiny_source, tmp_path):
    return lambda **options: Warehouse(
        spark, tiny_source, location=str(tmp_path), **options
    )


def test_all_tables_are_stored_with_audit_columns_validated_and_registered(
    spark, built
):
    for table in ALL_TABLES:
        catalog_df = spark.table(f"{table.layer}.{table.name}")
        assert sorted(catalog_df.inputFiles()) == sorted(built.read(table).inputFiles())
        first_row = catalog_df.first()
        assert (
            first_row["run_date" if table.layer == "gold" else "ingestion_date"]
            == AS_OF
        )
        assert table.layer == "gold" or first_row["source_system"]
        if table.validate:
            assert (
                built.storage("validation", table.full_name).latest().notes["validates"]
                == built.stored_version(table).path
            )
    assert (
        spark.table("bronze.po_headers").count() == built.read(RAW_PO_HEADERS).count()
    )


@pytest.mark.parametrize(
    ("table", "block", "key"),
    [
        ("gold.inventory_health", "inventory_aging", STOCK_POSITION_KEY),
        ("gold.inventory_health", "material_quality_metrics", MATERIAL_PLANT_KEY),
        ("gold.inventory_health", "supply_and_demand_details", MATERIAL_PLANT_KEY),
        (
            "gold.manufacturing_analytics",
            "material_quality_metrics",
            MATERIAL_PLANT_KEY,
        ),
        (
            "gold.manufacturing_analytics",
            "supply_and_demand_details",
            MATERIAL_PLANT_KEY,
        ),
        ("gold.vendor_scorecard", "silver_vendors", ["vendor_id"]),
        ("gold.vendor_scorecard", "vendor_delivery_metrics", ["vendor_id"]),
        ("gold.vendor_scorecard", "vendor_quality_metrics", ["vendor_id"]),
        ("gold.vendor_scorecard", "vendor_sourcing_metrics", ["vendor_id"]),
    ],
)
def test_stored_marts_match_upstream_metrics(
    spark, built, sample_source, table, block, key
):
    (table_def,) = (mart for mart in ALL_TABLES if table == f"{mart.layer}.{mart.name}")
    reference = run_crosscheck_sql(sample_source, block)
    if block in all_jobs() and not block.startswith("silver_"):
        assert set(reference.column_names) <= set(spark.table(table).columns)

    detail_columns = [
        name for name in reference.column_names if name in table_def.stored_only
    ]
    expected_by_key = {
        tuple(row[name] for name in key): row for row in reference.to_pylist()
    }
    stored = (
        cast_decimals_to_double(built.read(table_def))
        .dropna(subset=key[:2])
        .select(*key, *detail_columns)
        .collect()
    )
    matched = [
        (row, expected_by_key[row[: len(key)]])
        for row in stored
        if row[: len(key)] in expected_by_key
    ]
    assert detail_columns
    assert len(matched) > 20
    for actual, expected in matched:
        assert actual.asDict() == pytest.approx(
            {name: expected[name] for name in (*key, *detail_columns)}
        )


@pytest.mark.parametrize(
    ("table", "day", "prefix"),
    [
        ("journal_entries", "posting_date", "posting"),
        ("material_documents", "posting_date", "posting"),
        ("production_orders", "creation_date", "creation"),
        ("planned_orders", "planned_start_date", "planned"),
        ("sales_orders", "creation_date", "order"),
        ("maintenance_notifications", "creation_date", "creation"),
        ("maintenance_orders", "creation_date", "creation"),
    ],
)
@pytest.mark.usefixtures("built")
def test_stored_year_and_month_columns_match_date_column(spark, table, day, prefix):
    for row_date, year, month in rows(
        spark.table(f"silver.{table}"), day, f"{prefix}_year", f"{prefix}_month"
    ):
        assert (year, month) == (
            (row_date.year, row_date.month) if row_date else (None, None)
        )


def test_location_supports_other_file_systems_and_special_characters(
    spark, configure, tiny_source, tmp_path
):
    configure({"fs.viewfs.mounttable.lake.link./data": tmp_path.as_uri()})
    options = {
        "location": "viewfs://lake/data/our 100% warehouse/",
        "schema_prefix": "mounted_",
    }
    for name in ("bronze_json_ingest", "silver_planned_orders"):
        assert_same_table(
            all_jobs()[name](spark, tiny_source, **options).toArrow(),
            run_crosscheck_sql(tiny_source, name),
        )
    assert not spark.table("mounted_bronze.logistics").isEmpty()


def test_rebuild_computes_source_counts_and_fx_rates_in_single_scan(spark, tmp_path):
    # The oversized numbers and edge-case rows are synthetic.
    oversized = "9" * 21
    stock = {
        "entity_set": "stock",
        "material": "M",
        "plant": "P",
        "quantity": oversized,
        "amount": oversized,
    }
    item = stock | {
        "entity_set": "doc_item",
        "material_document": "1",
        "material_document_year": "2025",
    }
    duplicates = [stock | {"record_id": 0}] * 2
    superseded = [item, item | {"quantity": "1", "amount": None}]
    invalid_rows = [
        stock | {"plant": None},
        item | {"material_document": None},
        item | {"entity_set": "other"},
    ]
    source = write_source(
        tmp_path / "in",
        material_records=[
            *duplicates,
            stock,
            *superseded,
            *invalid_rows,
            item | {"entity_set": "doc_header"},
        ],
        plant_orders=[
            {
                "entity_set": "production_item",
                "manufacturing_order": "1",
                "total_quantity": oversized,
            }
        ],
        vendor_records=[{"entity_set": "other", "contract_value": oversized}],
        po_items=[{"order_quantity": oversized}],
        po_schedule_lines=[
            {"order_quantity": oversized, "committed_quantity": oversized}
        ],
    )
    options = {"location": str(tmp_path / "out"), "schema_prefix": "counted_"}
    with counting_scans(spark) as scans:
        warehouse_full_rebuild(spark, source, **options)

    def read_validation(name, *columns):
        return set(
            rows(
                Warehouse(spark, source, **options).storage("validation", name).read(),
                *columns,
            )
        )

    expected_overflow_counts = {
        "inventory": 3,
        "material_documents": 2,
        "production_items": 1,
        "planned_orders": 0,
        "vendors": 1,
        "info_records": 0,
        "purchase_orders": 3,
        "journal_entries": 0,
    }
    for name, count in expected_overflow_counts.items():
        assert read_validation(f"silver_{name}", "unfit_numbers") == {(count,)}
    assert read_validation("material_source") == {("DOCUMENT DATA", 9)}
    # The tables scan an extract once for each of its three record types; all their validations share a fourth scan.
    assert [
        scans[f"{name}.parquet"]
        for name in ("material_records", "plant_orders", "fx_rates")
    ] == [4, 4, 1]


def test_marts_read_stored_silver_tables(built):
    files = built.apply(SPEND_ANALYTICS.build, *SPEND_ANALYTICS.reads).inputFiles()
    assert any("/silver/purchase_orders/" in file for file in files)
    assert not any("po_items" in file for file in files)


@pytest.mark.parametrize(
    ("file_format", "subfolder", "partition_by"),
    [("json", "2026/07", []), ("orc", "", []), ("parquet", "", ["entity_set"])],
)
def test_reads_other_extract_formats_and_layouts(
    spark, tiny_source, tmp_path, file_format, subfolder, partition_by
):
    raw_df = Warehouse(spark, tiny_source).read(RAW_PLANT_ORDERS)
    raw_df.write.save(
        f"{tmp_path}/plant_orders.{file_format}/{subfolder}",
        file_format,
        partitionBy=partition_by,
    )
    orders_df = silver_planned_orders(spark, str(tmp_path), source_format=file_format)
    assert_same_table(
        orders_df.toArrow(), run_crosscheck_sql(tiny_source, "silver_planned_orders")
    )


def test_ignores_table_stored_for_different_as_of_date(open_warehouse):
    today = open_warehouse()
    tomorrow = open_warehouse(as_of=date(2026, 7, 2))
    max_days_today = (
        today.refresh(PLANNED_ORDERS).agg({"days_until_start": "max"}).first()[0]
    )
    assert (
        tomorrow.read(PLANNED_ORDERS).agg({"days_until_start": "max"}).first()[0]
        == max_days_today - 1
    )


def test_second_warehouse_does_not_overwrite_catalog_tables(
    spark, built, tiny_source, tmp_path
):
    silver_planned_orders(spark, tiny_source)
    silver_planned_orders(spark, tiny_source, location=str(tmp_path))
    assert (
        spark.table("silver.planned_orders").count()
        == built.read(PLANNED_ORDERS).count()
    )
    with pytest.raises(ValueError, match="schema_prefix"):
        Warehouse(spark, tiny_source, location=str(tmp_path)).create_schema("silver")


def test_stopped_build_resumes_without_rebuilding_completed_tables(
    open_warehouse, chain
):
    tables, build_calls = chain
    with pytest.raises(BuildStoppedError):
        build_tables(
            open_warehouse(), tables, should_stop=lambda table: table.name == "second"
        )
    assert [
        table.name for table in tables if open_warehouse().stored_version(table)
    ] == ["first"]

    build_tables(open_warehouse(), tables, resume=True)
    build_tables(open_warehouse(), tables, resume=True)
    assert build_calls == ["first", "second", "second", "third"]
    assert [
        open_warehouse().stored_version(table).notes["run"] for table in tables
    ] == [2, 2, 1]


def test_resume_does_not_treat_tables_from_previous_build_as_completed(
    open_warehouse, chain
):
    tables, build_calls = chain
    build_tables(open_warehouse(), tables)
    previous_version = open_warehouse().stored_version(tables[1])
    with pytest.raises(BuildStoppedError):
        build_tables(
            open_warehouse(), tables, should_stop=lambda table: table.name == "second"
        )
    assert open_warehouse().stored_version(tables[1]) == previous_version

    build_calls.clear()
    build_tables(open_warehouse(), tables, resume=True)
    assert build_calls == ["second", "third"]
    build_tables(open_warehouse(as_of=date(2026, 7, 2)), tables, resume=True)
    assert build_calls[2:] == ["first", "second", "third"]


def test_table_is_not_published_when_validation_fails(open_warehouse, chain):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too few")

    table = replace(chain[0][-1], validate=fail_validation)
    with pytest.raises(ValueError, match="too few"):
        open_warehouse().refresh(table)
    assert open_warehouse().stored_version(table) is None


def test_section_names_are_trimmed_and_validated():
    assert list(select_sections(" po_cycle ,spend,,spend")) == ["po_cycle", "spend"]
    assert select_sections(None) == select_sections(" ") == SECTIONS
    with pytest.raises(ValueError, match="weather"):
        select_sections("spend,weather")


def test_dashboard_refresh_computes_only_selected_sections(
    spark, tiny_source, tmp_path
):
    source = tmp_path / "in"
    location = tmp_path / "out"
    source.mkdir()
    for name in ("po_headers", "po_items", "po_schedule_lines", "vendor_records"):
        (source / f"{name}.parquet").write_bytes(
            Path(tiny_source, f"{name}.parquet").read_bytes()
        )
    metrics_df = dashboard_refresh(
        spark, str(source), sections=" po_cycle ", location=str(location)
    )
    assert rows(metrics_df, "section", "metric") == [
        ("po_cycle", "avg_cycle_days_overall"),
        ("po_cycle", "median_cycle_days_overall"),
    ]
    assert [folder.name for folder in location.glob("*/*")] == ["cycle_times"]


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and captured output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        return cli.main(args), "".join(capsys.readouterr())

    return run_cli


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in jobs_doc] == []


def test_cli_lists_and_runs_jobs(spark, command, tiny_source, tmp_path):
    assert len(command("jobs")[1].splitlines()) == len(all_jobs())
    assert "inr_per_usd" in command("run", "fx_usd_rates", "--source", tiny_source)[1]
    command(
        "run",
        "silver_inventory",
        "--source",
        tiny_source,
        "--as-of",
        "2026-08-01",
        "--output",
        str(tmp_path / "out"),
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().snapshot_date == date(
        2026, 8, 1
    )


def test_cli_runs_sql_and_fails_on_rejected_statement(
    command, sample_source, built_location
):
    warehouse_args = ("--source", sample_source, "--location", built_location)
    code, output = command(
        "sql",
        "SELECT spend_rank FROM gold_spend_pareto ORDER BY 1",
        "--rows",
        "1",
        *warehouse_args,
    )
    assert (code, output.splitlines()[0]) == (0, "{'spend_rank': 1}")
    assert command("sql", "DELETE FROM po_items", *warehouse_args)[0] == 1


def test_cli_describes_extract_and_reports_unknown_table(command, tiny_source):
    code, output = command("describe", "fx_rates", "--source", tiny_source)
    assert (code, output.count("exchange_rate")) == (0, 4)
    code, output = command("describe", "weather", "--source", tiny_source)
    assert (code, "no table 'weather'" in output) == (1, True)
