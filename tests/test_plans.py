"""Physical plan checks for performance problems that appear at scale but not on small datasets."""

import re

import pytest

from tallyhouse.gold.budget import PERIOD_ACTUALS
from tallyhouse.gold.spend import SPEND_PARETO
from tallyhouse.gold.vendor_metrics import VENDOR_DELIVERIES
from tallyhouse.jobs import all_jobs
from tallyhouse.plans.rebuild import ALL_TABLES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inspections import INSPECTION_LOTS
from tallyhouse.silver.inventory import INVENTORY, INVENTORY_FROM_MOVEMENTS
from tallyhouse.silver.movements import MATERIAL_DOCUMENTS


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "table",
    [table for table in ALL_TABLES if table is not SPEND_PARETO],
    ids=lambda table: table.name,
)
def test_tables_avoid_python_udfs_cross_joins_broadcasts_and_global_windows(
    spark, tiny_source, table
):
    plan = get_physical_plan(Warehouse(spark, tiny_source).read(table))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_report_prunes_unused_tables_and_columns(spark, tiny_source):
    plan = get_physical_plan(all_jobs()["dashboard_top_vendors"](spark, tiny_source))
    assert "TakeOrderedAndProject" in plan
    assert "po_schedule_lines" not in plan
    assert "item_text" not in plan


def test_movement_headers_are_joined_only_when_dates_are_needed(spark, tiny_source):
    assert "doc_header" in get_physical_plan(
        all_jobs()["daily_stock_ledger"](spark, tiny_source)
    )
    assert "doc_header" not in get_physical_plan(
        all_jobs()["stock_reconciliation"](spark, tiny_source)
    )


def test_entity_and_path_filters_are_pushed_down(spark, tiny_source):
    filters = "".join(
        re.findall(
            r"PushedFilters: \[.*?\]",
            get_physical_plan(all_jobs()["inventory_aging"](spark, tiny_source)),
        )
    )
    assert "EqualTo(entity_set,stock)" in filters
    assert "StringStartsWith(file_path,logistics/)" in filters


def test_raw_lines_are_parsed_once(spark, tiny_source):
    assert (
        get_physical_plan(all_jobs()["maintenance_downtime"](spark, tiny_source)).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_physical_plan(
            all_jobs()["monthly_budget_summary"](spark, tiny_source)
        ).count("from_csv(")
        == 1
    )


def test_year_filter_prunes_spend_mart_partitions(spark, sample_source, built_location):
    report_df = all_jobs()["ytd_category_spend"](
        spark, sample_source, location=built_location
    )
    sql_df = spark.sql(
        "SELECT DISTINCT year(spend_month) FROM gold.spend_analytics WHERE spend_year = 2026"
    )
    for df in (report_df, sql_df):
        assert re.search(
            r"PartitionFilters: \[[^]]*spend_year#\d+ = 2026", get_physical_plan(df)
        )
    assert sql_df.collect() == [(2026,)]


@pytest.mark.parametrize("table", ["journal_entries", "material_documents"])
@pytest.mark.usefixtures("built_location")
def test_year_filter_prunes_large_table_partitions(spark, table):
    plan = get_physical_plan(
        spark.sql(f"SELECT count(*) FROM silver.{table} WHERE posting_year = 2025")
    )
    assert re.search(r"PartitionFilters: \[[^]]*posting_year#\d+ = 2025", plan)


@pytest.mark.parametrize("name", ["journal_control_totals", "purchase_order_totals"])
def test_control_totals_aggregate_before_expand(
    spark, sample_source, built_location, name
):
    plan = get_physical_plan(
        all_jobs()[name](spark, sample_source, location=built_location)
    )
    assert re.findall(r"Expand .*\n\W*(\w+)", plan) == ["HashAggregate"]


@pytest.mark.parametrize(
    "dataset",
    [INVENTORY_FROM_MOVEMENTS, PERIOD_ACTUALS, VENDOR_DELIVERIES],
    ids=lambda dataset: dataset.build.__name__,
)
def test_distinct_counts_on_large_tables_avoid_expand(spark, tiny_source, dataset):
    assert "Expand" not in get_physical_plan(
        Warehouse(spark, tiny_source).read(dataset)
    )


@pytest.mark.parametrize(
    ("table", "shuffles"),
    [(INVENTORY, 1), (MATERIAL_DOCUMENTS, 2), (INSPECTION_LOTS, 3)],
    ids=["inventory", "material_documents", "inspection_lots"],
)
def test_each_record_type_is_shuffled_once(spark, tiny_source, table, shuffles):
    assert (
        get_physical_plan(Warehouse(spark, tiny_source).read(table)).count("Exchange ")
        == shuffles
    )


def test_budget_burn_down_shuffles_postings_once(spark, sample_source, built_location):
    plan = get_physical_plan(
        all_jobs()["budget_burn_down"](spark, sample_source, location=built_location)
    )
    assert (
        len(
            [
                child
                for child in re.findall(r"Exchange .*\n(.*)", plan)
                if "line_item" in child
            ]
        )
        == 1
    )
