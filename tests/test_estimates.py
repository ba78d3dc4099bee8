"""Tests comparing approximate aggregates with exact results, and model predictions with holdout actuals."""

from collections import defaultdict
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.gold.cycle_time import (
    approx_cycle_percentiles,
    estimate_cycle_percentiles,
)
from tallyhouse.models import demand, lead_time, lot_rejection
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.profiles import (
    approx_column_profile,
    profile_columns,
    sketch_columns,
)
from tallyhouse.silver.inspections import INSPECTION_LOTS
from tallyhouse.silver.movements import MATERIAL_DOCUMENTS
from tallyhouse.silver.purchasing import PURCHASE_ORDERS
from tallyhouse.silver.sales import SALES_ORDERS
from tallyhouse.sources.versions import VersionedTable
from tests.support import (
    AS_OF,
    assert_same_table,
    collect_as_dict,
    to_erp_date,
    write_corrupted_source,
    rows,
    run_crosscheck_sql,
    write_source,
)

CUTOFF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def large_source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def built(spark, sample_source, built_location):
    return Warehouse(spark, sample_source, location=built_location)


def assert_percentiles_are_close(group, days):
    days = sorted(days)
    assert (group.item_count, group.min_days, group.max_days) == (
        len(days),
        days[0],
        days[-1],
    )
    for quantile, estimate in (
        (0.5, group.p50_days),
        (0.9, group.p90_days),
        (0.99, group.p99_days),
    ):
        min_rank = days.index(estimate) + 1
        tolerance = 0.01 * len(days) + 1
        assert (
            min_rank - tolerance
            <= quantile * len(days)
            <= min_rank + days.count(estimate) - 1 + tolerance
        )


def test_approx_percentiles_on_corrupted_orders(spark, sample_source, tmp_path):
    source = write_corrupted_source(sample_source, tmp_path)
    days_by_group = defaultdict(list)
    for item in run_crosscheck_sql(source, "silver_purchase_orders").to_pylist():
        if item["po_to_scheduled_days"] is not None:
            days_by_group[item["material_group"], item["plant"]].append(
                item["po_to_scheduled_days"]
            )
    groups = approx_cycle_percentiles(spark, source).collect()
    assert len(groups) == len(days_by_group)
    for group in groups:
        assert_percentiles_are_close(
            group, days_by_group[group.material_group, group.plant]
        )


def test_approx_percentiles_on_single_large_group(spark):
    orders_df = spark.range(200_000).selectExpr(
        "'G' AS material_group",
        "'P' AS plant",
        "int(id * id % 9973) AS po_to_scheduled_days",
    )
    assert_percentiles_are_close(
        estimate_cycle_percentiles(orders_df).first(),
        [n * n % 9973 for n in range(200_000)],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, large_source):
    tables = {
        name: pq.read_table(f"{large_source}/{name}.parquet")
        for name in ("journal_entries", "material_records")
    }
    profile = approx_column_profile(spark, large_source).collect()
    assert len(profile) == sum(table.num_columns for table in tables.values())
    for row in profile:
        column = tables[row.table_name][row.column_name]
        assert (row.total_rows, row.non_null_count) == (
            len(column),
            len(column) - column.null_count,
        )
        assert row.approx_unique_count == pytest.approx(
            pc.count_distinct(column).as_py(), rel=0.05, abs=2
        )


def test_profiles_count_similar_strings_and_arrays_as_distinct(spark):
    texts = ["", " ", "a", "A", "é", "é", "a", None]
    arrays = [["a", "b"], ["a, b"], ["a", None], [None, "a"], [], None, None, None]
    df = spark.createDataFrame(
        [(text, words, None) for text, words in zip(texts, arrays, strict=True)],
        "`odd.name` string, words array<string>, nothing date",
    )
    expected = {"odd.name": 6, "words": 5, "nothing": 0}
    assert (
        collect_as_dict(profile_columns(df), "column_name", "unique_count") == expected
    )
    assert (
        collect_as_dict(sketch_columns(df), "column_name", "approx_unique_count")
        == expected
    )
    assert collect_as_dict(profile_columns(df), "populated_rank", "recommendation") == {
        1: "Good",
        2: "Fair",
        3: "Sparse",
    }


def test_lot_rejection_auc_beats_random_baseline(spark, large_source, tmp_path):
    scored_lots = lot_rejection.lot_rejection_model(
        spark, large_source, location=str(tmp_path)
    ).collect()
    holdout_lots = run_crosscheck_sql(large_source, "silver_inspection_lots").filter(
        pc.field("created_date") >= CUTOFF
    )
    assert sorted(lot.inspection_lot for lot in scored_lots) == sorted(
        holdout_lots["inspection_lot"].to_pylist()
    )
    assert all(0 <= lot.rejection_probability <= 1 for lot in scored_lots)

    rejected_scores, accepted_scores = (
        [lot.rejection_probability for lot in scored_lots if lot.was_rejected is label]
        for label in (True, False)
    )
    auc = (
        sum(
            (positive > negative) + (positive == negative) / 2
            for positive in rejected_scores
            for negative in accepted_scores
        )
        / len(rejected_scores)
        / len(accepted_scores)
    )
    assert auc >= 0.6
    stored_metrics = (
        VersionedTable(spark, str(tmp_path / "validation/lot_rejection")).read().first()
    )
    assert stored_metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_lead_time_mae_beats_schedule_baseline(spark, sample_source, tmp_path):
    items = lead_time.lead_time_model(
        spark, sample_source, location=str(tmp_path)
    ).collect()
    assert all(item.predicted_days >= 0 for item in items)
    received_items = [item for item in items if item.actual_days is not None]
    model_mae, schedule_mae = (
        sum(abs(item[column] - item.actual_days) for item in received_items)
        / len(received_items)
        for column in ("predicted_days", "po_to_scheduled_days")
    )
    assert model_mae <= 0.9 * schedule_mae
    stored_metrics = (
        VersionedTable(spark, str(tmp_path / "validation/lead_time")).read().first()
    )
    assert tuple(stored_metrics) == pytest.approx(
        (len(received_items), model_mae, schedule_mae)
    )


def test_demand_forecast_beats_historical_mean_baseline(spark, large_source, tmp_path):
    forecast = demand.demand_forecast(
        spark, large_source, location=str(tmp_path)
    ).collect()
    history_totals = defaultdict(float)
    monthly_actuals = defaultdict(float)
    for item in run_crosscheck_sql(large_source, "silver_sales_orders").to_pylist():
        series_key, order_date = (item["material_group"], item["plant"]), item[
            "creation_date"
        ]
        if item["is_active_order"] and all(series_key) and order_date:
            monthly_actuals[*series_key, order_date.replace(day=1)] += (
                item["requested_qty"] or 0
            )
            if date(2024, 7, 1) <= order_date < date(2026, 4, 1):
                history_totals[series_key] += item["requested_qty"] or 0
    assert sorted(row[:3] for row in forecast) == sorted(
        (*series_key, date(2026, month, 1))
        for series_key in history_totals
        for month in (4, 5, 6)
    )
    for row in forecast:
        assert (row.history_mean_qty, row.actual_qty) == pytest.approx(
            (history_totals[row[:2]] / 21, monthly_actuals[row[:3]])
        )

    squared_errors = [
        sum((row[column] - row.actual_qty) ** 2 for row in forecast)
        for column in ("forecast_qty", "history_mean_qty")
    ]
    assert squared_errors[0] < squared_errors[1]
    assert VersionedTable(spark, str(tmp_path / "validation/demand")).read().first()[
        1:
    ] == pytest.approx(squared_errors)


def after(cutoff, date_column, value_column, replacement):
    """Return a column expression that replaces values in rows dated on or after the cutoff."""
    return F.when(F.col(date_column) >= cutoff, replacement).otherwise(
        F.col(value_column)
    )


def test_holdout_decisions_do_not_leak_into_rejection_scores(spark, built, tmp_path):
    lots_df = built.read(INSPECTION_LOTS)
    metrics_table = VersionedTable(spark, str(tmp_path))
    relabelled_df = lots_df.withColumn(
        "usage_decision_valuation",
        after(CUTOFF, "created_date", "usage_decision_valuation", "R"),
    )
    assert_same_table(
        *(
            lot_rejection.score_lots(df, CUTOFF, metrics_table)
            .drop("was_rejected")
            .toArrow()
            for df in (lots_df, relabelled_df)
        )
    )


def test_holdout_receipts_do_not_leak_into_lead_time_predictions(
    spark, built, tmp_path
):
    items_df = built.apply(
        lead_time.observe_lead_times, PURCHASE_ORDERS, MATERIAL_DOCUMENTS
    )
    metrics_table = VersionedTable(spark, str(tmp_path))
    delayed_df = items_df.withColumn(
        "actual_days", after(CUTOFF, "po_date", "actual_days", 300)
    )
    assert_same_table(
        *(
            lead_time.predict_lead_times(df, CUTOFF, metrics_table)
            .drop("actual_days")
            .toArrow()
            for df in (items_df, delayed_df)
        )
    )


def test_holdout_orders_do_not_leak_into_demand_forecast(built):
    orders_df = built.read(SALES_ORDERS)
    inflated_df = orders_df.withColumn(
        "requested_qty", after(date(2026, 4, 1), "creation_date", "requested_qty", 9999)
    )
    assert_same_table(
        *(
            demand.forecast_demand(df, AS_OF).drop("actual_qty").toArrow()
            for df in (orders_df, inflated_df)
        )
    )


@pytest.mark.parametrize("decisions", ["", "A", "RRR", "AR"])
def test_lots_are_scored_with_little_or_no_training_data(spark, tmp_path, decisions):
    records = [
        {
            "entity_set": "lot",
            "inspection_lot": "new",
            "created_on": to_erp_date("2026-01-01"),
            "lot_quantity": "-3",
        }
    ]
    for lot_id, valuation in enumerate(decisions):
        records.append(
            {
                "entity_set": "lot",
                "inspection_lot": str(lot_id),
                "created_on": to_erp_date("2025-12-31"),
            }
        )
        records.append(
            {
                "entity_set": "decision",
                "inspection_lot": str(lot_id),
                "usage_decision_valuation": valuation,
            }
        )
    (lot,) = lot_rejection.lot_rejection_model(
        spark, write_source(tmp_path, inspection_records=records)
    ).collect()
    assert lot.was_rejected is None
    assert 0 <= lot.rejection_probability <= 1


@pytest.mark.parametrize(
    "job",
    [
        lead_time.lead_time_model,
        demand.demand_forecast,
        lot_rejection.lot_rejection_model,
    ],
)
def test_models_handle_empty_and_corrupted_extracts(spark, tiny_source, tmp_path, job):
    assert rows(job(spark, write_source(tmp_path / "empty"))) == []
    predictions = [
        row[-1]
        for row in job(
            spark, write_corrupted_source(tiny_source, tmp_path / "rough")
        ).collect()
    ]
    assert predictions
    assert all(0 <= prediction < float("inf") for prediction in predictions)
