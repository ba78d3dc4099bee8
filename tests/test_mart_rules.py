"""Tests for the data marts and their summaries, using hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.gold import (
    budget,
    inventory_health,
    manufacturing,
    scorecard,
    spend,
    vendor_metrics,
)
from tallyhouse.gold.material_quality import MATERIAL_QUALITY, measure_material_quality
from tallyhouse.reports.budget import overruns, underspend
from tallyhouse.reports.vendors import weakest_vendors
from tallyhouse.silver import inventory, movements
from tallyhouse.silver.finance import BUDGET, JOURNAL_ENTRIES, summarise_journal_entries
from tallyhouse.silver.inspections import INSPECTION_LOTS
from tallyhouse.silver.logistics import LOGISTICS_RATES
from tallyhouse.silver.movements import MATERIAL_DOCUMENTS
from tallyhouse.silver.production import PLANNED_ORDERS, PRODUCTION_ORDERS
from tallyhouse.silver.purchasing import PURCHASE_ORDERS, summarise_purchase_orders
from tallyhouse.silver.sales import SALES_ORDERS
from tallyhouse.silver.vendors import INFO_RECORDS, VENDORS
from tests.support import AS_OF, collect_as_dict, day, rows, table


@pytest.fixture(scope="module")
def orders(make):
    march_end = date(2025, 3, 31)
    items = table(
        "vendor_id po_number currency net_amount delivery_status is_fully_received "
        "po_creation_date po_to_scheduled_days",
        ("known", "1", "EUR", "1.0025", "COMPLETED", True, march_end, 2),
        ("known", "1", "EUR", "2", "COMPLETED", True, march_end, 4),
        ("known", "1", "EUR", None, "OVERDUE", False, march_end, 12),
        ("new", "2", "eur", "160", "PENDING", False, march_end, None),
        ("new", "3", "USD", None, "UNKNOWN", None, date(2025, 4, 1), None),
        ("new", "4", "USD", "80", "PENDING", False, None, None),
        ("", "5", "USD", "9", "PENDING", False, march_end, None),
        supplier_country="NO",
        payment_terms="N30",
    )
    return make(PURCHASE_ORDERS, items)


def test_spend_converts_by_exact_currency_code_and_falls_back_to_order_attributes(
    make, orders, rates
):
    vendors_df = make(
        VENDORS,
        table(
            "vendor_id vendor_name vendor_category country",
            ("known", "Known Ltd", "Steel", "SE"),
        ),
    )
    mart_df = spend.build_spend_analytics(orders, vendors_df, rates)
    assert rows(
        mart_df,
        "vendor_name",
        "spend_month",
        "vendor_category",
        "vendor_country",
        "payment_terms",
    ) == [
        ("Known Ltd", date(2025, 3, 1), "Steel", "SE", "N30"),
        ("new", date(2025, 3, 1), "Unknown", "NO", "N30"),
        ("new", date(2025, 4, 1), "Unknown", "NO", "N30"),
    ]
    metric_cols = (
        "total_spend_original_currency",
        "total_spend_usd",
        "avg_po_value_usd",
        "on_time_delivery_pct",
    )
    assert rows(
        mart_df,
        "original_currency",
        "po_count",
        "line_item_count",
        "overdue_items",
        *metric_cols
    ) == [
        ("EUR", 1, 3, 1, 3, Decimal("6.01"), 3.0025, 200),
        ("USD", 1, 1, 0, None, None, None, 0),
        ("eur", 1, 1, 0, 160, 2, 2, 0),
    ]


def test_purchase_order_delivery_metrics_and_control_totals(orders, rates):
    metric_cols = (
        "total_pos",
        "avg_delivery_days",
        "median_delivery_days",
        "on_time_delivery_pct",
        "total_spend_usd",
    )
    assert rows(
        vendor_metrics.measure_deliveries(orders, rates), "vendor_id", *metric_cols
    ) == [
        ("", 1, None, None, 0, 9),
        ("known", 1, 6, 4, 200, Decimal("6.01")),
        ("new", 3, None, None, 0, 3),
    ]
    total_cols = (
        "line_items",
        "orders",
        "vendors",
        "currencies",
        "blank_vendor_items",
        "total_net_amount",
        "pending_items",
    )
    assert rows(summarise_purchase_orders(orders), *total_cols) == [
        (7, 5, 3, 3, 1, Decimal("252.0025"), 3)
    ]


def test_quality_metrics_count_undecided_lots_as_not_accepted(make):
    lots = table(
        "vendor_id defect_rate_pct quality_score is_accepted quality_grade",
        ("V", 1.0, 80, True, "GOOD"),
        ("V", 5.0, 20, False, "POOR"),
        ("V", 0.0, None, None, None),
        ("V", None, None, None, None),
        (None, 10.0, 50, True, "ACCEPTABLE"),
    )
    lots_df = make(INSPECTION_LOTS, lots)
    metric_cols = (
        "total_inspection_lots",
        "avg_defect_rate_pct",
        "lot_acceptance_rate_pct",
        "poor_lots",
        "best_quality_grade",
    )
    assert rows(vendor_metrics.measure_vendor_quality(lots_df), *metric_cols) == [
        (4, 2, 25, 1, "GOOD")
    ]
    assert rows(measure_material_quality(lots_df)) == [
        (None, None, 5, 4, 50, 40, 4, 2, 25)
    ]


def test_sourcing_counts_default_to_zero_and_prices_to_null(make):
    sourcing_df = vendor_metrics.with_sourcing(
        make(VENDORS, table("vendor_id", ("V",), ("idle",))),
        make(
            LOGISTICS_RATES,
            table("carrier rate_usd", ("a", 4), ("a", 8), ("", None), vendor_id="V"),
        ),
        make(
            INFO_RECORDS,
            table(
                "material_number is_regular_supplier",
                ("M", True),
                ("M", None),
                vendor_id="V",
            ),
        ),
        make(
            PLANNED_ORDERS,
            table(
                "planned_order total_quantity", ("1", 2), ("1", 3), fixed_supplier="V"
            ),
        ),
    )
    metric_cols = (
        "avg_shipping_rate_usd",
        "carrier_options",
        "materials_with_price_records",
        "regular_supplier_records",
    )
    assert rows(
        sourcing_df,
        "vendor_id",
        *metric_cols,
        "assigned_planned_orders",
        "total_planned_qty"
    ) == [("V", 6, 1, 1, 1, 1, 5), ("idle", None, 0, 0, 0, 0, 0)]


def test_lowest_scoring_vendors_report_missing_metrics_as_null(make):
    scorecard_df = scorecard.build_vendor_scorecard(
        make(
            vendor_metrics.SOURCED_VENDORS,
            table("vendor_id carrier_options", ("b", 0), ("a", 0), ("poor", 1)),
        ),
        make(
            vendor_metrics.VENDOR_DELIVERIES,
            table("vendor_id on_time_delivery_pct", ("poor", 0.0)),
        ),
        make(
            vendor_metrics.VENDOR_QUALITY,
            table("vendor_id avg_defect_rate_pct", ("poor", 2.0)),
        ),
    )
    assert rows(weakest_vendors(scorecard_df, 2).drop("vendor_name")) == [
        ("a", 52.5, None, None, None, None, 0, 2),
        ("poor", 24.5, 0, None, None, 2, 1, 1),
    ]


def test_stock_aging_boundaries_at_30_90_and_180_days(make):
    ages = (0, 30, 31, 90, 91, 180, 181)
    stock = table(
        "material_number plant",
        *((str(days), "P") for days in ages),
        ("never", "Q"),
        available_qty=5
    )
    issues = table(
        "material_number posting_date",
        *((str(days), day(-days)) for days in ages),
        plant="P",
        quantity=10
    )
    aging_df = inventory_health.with_aging(
        make(inventory.INVENTORY, stock),
        make(
            MATERIAL_DOCUMENTS,
            [issue | {"movement_direction": "OUTBOUND"} for issue in issues],
        ),
        make(
            LOGISTICS_RATES,
            table("est_delivery_days", (2,), (5,), (None,), plant_code="P"),
        ),
        AS_OF,
    )
    metric_cols = (
        "estimated_days_of_stock",
        "min_replenishment_days",
        "avg_replenishment_days",
    )
    assert rows(
        aging_df, "days_since_last_movement", "stock_aging_status", *metric_cols
    ) == [
        (None, "FAST MOVING (<30 days)", None, 7, 14),
        (0, "FAST MOVING (<30 days)", None, 2, 3.5),
        (30, "FAST MOVING (<30 days)", 15, 2, 3.5),
        (31, "ACTIVE (30-90 days)", 15.5, 2, 3.5),
        (90, "ACTIVE (30-90 days)", 45, 2, 3.5),
        (91, "MEDIUM MOVING (90-180 days)", 45.5, 2, 3.5),
        (180, "MEDIUM MOVING (90-180 days)", 90, 2, 3.5),
        (181, "SLOW MOVING (>180 days)", 90.5, 2, 3.5),
    ]


def test_inventory_health_assigns_coverage_and_priority_without_double_counting_demand(
    make,
):
    stock = table(
        "material_number storage_location available_qty stockout_risk",
        ("A", "1", 0, "CRITICAL"),
        ("A", "2", 6, "LOW"),
        ("A", "3", 5, "HIGH"),
        ("B", "1", 0, "CRITICAL"),
        ("B", "2", 1, "HIGH"),
        ("B", "3", 2, "MEDIUM"),
        plant="P",
    )
    items = table(
        "material_number po_number delivery_status order_qty scheduled_qty",
        ("A", "1", "PENDING", 5, 2),
        ("A", "1", "OVERDUE", 1, None),
        ("B", "2", "COMPLETED", 9, 0),
        ("B", "3", "UNKNOWN", 9, 0),
        plant="P",
    )
    health_df = inventory_health.build_inventory_health(
        make(inventory_health.AGED_STOCK, stock),
        make(
            PLANNED_ORDERS,
            table("open_quantity", (10,), (None,), material_number="A", plant="P"),
        ),
        make(PURCHASE_ORDERS, items),
        make(MATERIAL_QUALITY),
    )
    assert rows(
        health_df,
        "material_number",
        "net_coverage_qty",
        "open_po_count",
        "coverage_status",
        "action_priority",
    ) == [
        ("A", -6, 1, "NOT COVERED", "CRITICAL - SUPPLY INCOMING"),
        ("A", -1, 1, "PARTIALLY COVERED", "HIGH RISK - MONITOR"),
        ("A", 0, 1, "COVERED", "LOW RISK"),
        ("B", 0, None, "COVERED", "URGENT ACTION REQUIRED"),
        ("B", 1, None, "COVERED", "HIGH RISK - NO SUPPLY"),
        ("B", 2, None, "COVERED", "MEDIUM RISK"),
    ]
    assert inventory_health.summarise_inventory_health(health_df).drop(
        "stock_aging_status"
    ).collect() == [
        ("URGENT ACTION REQUIRED", 1, 0, 0, 0, 0),
        ("CRITICAL - SUPPLY INCOMING", 1, 0, 10, 4, 1),
        ("HIGH RISK - NO SUPPLY", 1, 1, 0, 0, 0),
        ("HIGH RISK - MONITOR", 1, 5, 0, 0, 0),
        ("MEDIUM RISK", 1, 2, 0, 0, 0),
        ("LOW RISK", 1, 6, 0, 0, 0),
    ]


def test_manufacturing_analytics_assigns_supply_status_without_double_counting_stock(
    make,
):
    production_orders = table(
        "material_number order_status total_quantity is_overdue",
        ("A", "RELEASED", 10, True),
        ("A", "CLOSED", 20, False),
        (None, "RELEASED", None, False),
        plant="P",
    )
    sales_orders = table(
        "material_number open_demand_qty is_active_order",
        ("A", 7, True),
        ("A", 99, False),
        ("B", 2, True),
        (None, 1, True),
        plant="P",
    )
    stock = table(
        "material_number available_qty stockout_risk",
        ("A", 3, "LOW"),
        ("A", 1, "MEDIUM"),
        ("B", 1, "HIGH"),
        plant="P",
    )
    mart_df = manufacturing.build_manufacturing_analytics(
        make(PRODUCTION_ORDERS, production_orders),
        make(SALES_ORDERS, sales_orders),
        make(inventory.INVENTORY, stock),
        make(
            PLANNED_ORDERS, table("material_number plant open_quantity", ("A", "P", 3))
        ),
        make(MATERIAL_QUALITY),
    )
    assert rows(
        mart_df,
        "material_number",
        "order_status",
        "supply_demand_balance",
        "supply_demand_status",
    ) == [
        (None, None, -1, "SUPPLY GAP"),
        (None, "RELEASED", 0, "SUPPLY ADEQUATE"),
        ("A", "CLOSED", 0, "SUPPLY ADEQUATE"),
        ("A", "RELEASED", 0, "SUPPLY ADEQUATE"),
        ("B", None, -1, "PARTIAL COVERAGE"),
    ]
    assert manufacturing.summarise_manufacturing_analytics(mart_df).collect() == [
        ("SUPPLY GAP", "UNKNOWN", 1, 0, 1, 0, 0),
        ("PARTIAL COVERAGE", "HIGH", 1, 0, 2, 1, 0),
        ("SUPPLY ADEQUATE", "MEDIUM", 1, 30, 7, 4, 1),
        ("SUPPLY ADEQUATE", "UNKNOWN", 1, 0, 0, 0, 0),
    ]


def test_journal_period_actuals_and_control_totals(make, rates):
    journal_lines = table(
        "document_number cost_center fiscal_period debit_credit signed_amount_transaction amount_usd vendor_id",
        ("1", "C", 12, "S", "10.004", 20, "V"),
        ("1", "C", 12, "H", "-4", 8, ""),
        ("2", "C", 12, "S", "0.001", None, "V"),
        ("3", "C", 13, "S", "50", 100, None),
        ("4", "", 12, "X", "50", 100, None),
        gl_account="G",
        fiscal_year="2025",
        transaction_currency="eur",
    )
    journal_df = make(JOURNAL_ENTRIES, journal_lines)
    assert rows(budget.net_period_actuals(journal_df, rates)) == [
        ("C", "G", 2025, 12, None, "eur", Decimal("6.01"), Decimal("12.02"), 2, 1)
    ]
    assert rows(summarise_journal_entries(journal_df)) == [
        (5, 4, 0, 1, 1, 1, None, None, 120, 8)
    ]


def test_budget_reports_do_not_double_count_after_join_fan_out(make):
    keys = {"cost_center": "C", "gl_account": "G", "fiscal_year": 2025}
    # January is over budget across two currencies, February has two budget lines, and March has no actuals.
    lines = table(
        "record_id fiscal_month budget_amount_usd",
        (1, 1, 100),
        (2, 2, 50),
        (3, 2, 50),
        (4, 3, 40),
        **keys
    )
    actuals = table(
        "fiscal_month currency actual_amount_usd",
        (1, "USD", 60),
        (1, "EUR", 60),
        (2, "USD", 70),
        **keys
    )
    variance_df = budget.build_budget_vs_actuals(
        make(BUDGET, lines), make(budget.PERIOD_ACTUALS, actuals)
    )

    total_cols = ("total_budget_usd", "total_actual_usd", "total_variance_usd")
    assert rows(
        underspend(variance_df), *total_cols, "utilization_pct", "movable_usd"
    ) == [(140, 70, -70, 50, 70)]
    assert rows(
        budget.summarise_budget_vs_actuals(variance_df),
        "budget_status",
        "budget_lines",
        *total_cols
    ) == [
        ("NO ACTUALS YET", 1, 40, 0, -40),
        ("OVER BUDGET", 1, 100, 120, 20),
        ("SIGNIFICANTLY UNDER", 2, 100, 70, -30),
    ]
    assert rows(overruns(variance_df), *total_cols) == [(100, 140, 40)]


def test_derived_stock_valuation_converts_each_movement_to_usd(make, rates):
    movement_rows = table(
        "material_number movement_direction quantity amount_company_currency company_currency vendor_id posting_date",
        ("A", "INBOUND", 10, 10, "EUR", "V", day(-200)),
        ("A", "OUTBOUND", 9, 2880, "INR", "", day(-181)),
        ("A", "TRANSFER", 0, 5, "", "V", None),
        ("B", "INBOUND", 4, 32, "SAR", None, day(-180)),
        ("B", "OUTBOUND", 3, None, "SAR", None, None),
        ("C", "OUTBOUND", 1, None, None, None, day(0)),
        ("D", "INBOUND", 1, 1, "USD", None, day(-90)),
        plant="P",
    )
    valuation_df = inventory.value_stock(
        make(MATERIAL_DOCUMENTS, movement_rows), rates, AS_OF
    )
    metric_cols = (
        "estimated_stock_value",
        "currency",
        "currency_count",
        "distinct_vendors",
        "avg_unit_value_usd",
    )
    assert rows(valuation_df, "material_number", *metric_cols) == [
        ("A", 160.5, "INR", 2, 1, 3),
        ("B", 8, "SAR", 1, 0, 2),
        ("C", 0, None, 0, 0, None),
        ("D", 1, "USD", 1, 0, 1),
    ]
    assert rows(
        valuation_df,
        "stock_value_usd",
        "stock_activity_status",
        "stockout_risk",
        "stock_turnover_ratio",
    ) == [
        (0, "ZERO/NEGATIVE", "CRITICAL", None),
        (1, "ACTIVE", "LOW", 0),
        (2, "MEDIUM MOVING", "MEDIUM", 3),
        (3, "SLOW MOVING", "HIGH", 9),
    ]


def test_derived_material_type_uses_first_matching_movement_rule(make):
    expected = {
        "102 261 601": "RAW MATERIAL",
        "261 601": "PRODUCTION INPUT",
        "641 201": "FINISHED GOODS",
        "201 101": "CONSUMABLE",
        "101 551": "GENERAL",
    }
    movement_rows = table(
        "material_number movement_type",
        *((key, code) for key in expected for code in key.split())
    )
    master_df = movements.derive_material_master(
        make(MATERIAL_DOCUMENTS, movement_rows)
    )
    assert (
        collect_as_dict(master_df, "material_number", "derived_material_type")
        == expected
    )
