"""Tests comparing the control totals stored with each table against hand-calculated values."""

from tallyhouse.gold import cycle_time, scorecard, spend
from tallyhouse.silver import (
    finance,
    inspections,
    inventory,
    logistics,
    maintenance,
    movements,
    production,
    sales,
    vendors,
)
from tests.support import rows, table


def test_budget_is_never_summed_across_currencies(make):
    budget_lines = table(
        "fiscal_month currency cost_center gl_account budget_amount budget_amount_usd",
        (1, "EUR", "a", "x", 10, 20),
        (1, "EUR", "a", "y", -4, -8),
        (1, "USD", "b", "x", 5, 5),
        (None, "USD", "b", None, None, None),
        fiscal_year=2026,
    )
    assert rows(finance.summarise_budget(make(finance.BUDGET, budget_lines))) == [
        (2026, None, "USD", 1, 0, None, None),
        (2026, 1, "EUR", 1, 2, 6, 12),
        (2026, 1, "USD", 1, 1, 5, 5),
    ]


def test_undecided_lot_lowers_acceptance_rate_for_its_grade(make):
    lots = table(
        "quality_grade vendor_id defect_rate_pct quality_score is_accepted",
        ("GOOD", "a", 1, 80, True),
        ("GOOD", "a", 4, 85, False),
        ("NOT SCORED", None, None, None, False),
    )
    assert rows(
        inspections.summarise_inspection_lots(make(inspections.INSPECTION_LOTS, lots))
    ) == [("GOOD", 2, 1, 2.5, 82.5, 1, 50), ("NOT SCORED", 1, 0, None, None, 0, 0)]


def test_inventory_summary_sorts_highest_risk_first_and_total_counts_distinct_materials(
    make,
):
    positions = table(
        "stockout_risk material_number plant storage_location total_stock_qty",
        ("LOW", "m", "1", "a", 10),
        ("LOW", "n", "1", None, 5),
        ("CRITICAL", "m", "2", "a", -1),
    )
    summary_df = inventory.summarise_inventory(make(inventory.INVENTORY, positions))
    actual_df = summary_df.select(
        "stockout_risk",
        "positions",
        "materials",
        "plants",
        "storage_locations",
        "total_stock_qty",
    )
    assert actual_df.collect() == [
        ("CRITICAL", 1, 1, 1, 1, -1),
        ("LOW", 2, 2, 1, 1, 15),
        (None, 3, 2, 2, 1, 14),
    ]


def test_quote_with_null_rate_is_counted_but_excluded_from_average(make):
    quotes = table(
        "vendor_id carrier service delivery_guaranteed rate_usd",
        ("a", "x", "fast", True, 30),
        ("a", "y", "fast", False, 10),
        (None, "z", "slow", None, None),
    )
    assert rows(
        logistics.summarise_logistics_rates(make(logistics.LOGISTICS_RATES, quotes))
    ) == [(3, 1, 3, 2, 1, 20, 10)]


def test_open_notifications_are_excluded_from_average_resolution_time(make):
    notifications = table(
        "technical_object plant is_completed is_object_down downtime_duration resolution_days",
        ("pump", "1", True, True, 6, 2),
        ("pump", "1", True, False, 0, 7),
        ("belt", None, False, None, None, None),
    )
    assert rows(
        maintenance.summarise_notifications(
            make(maintenance.MAINTENANCE_NOTIFICATIONS, notifications)
        )
    ) == [(3, 2, 1, 2, 1, 3, 4.5)]


def test_maintenance_orders_are_grouped_by_status_and_plant(make):
    orders = table(
        "order_status plant equipment creation_year planned_duration_days",
        ("CLOSED", "1", "pump", 2025, 1),
        ("CLOSED", "1", "pump", 2026, 4),
        ("CLOSED", None, None, None, None),
    )
    assert rows(
        maintenance.summarise_maintenance_orders(
            make(maintenance.MAINTENANCE_ORDERS, orders)
        )
    ) == [("CLOSED", None, 1, 0, 0, None), ("CLOSED", "1", 2, 1, 2, 2.5)]


def test_movement_summary_does_not_count_blank_materials_or_plants(make):
    documents = table(
        "movement_type material_number plant quantity",
        ("101", "m", "1", 2),
        ("101", "", "2", 3),
        ("261", "m", "", None),
        ("999", None, "1", 1),
    )
    summary_df = movements.summarise_material_documents(
        make(movements.MATERIAL_DOCUMENTS, documents)
    )
    assert rows(summary_df, "movement_type", *summary_df.columns[2:]) == [
        ("101", "INBOUND", 2, 1, 2, 5),
        ("261", "OUTBOUND", 1, 1, 0, None),
        ("999", "OTHER", 1, 0, 1, 1),
    ]


def test_production_orders_are_grouped_by_status_and_plant(make):
    orders = table(
        "order_status total_quantity confirmed_yield_qty completion_pct is_overdue planned_duration_days",
        ("RELEASED", 10, 5, 50, True, 3),
        ("RELEASED", 30, None, 0, False, None),
        ("CLOSED", 4, 4, 100, False, 8),
        plant="1",
        material_number="m",
    )
    assert rows(
        production.summarise_production_orders(
            make(production.PRODUCTION_ORDERS, orders)
        )
    ) == [
        ("CLOSED", "1", 1, 1, 4, 4, 100, 0, 8),
        ("RELEASED", "1", 2, 1, 40, 5, 25, 1, 3),
    ]


def test_orders_starting_within_a_week_include_day_seven_and_overdue_starts(make):
    planned_orders = table(
        "material_number is_firm days_until_start total_quantity planned_duration_days",
        ("m", True, -3, 1, 2),
        ("m", False, 7, 2, 3),
        ("n", None, 8, 6, None),
        (None, None, None, None, None),
        plant="1",
    )
    assert rows(
        production.summarise_planned_orders(
            make(production.PLANNED_ORDERS, planned_orders)
        )
    ) == [(4, 2, 1, 1, 2, 3, 2.5)]


def test_monthly_sales_count_distinct_orders_and_group_by_currency(make):
    items = table(
        "currency sales_order is_active_order item_net_amount fulfillment_rate_pct open_demand_qty",
        ("EUR", "1", True, 10, 100, 0),
        ("EUR", "1", False, 30, 50, 4),
        ("INR", "2", True, None, 0, 1),
        order_year=2026,
        order_month=2,
    )
    assert rows(sales.summarise_sales_orders(make(sales.SALES_ORDERS, items))) == [
        (2026, 2, "EUR", 1, 2, 1, 40, 75, 4),
        (2026, 2, "INR", 1, 1, 1, None, 0, 1),
    ]


def test_vendor_control_totals(make):
    vendor_rows = table(
        "country vendor_category is_active purchasing_blocked contract_count total_contract_value",
        ("DE", "Steel", True, False, 2, 100),
        ("IN", "Steel", True, True, 1, None),
        (None, None, None, None, None, None),
        planned_delivery_days=9,
    )
    assert rows(vendors.summarise_vendors(make(vendors.VENDORS, vendor_rows))) == [
        (3, 2, 1, 2, 1, 2, 100, 9)
    ]


def test_info_record_control_totals(make):
    info_records = table(
        "material_number material_group vendor_id is_regular_supplier is_active",
        ("m", "g", "a", True, True),
        ("m", "g", "b", False, True),
        ("n", None, "c", None, False),
    )
    assert rows(
        vendors.summarise_info_records(make(vendors.INFO_RECORDS, info_records))
    ) == [(3, 2, 1, 3, 1, 2)]


def test_cycle_time_summary_uses_unweighted_averages_and_sums_order_counts(make):
    groups = table(
        "cycle_time_rating avg_po_to_delivery_days po_count on_time_delivery_pct overdue_items",
        ("FAST", 2, 9, 100, 0),
        ("FAST", 7, 1, 50, 2),
        ("SLOW", 20, 3, 0, 3),
    )
    assert rows(
        cycle_time.summarise_po_cycle_time(make(cycle_time.PO_CYCLE_TIME, groups))
    ) == [("FAST", 2, 4.5, 10, 75, 2), ("SLOW", 1, 20, 3, 0, 3)]


def test_vendor_scorecard_is_aggregated_by_tier(make):
    vendor_scores = table(
        "vendor_tier vendor_score on_time_delivery_pct lot_acceptance_rate_pct total_spend_usd",
        ("APPROVED", 50, 40, 90, 10),
        ("APPROVED", 65, 60, 70, 5),
        ("STRATEGIC", 85, 100, 100, 0),
    )
    assert rows(
        scorecard.summarise_vendor_scorecard(
            make(scorecard.VENDOR_SCORECARD, vendor_scores)
        )
    ) == [("APPROVED", 2, 57.5, 50, 80, 15), ("STRATEGIC", 1, 85, 100, 100, 0)]


def test_spend_summary_reports_cumulative_percentage_cutoff_per_tier(make):
    ranked_vendors = table(
        "spend_tier total_spend_usd cumulative_spend_pct",
        ("TOP 80%", 50, 50),
        ("TOP 80%", 28, 78),
        ("TAIL SPEND", 22, 100),
    )
    assert rows(
        spend.summarise_spend_pareto(make(spend.SPEND_PARETO, ranked_vendors))
    ) == [("TAIL SPEND", 1, 22, 100), ("TOP 80%", 2, 78, 78)]
