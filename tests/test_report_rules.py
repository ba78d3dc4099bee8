"""Test reports, audits and forward-looking analyses against manually calculated results."""

from datetime import date, datetime

from tallyhouse.analysis import ledgers, renewals, replenishment, sourcing
from tallyhouse.gold.inventory_health import INVENTORY_HEALTH
from tallyhouse.gold.manufacturing import MANUFACTURING_ANALYTICS
from tallyhouse.gold.scorecard import VENDOR_SCORECARD
from tallyhouse.gold.spend import SPEND_ANALYTICS
from tallyhouse.quality.audits import audit_keys
from tallyhouse.reports import plants, spend, stock, vendors
from tallyhouse.silver.finance import conform_budget
from tallyhouse.silver.inventory import INVENTORY
from tallyhouse.silver.logistics import LOGISTICS_RATES
from tallyhouse.silver.maintenance import (
    MAINTENANCE_COMPONENTS,
    MAINTENANCE_NOTIFICATIONS,
)
from tallyhouse.silver.movements import MATERIAL_DOCUMENTS
from tallyhouse.silver.production import (
    PLANNED_ORDERS,
    PRODUCTION_ORDERS,
    conform_production_items,
)
from tallyhouse.silver.purchasing import PURCHASE_ORDERS
from tallyhouse.silver.vendors import CONTRACTS
from tallyhouse.sources import extracts
from tallyhouse.sources.feeds import BUDGET_FEED
from tests.support import (
    AS_OF,
    collect_as_dict,
    day,
    to_erp_date,
    make_raw_df,
    rows,
    table,
)


def test_spend_reports_exclude_credits_and_break_ties_by_vendor(make):
    spend_records = table(
        "vendor_id spend_month spend_year total_spend_usd avg_po_value_usd po_count line_item_count",
        ("b", date(2026, 1, 1), 2026, 30, 10.0, 2, 3),
        ("a", date(2025, 12, 1), 2025, 20, 20.0, 1, 1),
        ("a", date(2026, 1, 1), 2026, 10, 5.0, 1, 2),
        ("a", date(2026, 2, 1), 2026, -4, -4.0, 1, 1),
        ("c", date(2026, 1, 1), 2026, None, None, 1, 1),
    )
    spend_df = make(SPEND_ANALYTICS, spend_records)
    assert rows(
        spend.top_vendors(spend_df), "list_position", "vendor_id", "total_spend_usd"
    ) == [(1, "a", 30), (2, "b", 30)]
    assert rows(spend.spend_trend(spend_df, AS_OF).drop("avg_on_time_pct")) == [
        (2025, 12, "Dec", 20, 1, False),
        (2026, 1, "Jan", 40, 3, True),
    ]
    assert rows(spend.po_metrics(spend_df).drop("vendor_name")) == [
        ("a", 1, 2, 2, 3, 12.5, 1),
        ("b", 1, 1, 2, 3, 10, 2),
    ]
    top_spend_df = spend.leading_category_spend(spend_df, AS_OF)
    assert rows(top_spend_df, "list_position", "vendor_id", "avg_item_value_usd") == [
        (1, "b", 10),
        (2, "a", 2),
        (3, "c", None),
    ]


def test_stockout_ranking_includes_only_positive_days_of_stock(make):
    days_of_stock = table(
        "material_number estimated_days_of_stock",
        ("owed", -3.0),
        ("out", 0.0),
        ("idle", None),
        ("b", 2.0),
        ("a", 2.0),
        ("c", 0.5),
    )
    ranked_df = stock.first_to_run_out(make(INVENTORY_HEALTH, days_of_stock))
    assert collect_as_dict(ranked_df, "list_position", "material_number") == {
        1: "c",
        2: "a",
        3: "b",
    }


def test_vendors_fail_quality_below_80_percent_or_above_the_defect_limit(make):
    scorecard = table(
        "vendor_id total_inspection_lots lot_acceptance_rate_pct avg_defect_rate_pct",
        ("just passes", 1, 79.995, 0.05004),
        ("rejected", 1, 79.994, 0.0),
        ("defective", 1, 100.0, 0.05005),
        ("unseen", 0, 0.0, 0.0),
    )
    assert rows(
        vendors.vendors_failing_quality(make(VENDOR_SCORECARD, scorecard)), "vendor_id"
    ) == [("defective",), ("rejected",)]


def test_urgency_bucket_upper_bounds_are_inclusive(make):
    orders = table(
        "days_until_start total_quantity",
        *(
            (days, 2**index)
            for index, days in enumerate((-1, 0, 7, 8, 30, 31, 90, 91, None))
        ),
    )
    assert collect_as_dict(
        plants.planning_urgency(make(PLANNED_ORDERS, orders)),
        "urgency_bucket",
        "total_quantity",
    ) == {
        "OVERDUE": 1,
        "THIS WEEK": 2 + 4,
        "THIS MONTH": 8 + 16,
        "THIS QUARTER": 32 + 64,
        "FUTURE": 128 + 256,
    }


def test_overdue_production_is_sorted_by_count_then_material_nulls_first(make):
    overdue_counts = table(
        "material_number overdue_production_orders",
        ("A", 1),
        (None, 1),
        ("B", 3),
        ("C", 0),
    )
    ranked_df = plants.overdue_production(make(MANUFACTURING_ANALYTICS, overdue_counts))
    assert collect_as_dict(ranked_df, "list_position", "material_number") == {
        1: "B",
        2: None,
        3: "A",
    }


def test_downtime_groups_by_unit_and_upkeep_joins_components_with_notifications(make):
    notifications = table(
        "technical_object downtime_unit downtime_duration is_object_down is_completed resolution_days",
        ("pump", "H", 2, True, True, 4),
        ("pump", "H", 3, None, False, None),
        ("", "MIN", 30, True, True, 1),
    )
    notifications_df = make(MAINTENANCE_NOTIFICATIONS, notifications)
    assert rows(plants.downtime(notifications_df).drop("plant", "priority_level")) == [
        ("H", 2, 1, 1, 1, 5, 4),
        ("MIN", 1, 1, 1, 0, 30, 1),
    ]
    components_df = make(
        MAINTENANCE_COMPONENTS,
        table(
            "required_qty component_price",
            (3, 2.5),
            (1, None),
            equipment="fan",
            order_number="1",
        ),
    )
    assert rows(plants.equipment_upkeep(components_df, notifications_df)) == [
        ("fan", 1, 7.5, 0, 0, 0),
        ("pump", 0, 0, 2, 1, 1),
    ]


def test_production_items_are_late_from_the_day_after_the_planned_end(spark, make):
    items = table(
        "manufacturing_order manufacturing_order_item total_quantity goods_receipt_qty actual_delivery_date",
        ("1", "a", "8", "6", to_erp_date("2026-07-01")),
        ("1", "b", "0", "1", to_erp_date("2026-07-02")),
        ("1", "c", "4", "0", None),
        ("gone", "a", "1", "1", None),
        entity_set="production_item",
    )
    orders_df = make(
        PRODUCTION_ORDERS, table("production_order planned_end_date", ("1", AS_OF))
    )
    conformed_df = conform_production_items(
        make_raw_df(spark, extracts.RAW_PLANT_ORDERS, items), orders_df
    )
    assert rows(
        conformed_df,
        "order_item",
        "yield_rate_pct",
        "schedule_variance_days",
        "is_late",
    ) == [("a", 75, 0, False), ("b", 0, 1, True), ("c", 0, None, False)]
    assert rows(plants.schedule_adherence(conformed_df)) == [
        (None, None, 3, 1, 0, 1, 4, 25, 0.5)
    ]


def test_budget_retains_invalid_periods_and_matches_currency_case_insensitively(
    spark, rates
):
    csv_lines = [
        "header",
        "C,,,,2025-02,1.2525,eur,,",
        "C,,,,2025-13,160,GBP,,",
        "C,,,,2025-02,n/a,USD,,",
        ",,,,2025-02,1,USD,,",
    ]
    landing_lines = table(
        "line_number line_text",
        *enumerate(csv_lines, start=1),
        file_path="budget/a.csv",
    )
    conformed_df = conform_budget(
        BUDGET_FEED.records(
            make_raw_df(spark, extracts.RAW_LANDING_LINES, landing_lines)
        ),
        rates,
    )
    assert rows(
        conformed_df.selectExpr(
            "record_id", "fiscal_month", "double(budget_amount_usd)"
        )
    ) == [(2, 2, 2.51), (3, None, 2), (4, 2, None)]


def test_key_audit_accounts_for_every_row(spark):
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 2, 1)
    headers = table(
        "record_id purchase_order landed_at",
        (1, "stale", later),
        (2, "stale", earlier),
        (2, "stale", earlier),
        (3, "", earlier),
        (4, "", later),
        (5, None, later),
    )
    audit_df = audit_keys(
        make_raw_df(spark, extracts.RAW_PO_HEADERS, headers), extracts.PO_HEADER
    )
    assert rows(audit_df) == [(6, 1, 1, 2, 2, 1)]


def test_stock_ledger_balances_and_snapshot_reconciliation(make):
    movements = table(
        "material_number movement_direction quantity posting_date",
        ("A", "INBOUND", 5, day(-10)),
        ("A", "OUTBOUND", 2, day(-10)),
        ("A", "TRANSFER", 9, day(-7)),
        ("A", "OUTBOUND", 3, day(-4)),
        ("B", "INBOUND", 1, None),
        ("C", "INBOUND", 2, None),
        plant="P",
    )
    movements_df = make(MATERIAL_DOCUMENTS, movements)
    ledger_df = ledgers.run_stock_ledger(movements_df, AS_OF)
    assert rows(
        ledger_df, "posting_date", "closing_qty", "is_stockout", "days_held"
    ) == [(day(-10), 3, False, 6), (day(-4), 0, True, 4)]
    snapshot_df = make(
        INVENTORY,
        table(
            "material_number total_stock_qty",
            ("A", None),
            ("B", 4),
            ("D", 0),
            plant="P",
        ),
    )
    assert rows(
        ledgers.reconcile_stock(snapshot_df, movements_df),
        "material_number",
        "difference_qty",
        "reconciliation_status",
    ) == [
        ("A", 0, "MATCHED"),
        ("B", 3, "DIFFERENT"),
        ("C", -2, "NO SNAPSHOT"),
        ("D", 0, "NO MOVEMENTS"),
    ]


def test_consolidation_uses_lowest_price_and_breaks_ties_by_vendor_id(make, rates):
    items = table(
        "material_number vendor_id order_qty net_amount currency",
        ("M", "b", 2, 4, "USD"),
        ("M", "a", 3, 3, "EUR"),
        ("M", "c", 5, 50, "USD"),
        ("M", "d", -1, -1, "USD"),
        ("N", "a", 1, 1, "USD"),
        net_price=1,
    )
    assert rows(
        sourcing.price_at_cheapest_vendor(make(PURCHASE_ORDERS, items), rates)
    ) == [("M", 3, 10, 60, "a", 2, 20)]


def test_recommended_actions_use_annual_consumption_and_reorder_point(make):
    positions = table(
        "material_number total_stock_qty available_qty stockout_risk",
        ("urgent", 0, 0, "CRITICAL"),
        ("urgent", 13, 13, "LOW"),
        ("enough", 14, 14, "CRITICAL"),
        ("short", 1, 1, "HIGH"),
        ("surplus", 1, 1, "LOW"),
        ("dead", None, 0, "LOW"),
        plant="P",
    )
    goods_issues = table(
        "material_number movement_type posting_date",
        ("urgent", "201", day(-365)),
        ("urgent", "551", day(-9)),
        ("enough", "261", day(-1)),
        ("short", "601", day(-365)),
        ("surplus", "201", day(0)),
        ("dead", "201", day(-366)),
        plant="P",
        quantity=365,
    )
    actions_df = replenishment.recommend_actions(
        make(INVENTORY, positions),
        make(MATERIAL_DOCUMENTS, goods_issues),
        make(LOGISTICS_RATES),
        AS_OF,
    )
    assert rows(
        actions_df,
        "material_number",
        "reorder_point",
        "action_type",
        "recommended_action",
    ) == [
        ("dead", 0, "REVIEW_OBSOLETE", "Review: No movement for 1+ year"),
        ("enough", 14, "MONITOR", "Urgent: Material at critical stock level"),
        ("short", 14, "MONITOR", "High: Below reorder point"),
        ("surplus", 0, "REDUCE_STOCK", "Monitor: Status OK"),
        ("urgent", 14, "URGENT_REPLENISH", "Urgent: Material at critical stock level"),
    ]


def test_stock_projection_nets_daily_supply_and_demand_and_reports_first_shortage(make):
    stock_key = {"material_number": "M", "plant": "P"}
    items = table(
        "po_item delivery_status order_qty scheduled_delivery_date",
        ("a", "OVERDUE", 5, day(-9)),
        ("b", "PENDING", 20, day(8)),
        ("c", "COMPLETED", 9, day(1)),
        ("d", "PENDING", 9, None),
        po_number="1",
        **stock_key,
    )
    projection_df = replenishment.project_stock(
        make(PURCHASE_ORDERS, items),
        make(
            MATERIAL_DOCUMENTS,
            table(
                "movement_type quantity",
                ("101", 4),
                ("122", 1),
                po_number="1",
                po_item="a",
            ),
        ),
        make(
            PLANNED_ORDERS,
            table(
                "open_quantity planned_start_date",
                (5, day(0)),
                (1, day(3)),
                (-7, day(2)),
                **stock_key,
            ),
        ),
        make(INVENTORY, table("available_qty", (1,), (2,), **stock_key)),
        AS_OF,
    )
    assert rows(projection_df.drop(*stock_key)) == [
        (day(0), 3, 2, 5, 0, day(3)),
        (day(3), 3, 0, 1, -1, day(3)),
        (day(8), 3, 20, 0, 19, day(3)),
    ]


def test_coverage_spans_contiguous_contracts_and_stops_at_a_gap(make):
    contracts = table(
        "vendor_id start_date end_date",
        ("adjoining", day(-50), day(10)),
        ("adjoining", day(-5), day(2)),
        ("adjoining", day(11), day(91)),
        ("gap", day(-90), day(-80)),
        ("gap", day(0), day(90)),
        ("gap", day(92), None),
        ("between", day(-9), day(-1)),
        ("between", day(1), None),
        ("lapsed", day(-9), day(-1)),
        ("open", day(-9), None),
        ("invalid", day(5), day(4)),
        ("invalid", None, None),
    )
    scorecard = table(
        "vendor_id", *{(contract["vendor_id"],) for contract in contracts}
    )
    monthly_spend = table(
        "spend_month spend_year total_spend_usd",
        (date(2025, 6, 1), 2025, 1),
        (date(2025, 7, 1), 2025, 2),
        (date(2026, 6, 1), 2026, 4),
        (AS_OF, 2026, 8),
        vendor_id="lapsed",
    )
    ranked_df = renewals.rank_renewals(
        make(VENDOR_SCORECARD, scorecard),
        make(CONTRACTS, contracts),
        make(SPEND_ANALYTICS, monthly_spend),
        AS_OF,
    )
    assert rows(
        ranked_df,
        "vendor_id",
        "covered_until",
        "renewal_status",
        "recent_spend_usd",
        "renewal_rank",
    ) == [
        ("adjoining", day(91), "COVERED", 0, None),
        ("between", None, "UNCOVERED", 0, 2),
        ("gap", day(90), "EXPIRING", 0, 3),
        ("lapsed", None, "UNCOVERED", 6, 1),
        ("open", date.max, "COVERED", 0, None),
    ]
