"""Tests for row filtering and ordering in dashboard and recurring reports, using hand-calculated results."""

from datetime import date

from tallyhouse.analysis.hierarchies import spend_per_family
from tallyhouse.gold.manufacturing import MANUFACTURING_ANALYTICS
from tallyhouse.gold.scorecard import VENDOR_SCORECARD
from tallyhouse.gold.spend import SPEND_ANALYTICS, SPEND_PARETO
from tallyhouse.reports import plants, spend, vendors
from tallyhouse.silver.inspections import INSPECTION_LOTS
from tallyhouse.silver.sales import SALES_ORDERS
from tallyhouse.silver.vendors import INFO_RECORDS, VENDORS
from tallyhouse.sources.extracts import RAW_VENDORS
from tests.support import AS_OF, make_raw_df, rows, table


def test_production_reports_default_missing_quality_to_zero_and_filter_supply_gaps(
    make,
):
    materials = table(
        "material_number supply_demand_status avg_defect_rate_pct avg_quality_score",
        ("a", "SUPPLY GAP", None, None),
        ("b", "PARTIAL COVERAGE", 2, 80),
        ("c", "SUPPLY ADEQUATE", 0, None),
    )
    mart_df = make(MANUFACTURING_ANALYTICS, materials)
    assert rows(
        plants.production_metrics(mart_df),
        "material_number",
        "avg_defect_rate_pct",
        "avg_quality_score",
    ) == [("a", 0, 0), ("b", 2, 80), ("c", 0, 0)]
    assert rows(plants.uncovered_demand(mart_df), "material_number") == [("a",)]


def test_demand_signal_excludes_rejected_items(make):
    items = table(
        "currency is_active_order requested_qty confirmed_qty item_net_amount open_demand_qty fulfillment_rate_pct",
        ("EUR", True, 10, 5, 100, 5, 50),
        ("EUR", True, 2, None, 20, 2, 0),
        ("EUR", False, 99, 99, 99, 0, 100),
        ("USD", True, 1, 1, None, 0, 100),
        sales_order="1",
    )
    demand_df = plants.demand_signal(make(SALES_ORDERS, items))
    assert rows(
        demand_df.drop(
            "order_year", "order_month", "material_group", "sales_org", "plant"
        )
    ) == [("EUR", 1, 2, 12, 5, 120, 7, 25), ("USD", 1, 1, 1, 1, None, 0, 100)]


def test_pareto_reports_exclude_non_positive_spend_and_count_distinct_vendors(make):
    ranked_vendors = table(
        "vendor_id spend_rank spend_tier total_spend_usd avg_on_time_delivery_pct",
        ("a", 1, "TOP 80%", 45, 100),
        ("a", 2, "TOP 80%", 30, 50),
        ("b", 3, "TAIL SPEND", 25, 10),
        ("c", 4, "TAIL SPEND", 0, 90),
        ("d", 5, "TAIL SPEND", -5, 90),
    )
    pareto_df = make(SPEND_PARETO, ranked_vendors)
    assert rows(spend.pareto_curve(pareto_df), "spend_rank") == [(1,), (2,), (3,)]
    assert rows(spend.pareto_tiers(pareto_df)) == [
        ("TAIL SPEND", 1, 25, 10, 25),
        ("TOP 80%", 1, 75, 75, 75),
    ]


def test_overdue_vendor_metrics_include_non_overdue_orders(make):
    spend_rows = table(
        "vendor_name overdue_items po_count on_time_delivery_pct",
        ("a", 1, 2, 20),
        ("a", 0, 3, 100),
        ("b", 0, 9, 0),
    )
    overdue_df = vendors.vendors_with_overdue_items(make(SPEND_ANALYTICS, spend_rows))
    assert rows(overdue_df.drop("vendor_country", "vendor_category")) == [
        ("a", 1, 5, 60)
    ]


def test_vendor_scores_share_rank_on_ties_and_include_ytd_spend(make):
    scores_df = make(
        VENDOR_SCORECARD,
        table("vendor_id vendor_score", ("a", 70), ("b", 70), ("c", 40)),
    )
    spend_rows = table(
        "vendor_id spend_year total_spend_usd line_item_count",
        ("a", 2026, 10, 1),
        ("a", 2026, 5, 2),
        ("b", 2025, 99, 9),
        ("unscored", 2026, 7, 1),
    )
    report_df = vendors.scores_beside_spend(
        scores_df, make(SPEND_ANALYTICS, spend_rows), AS_OF
    )
    assert rows(
        report_df,
        "vendor_id",
        "score_rank",
        "is_low_performer",
        "ytd_spend_usd",
        "ytd_line_items",
    ) == [("a", 1, False, 15, 3), ("b", 1, False, None, 0), ("c", 3, True, None, 0)]


def test_vendor_segments_sort_null_contract_values_last_and_break_ties_by_country(make):
    vendor_rows = table(
        "country planned_delivery_days total_contract_value",
        ("IN", 4, 6),
        ("IN", 7, 4),
        ("DE", None, 10),
        ("AT", 1, None),
        ("US", 1, 1),
    )
    report_df = vendors.vendor_segments(make(VENDORS, vendor_rows), size=3)
    assert rows(
        report_df,
        "list_position",
        "country",
        "vendor_count",
        "avg_lead_time_days",
        "total_contract_value",
    ) == [(1, "DE", 1, None, 10), (2, "IN", 2, 5.5, 10), (3, "US", 1, 1, 1)]


def test_defect_hotspots_exclude_null_vendors_and_break_ties_by_vendor_id(make):
    lots = table(
        "vendor_id defect_rate_pct is_accepted",
        ("b", 2, True),
        ("b", 8, False),
        ("a", 5, True),
        (None, 99, False),
    )
    report_df = vendors.defect_hotspots(make(INSPECTION_LOTS, lots))
    assert rows(
        report_df,
        "list_position",
        "vendor_id",
        "rejected_lots",
        "acceptance_rate_pct",
        "avg_defect_rate",
    ) == [(1, "a", 0, 100, 5), (2, "b", 1, 50, 5)]


def test_blank_materials_count_as_info_records_but_not_as_covered_materials(make):
    info_records = table(
        "vendor_id material_number is_active availability_end",
        ("b", "m", True, date.max),
        ("b", "m", False, date(2025, 1, 1)),
        ("b", "", True, None),
        ("a", "m", True, None),
    )
    report_df = vendors.widest_offers(make(INFO_RECORDS, info_records), size=1)
    assert rows(
        report_df,
        "vendor_id",
        "info_records",
        "materials_covered",
        "active_records",
        "latest_availability",
    ) == [("b", 3, 1, 2, date.max)]


def test_spend_is_aggregated_across_transitively_related_vendors(spark, make):
    suppliers = table(
        "supplier_id vat_registration corporate_group",
        ("1", "de1", None),
        ("2", " DE1 ", "g"),
        ("3", "", "G"),
        ("4", "", None),
        entity_set="supplier",
    )
    spend_rows = table(
        "vendor_id total_spend_usd line_item_count",
        ("2", 4, 1),
        ("2", 4, 1),
        ("3", 5, 3),
        ("4", 1, 1),
        ("9", 2, 1),
    )
    assert rows(
        spend_per_family(
            make_raw_df(spark, RAW_VENDORS, suppliers),
            make(SPEND_ANALYTICS, spend_rows),
        )
    ) == [("1", 2, 5, 13, 8), ("4", 1, 1, 1, 1), ("9", 1, 1, 2, 2)]
