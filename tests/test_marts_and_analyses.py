"""Boundary tests for business rules, using small hand-written silver datasets."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.analysis import fulfilment, ledgers, sourcing
from tallyhouse.gold import budget, scorecard, spend, vendor_metrics
from tallyhouse.gold.cycle_time import build_po_cycle_time
from tallyhouse.gold.inventory_health import INVENTORY_HEALTH
from tallyhouse.reports.spend import material_group_spend
from tallyhouse.reports.stock import stock_risk
from tallyhouse.silver.finance import BUDGET, JOURNAL_ENTRIES, USD_RATES
from tallyhouse.silver.movements import MATERIAL_DOCUMENTS
from tallyhouse.silver.purchasing import PURCHASE_ORDERS
from tallyhouse.silver.vendors import CONTRACTS, VENDORS
from tallyhouse.sources.extracts import RAW_JOURNAL
from tests.support import AS_OF, collect_as_dict, make_raw_df, rows


def test_pareto_ties_share_a_rank_and_exactly_80_percent_is_top_tier(make):
    totals = {"a": 0.28, "b": 0.28, "c": 0.14, "d": None, "e": None}
    mart_df = make(
        spend.SPEND_ANALYTICS,
        [
            {"vendor_id": vendor, "total_spend_usd": total}
            for vendor, total in totals.items()
        ],
    )
    assert rows(
        spend.build_spend_pareto(mart_df),
        "vendor_id",
        "spend_rank",
        "cumulative_spend_pct",
        "spend_tier",
    ) == [
        ("a", 1, 40.0, "TOP 80%"),
        ("b", 1, 80.0, "TOP 80%"),
        ("c", 3, 100.0, "TAIL SPEND"),
        ("d", 4, 100.0, "TAIL SPEND"),
        ("e", 4, 100.0, "TAIL SPEND"),
    ]


def test_spend_percentages_when_total_nets_to_zero(make):
    mart_df = make(
        spend.SPEND_ANALYTICS,
        [
            {"vendor_id": vendor, "material_group": vendor, "total_spend_usd": total}
            for vendor, total in (("a", 5), ("b", -5))
        ],
    )
    assert (
        rows(spend.build_spend_pareto(mart_df), "spend_pct_of_total", "spend_tier")
        == [(None, "TAIL SPEND")] * 2
    )
    assert collect_as_dict(
        material_group_spend(mart_df), "material_group", "percentage_of_total"
    ) == {"a": 0, "b": 0}


def test_cycle_time_percentiles_interpolate_and_rating_uses_rounded_days(make):
    cycle_days_by_vendor = {
        "spread": [-2, 8, 15, 31],
        "barely fast": [7] * 20 + [8],
        "barely standard": [7] * 19 + [8],
        "undated": [None],
    }
    orders_df = make(
        PURCHASE_ORDERS,
        [
            {
                "vendor_id": vendor,
                "po_number": str(days % 2 if days else 0),
                "po_to_scheduled_days": days,
            }
            for vendor, cycle_days in cycle_days_by_vendor.items()
            for days in cycle_days
        ],
    )
    mart_df = build_po_cycle_time(orders_df, make(VENDORS))
    assert rows(
        mart_df,
        "vendor_name",
        "po_count",
        "median_cycle_days",
        "p90_cycle_days",
        "cycle_time_rating",
    ) == [
        ("barely fast", 2, 7.0, 7.0, "FAST"),
        ("barely standard", 2, 7.0, 7.0, "STANDARD"),
        ("spread", 2, 11.5, pytest.approx(26.2), "STANDARD"),
    ]


def test_missing_rates_score_as_neutral_but_zero_rates_do_not(make):
    carrier_counts = {"idle": 0, "poor": 0, "star": 9}
    vendors_df = make(
        vendor_metrics.SOURCED_VENDORS,
        [
            {"vendor_id": vendor, "carrier_options": count}
            for vendor, count in carrier_counts.items()
        ],
    )
    deliveries = [
        {
            "vendor_id": vendor,
            "on_time_delivery_pct": rate,
            "invoice_accuracy_pct": rate,
        }
        for vendor, rate in (("poor", 0.0), ("star", 100.0))
    ]
    quality = [
        {
            "vendor_id": "poor",
            "lot_acceptance_rate_pct": 0.0,
            "avg_defect_rate_pct": 3.0,
        }
    ]
    scorecard_df = scorecard.build_vendor_scorecard(
        vendors_df,
        make(vendor_metrics.VENDOR_DELIVERIES, deliveries),
        make(vendor_metrics.VENDOR_QUALITY, quality),
    )
    assert rows(
        scorecard_df, "vendor_id", "on_time_delivery_pct", "vendor_score", "vendor_tier"
    ) == [
        ("idle", 0.0, 52.5, "APPROVED"),
        ("poor", 0.0, 0.0, "UNDER REVIEW"),
        ("star", 100.0, 87.5, "STRATEGIC"),
    ]


def test_budget_status_and_utilization_band_boundaries(make):
    expected = [
        (0, "NO ACTUALS YET", "NO ACTUALS YET"),
        (49, "ON TRACK", "SIGNIFICANTLY UNDER"),
        (50, "ON TRACK", "UNDER BUDGET"),
        (80, "SIGNIFICANTLY UNDER", "ON TRACK"),
        (110, "SIGNIFICANTLY UNDER", "ON TRACK"),
        (Decimal("110.01"), "OVER BUDGET", "OVER BUDGET"),
    ]
    budget_keys = [
        {
            "cost_center": str(actual),
            "gl_account": "1",
            "fiscal_year": 2025,
            "fiscal_month": 1,
        }
        for actual, _, _ in expected
    ]
    variance_df = budget.build_budget_vs_actuals(
        make(BUDGET, [{**key, "budget_amount_usd": 100} for key in budget_keys]),
        make(
            budget.PERIOD_ACTUALS,
            [
                {**key, "actual_amount_usd": key["cost_center"]}
                for key in budget_keys[1:]
            ],
        ),
    )
    assert (
        rows(variance_df, "actual_amount_usd", "budget_status", "utilization_band")
        == expected
    )


def test_stock_risk_filter_prevents_sql_injection(make):
    health_df = make(
        INVENTORY_HEALTH, [{"stockout_risk": "HIGH"}, {"stockout_risk": "LOW"}]
    )
    assert rows(stock_risk(health_df, "HIGH"), "risk_score") == [(3,)]
    assert stock_risk(health_df, "x' OR '1'='1").isEmpty()
    assert stock_risk(health_df, "stockout_risk").isEmpty()


def test_three_way_match_reports_the_first_discrepancy(spark, make):
    invoices_by_po = {
        "MATCHED": ("10", "102"),
        "PRICE VARIANCE": ("10", "102.01"),
        "OVERBILLED": ("11", "1"),
        "UNDERBILLED": ("9", "90"),
        "NO PRICE": ("10", "1"),
    }
    items = [
        {"po_number": po, "po_item": "1"} for po in (*invoices_by_po, "NOT INVOICED")
    ]
    orders = [
        {**item, "net_price": None if item["po_number"] == "NO PRICE" else 10}
        for item in items
    ]
    receipts = [
        {**item, "movement_type": movement_type, "quantity": quantity}
        for item in items
        for movement_type, quantity in (("101", 12), ("122", 2), ("103", 50))
    ]
    invoices = [
        {
            "accounting_document": po,
            "ledger_gl_line_item": "1",
            "purchase_order": po,
            "purchase_order_item": "1",
            "quantity": quantity,
            "amount": amount,
        }
        for po, (quantity, amount) in invoices_by_po.items()
    ]
    match_df = fulfilment.match_orders(
        make(PURCHASE_ORDERS, orders),
        make(MATERIAL_DOCUMENTS, receipts),
        make_raw_df(spark, RAW_JOURNAL, invoices),
    )
    assert collect_as_dict(match_df, "po_number", "match_status") == {
        item["po_number"]: item["po_number"] for item in items
    }


def test_duplicate_invoices_are_flagged_unless_credited(make):
    codes_by_po = {"once": "S", "thrice": "SSS", "corrected": "SSH", "unsigned": "S?"}
    line = {"po_item": "1", "amount_transaction_curr": 80, "amount_usd": 1}
    journal = [
        {**line, "po_number": po, "debit_credit": code}
        for po, codes in codes_by_po.items()
        for code in codes
    ]
    duplicates_df = fulfilment.find_repeated_invoices(make(JOURNAL_ENTRIES, journal))
    assert collect_as_dict(duplicates_df, "po_number", "at_risk_usd") == {"thrice": 2}


def test_otif_uses_net_quantity_received_by_due_date(make):
    movements_by_po = {
        "punctual": [("101", 10, 5), ("122", 11, 5)],
        "reversed": [("101", 8, 5), ("102", 9, 1)],
        "late": [("101", 13, 5)],
        "never": [],
    }
    base_order = {
        "po_item": "1",
        "order_qty": 5,
        "scheduled_delivery_date": date(2026, 3, 10),
    }
    orders_df = make(
        PURCHASE_ORDERS,
        [{**base_order, "po_number": po, "vendor_id": po} for po in movements_by_po],
    )
    receipts = [
        {
            "po_number": po,
            "po_item": "1",
            "movement_type": movement_type,
            "posting_date": date(2026, 3, day),
            "quantity": quantity,
        }
        for po, movements in movements_by_po.items()
        for movement_type, day, quantity in movements
    ]
    otif_df = fulfilment.measure_on_time_in_full(
        orders_df, make(MATERIAL_DOCUMENTS, receipts), AS_OF
    )
    assert rows(otif_df, "vendor_id", "otif_items", "avg_delay_days") == [
        ("late", 0, 3.0),
        ("never", 0, None),
        ("punctual", 1, 0.0),
        ("reversed", 0, -2.0),
    ]


def test_contract_coverage_with_nested_inverted_and_open_ended_periods(make):
    def jan_date(day):
        return day and date(2025, 1, day)

    periods = [(2, 6), (3, 4), (9, 7), (None, 31), (11, None)]
    contracts_df = make(
        CONTRACTS,
        [
            {"vendor_id": "V", "start_date": jan_date(start), "end_date": jan_date(end)}
            for start, end in periods
        ],
    )
    orders_df = make(
        PURCHASE_ORDERS,
        [
            {
                "vendor_id": "V",
                "po_date": jan_date(n),
                "currency": "USD",
                "net_amount": 2**n,
            }
            for n in range(1, 13)
        ],
    )
    off_contract_df = sourcing.find_off_contract_spend(
        orders_df, contracts_df, make(USD_RATES, [{}])
    )
    assert rows(off_contract_df, "line_items", "off_contract_usd") == [
        (12, sum(2**n for n in (1, 7, 8, 9, 10)))
    ]


def test_credit_clears_over_budget_flag_and_ytd_actuals_reset_each_year(make):
    postings = [
        (date(2025, 1, 1), 100),
        (date(2025, 1, 1), 0.01),
        (date(2025, 2, 1), None),
        (date(2025, 3, 1), -0.01),
        (date(2026, 1, 1), 7),
    ]
    journal = [
        {
            "cost_center": "C",
            "line_item": str(i),
            "posting_date": posting_date,
            "signed_amount_usd": amount,
        }
        for i, (posting_date, amount) in enumerate(postings)
    ]
    budget_df = make(
        BUDGET, [{"cost_center": "C", "fiscal_year": 2025, "budget_amount_usd": 50}] * 2
    )
    burn_down_df = ledgers.burn_down_budget(make(JOURNAL_ENTRIES, journal), budget_df)
    assert list(
        collect_as_dict(burn_down_df, "line_item", "is_over_budget").values()
    ) == [False, True, True, False, None]
    assert collect_as_dict(burn_down_df, "line_item", "ytd_actual_usd")["4"] == 7
