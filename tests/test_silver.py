"""Test silver-layer transformations with small, hand-written datasets."""

import json
from datetime import date
from decimal import Decimal

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import (
    finance,
    inspections,
    inventory,
    logistics,
    maintenance,
    movements,
    production,
    sales,
)
from tallyhouse.silver.purchasing import PURCHASE_ORDERS, conform_purchase_orders
from tallyhouse.silver.vendors import (
    conform_contracts,
    conform_info_records,
    conform_vendors,
)
from tallyhouse.sources import extracts, feeds
from tests.support import (
    AS_OF,
    collect_as_dict,
    to_erp_date,
    make_raw_df,
    rows,
    write_source,
)


def parse_as_json_lines(spark, feed, records):
    lines = [
        {"file_path": f"{feed.folder}/a.json", "line_text": json.dumps(record)}
        for record in records
    ]
    return feed.records(make_raw_df(spark, extracts.RAW_LANDING_LINES, lines))


def test_delivery_status_depends_on_delivery_flag_schedule_and_as_of_date(spark):
    headers = [
        {"purchase_order": "1", "supplier_id": ""},
        {"purchase_order": "2", "supplier_id": "V"},
        {"purchase_order": "2", "supplier_id": None},
    ]
    delivery_flags = {
        "done": True,
        "unsure": None,
        "yesterday": False,
        "today": False,
        "unscheduled": False,
    }
    items = [
        {
            "purchase_order": order,
            "purchase_order_item": item,
            "is_completely_delivered": is_delivered,
        }
        for order in "123"
        for item, is_delivered in delivery_flags.items()
    ]
    due_dates = {
        "done": "2026-01-01",
        "unsure": "2026-01-01",
        "yesterday": "2026-06-30",
        "today": "2026-07-01",
    }
    schedule_lines = [
        {
            "purchasing_document": "1",
            "purchasing_document_item": item,
            "delivery_date": to_erp_date(due_date),
        }
        for item, due_date in due_dates.items()
    ]
    raw_dfs = (
        make_raw_df(spark, extracts.RAW_PO_HEADERS, headers),
        make_raw_df(spark, extracts.RAW_PO_ITEMS, items),
        make_raw_df(spark, extracts.RAW_PO_SCHEDULE_LINES, schedule_lines),
    )
    expected = {
        "done": "COMPLETED",
        "unsure": "UNKNOWN",
        "yesterday": "OVERDUE",
        "today": "PENDING",
        "unscheduled": "PENDING",
    }
    assert (
        collect_as_dict(
            conform_purchase_orders(*raw_dfs, AS_OF), "po_item", "delivery_status"
        )
        == expected
    )
    next_day_df = conform_purchase_orders(*raw_dfs, date(2026, 7, 2))
    assert collect_as_dict(next_day_df, "po_item", "delivery_status") == expected | {
        "today": "OVERDUE"
    }


def test_vendor_source_precedence_applies_per_field(spark):
    records = [
        {
            "entity_set": "supplier",
            "supplier_id": "1",
            "supplier_full_name": "",
            "is_deleted": True,
        },
        {
            "entity_set": "vendor_master",
            "supplier_id": "1",
            "vendor_name": "Master",
            "city": "Pune",
        },
        {
            "entity_set": "company",
            "supplier_id": "1",
            "company_code": "A",
            "currency": "old",
        },
        {
            "entity_set": "company",
            "supplier_id": "1",
            "company_code": "A",
            "currency": "EUR",
        },
        {
            "entity_set": "company",
            "supplier_id": "1",
            "company_code": "B",
            "currency": "SAR",
        },
        {
            "entity_set": "vendor_master",
            "supplier_id": "2",
            "vendor_name": "Only here",
            "currency": "INR",
        },
        {
            "entity_set": "company",
            "supplier_id": "2",
            "company_code": None,
            "currency": "USD",
        },
        {"entity_set": "company", "supplier_id": "2", "company_code": "A"},
        {"entity_set": "address", "supplier_id": "3", "city": "Nowhere"},
        {"entity_set": "contract", "contract_id": "C", "supplier_id": "1"},
        {"entity_set": "contract", "contract_id": "C", "supplier_id": "2"},
    ]
    raw_df = make_raw_df(spark, extracts.RAW_VENDORS, records)
    columns = (
        "vendor_id",
        "vendor_name",
        "city",
        "currency",
        "company_code",
        "is_active",
        "contract_count",
    )
    assert rows(conform_vendors(raw_df, conform_contracts(raw_df)), *columns) == [
        ("1", "", "Pune", "EUR", "A", False, None),
        ("2", "Only here", None, "INR", None, True, 1),
    ]


def test_older_version_does_not_restore_deleted_info_record(spark):
    records = [
        {"purchasing_info_record": "gone", "is_deleted": True, "record_id": 99},
        {"purchasing_info_record": "gone", "is_deleted": False},
        {
            "purchasing_info_record": "ended",
            "availability_end_date": to_erp_date("2026-06-30"),
        },
        {
            "purchasing_info_record": "last day",
            "availability_end_date": to_erp_date("2026-07-01"),
        },
        {"purchasing_info_record": "open", "availability_end_date": "soon"},
    ]
    raw_df = make_raw_df(
        spark,
        extracts.RAW_VENDORS,
        [{"entity_set": "info_record", **record} for record in records],
    )
    active_flags = collect_as_dict(
        conform_info_records(raw_df, AS_OF), "info_record", "is_active"
    )
    assert active_flags == {"ended": False, "last day": True, "open": True}


def test_fx_rates_skip_invalid_quotes_and_journal_amounts_are_signed(spark):
    quotes = [
        {"base_currency": "USD", "target_currency": "EUR", "exchange_rate": float(rate)}
        for rate in ("0.5", "0.8", "inf", "nan", "0")
    ]
    quotes.append(
        {"base_currency": "EUR", "target_currency": "INR", "exchange_rate": 90.0}
    )
    rates_df = finance.warehouse_rates(
        make_raw_df(spark, extracts.RAW_FX_RATES, quotes)
    )
    assert rows(rates_df) == [(None, 0.8, None)]

    base_line = {
        "accounting_document": "1",
        "amount": "8",
        "transaction_currency": "eur",
    }
    lines = [
        {**base_line, "ledger_gl_line_item": code, "debit_credit_code": code}
        for code in "SHh"
    ]
    journal_df = finance.conform_journal_entries(
        make_raw_df(spark, extracts.RAW_JOURNAL, lines), rates_df
    )
    assert rows(
        journal_df, "line_item", "signed_amount_transaction", "signed_amount_usd"
    ) == [("H", -8, -10), ("S", 8, 10), ("h", 8, 0)]


def test_material_document_key_includes_year(spark):
    base_item = {
        "entity_set": "doc_item",
        "material_document": "1",
        "material_document_item": "1",
    }
    records = [
        {
            "entity_set": "doc_header",
            "material_document": "1",
            "material_document_year": "2025",
            "posting_date": to_erp_date("2025-03-01"),
        },
        {**base_item, "material_document_year": "2025", "goods_movement_type": "102"},
        {**base_item, "material_document_year": "2026", "goods_movement_type": "105"},
        {**base_item, "material_document_year": "2024", "goods_movement_type": "101"},
        {**base_item, "material_document_year": "2024", "is_cancelled": True},
    ]
    conformed_df = movements.conform_material_documents(
        make_raw_df(spark, extracts.RAW_MATERIALS, records)
    )
    assert rows(conformed_df, "doc_year", "movement_direction", "posting_date") == [
        ("2025", "OUTBOUND", date(2025, 3, 1)),
        ("2026", "OTHER", None),
    ]


def test_material_extract_is_classified_by_content(spark):
    def classify(*records):
        return (
            movements.classify_material_source(
                make_raw_df(spark, extracts.RAW_MATERIALS, records)
            )
            .first()
            .content
        )

    assert classify({"material": "M"}, {"material_document": "1"}) == "DOCUMENT DATA"
    assert classify({"material": "M"}) == "MASTER DATA"
    assert classify() == "UNKNOWN"


def test_stockout_risk_compares_exact_decimals(spark):
    available_and_blocked_qty = {
        "none": ("0", "5"),
        "fifth": ("0.3", "1.2"),
        "more": ("0.301", "1.2"),
        "half": ("1", "1"),
        "most": ("1", "n/a"),
    }
    records = [
        {
            "entity_set": "stock",
            "material": material,
            "plant": "P",
            "inventory_stock_type": stock_type,
            "quantity": qty,
        }
        for material, quantities in available_and_blocked_qty.items()
        for stock_type, qty in zip(("01", "03"), quantities, strict=True)
    ]
    inventory_df = inventory.conform_inventory(
        make_raw_df(spark, extracts.RAW_MATERIALS, records), AS_OF
    )
    expected = {
        "none": "CRITICAL",
        "fifth": "HIGH",
        "more": "MEDIUM",
        "half": "MEDIUM",
        "most": "LOW",
    }
    assert collect_as_dict(inventory_df, "material_number", "stockout_risk") == expected


def test_quality_grade_requires_usage_decision(spark):
    grades = {
        "90": "EXCELLENT",
        "89.9": "GOOD",
        "75": "GOOD",
        "50": "ACCEPTABLE",
        "0.1": "POOR",
        "0": "NOT SCORED",
        "": "NOT SCORED",
    }
    records = [
        {"entity_set": "lot", "inspection_lot": lot} for lot in (*grades, "undecided")
    ]
    records += [
        {"entity_set": "decision", "inspection_lot": score, "quality_score": score}
        for score in grades
    ]
    lots_df = inspections.conform_inspection_lots(
        make_raw_df(spark, extracts.RAW_INSPECTIONS, records)
    )
    assert collect_as_dict(lots_df, "inspection_lot", "quality_grade") == grades | {
        "undecided": None
    }


def test_production_status_uses_highest_precedence_flag(spark):
    flags_by_order = {
        "finished": {"order_is_released": "X", "order_is_technically_completed": "X"},
        "running": {
            "order_is_released": "X",
            "order_is_created": "X",
            "order_is_closed": "x",
        },
        "unmarked": {},
        "deleted": {"order_is_marked_for_deletion": "X"},
    }
    base_order = {
        "entity_set": "production",
        "planned_end_date": to_erp_date("2026-06-30"),
    }
    records = [
        {**base_order, "manufacturing_order": order_id, **flags}
        for order_id, flags in flags_by_order.items()
    ]
    orders_df = production.conform_production_orders(
        make_raw_df(spark, extracts.RAW_PLANT_ORDERS, records), AS_OF
    )
    assert rows(orders_df, "production_order", "order_status", "is_overdue") == [
        ("finished", "TECO", False),
        ("running", "RELEASED", True),
        ("unmarked", "UNKNOWN", True),
    ]


def test_schedule_lines_join_by_item_and_orders_without_items_are_retained(spark):
    base_line = {
        "entity_set": "schedule_line",
        "sales_order": "1",
        "sales_order_item": "a",
        "delivered_quantity": "2",
    }
    records = [
        {"entity_set": "header", "sales_order": "1"},
        {"entity_set": "header", "sales_order": "empty"},
        {"entity_set": "item", "sales_order": "empty", "sales_order_item": None},
        {"entity_set": "item", "sales_order": "orphan", "sales_order_item": "a"},
        {
            "entity_set": "item",
            "sales_order": "1",
            "sales_order_item": "a",
            "requested_quantity": "8",
        },
        {
            "entity_set": "item",
            "sales_order": "1",
            "sales_order_item": "b",
            "rejection_reason": "Z",
        },
        {**base_line, "schedule_line": "1"},
        {**base_line, "schedule_line": "2"},
    ]
    orders_df = sales.conform_sales_orders(
        make_raw_df(spark, extracts.RAW_SALES, records)
    )
    assert rows(
        orders_df,
        "sales_order",
        "sales_order_item",
        "delivered_qty",
        "is_active_order",
        "fulfillment_rate_pct",
    ) == [
        ("1", "a", 4, True, None),
        ("1", "b", None, False, 0.0),
        ("empty", None, None, None, None),
    ]


def test_deduplication_keeps_latest_quote_even_with_null_rate(spark):
    versions = [
        ("a", "2025-02-01", None),
        ("a", "2025-01-01", "5"),
        ("a", "later", "6"),
        ("b", None, "1"),
        ("b", None, "2.5"),
    ]
    quotes = [
        {"shipment_id": shipment, "run_date": run_date, "rate_usd": rate}
        for shipment, run_date, rate in versions
    ]
    rates_df = logistics.conform_logistics_rates(
        parse_as_json_lines(spark, feeds.LOGISTICS_FEED, quotes)
    )
    assert collect_as_dict(rates_df, "shipment_id", "rate_usd") == {
        "a": None,
        "b": Decimal("2.5"),
    }


def test_maintenance_status_is_parsed_from_system_status_text(spark):
    statuses = {
        "REL TECO": "TECO",
        "REL PCNF": "CONFIRMED",
        "CRTD CLSD": "CLOSED",
        "rel": "rel",
        "": "",
        None: "UNKNOWN",
    }
    records = [
        {"MaintenanceOrder": repr(text), "SystemStatusText": text} for text in statuses
    ]
    orders_df = maintenance.conform_maintenance_orders(
        parse_as_json_lines(spark, feeds.MAINTENANCE_ORDER_FEED, records)
    )
    assert collect_as_dict(orders_df, "system_status", "order_status") == statuses


def test_high_precision_numbers_are_preserved_and_unrepresentable_values_are_counted(
    spark, tmp_path
):
    quantities = {
        "fine": "1.2345678",
        "tiny": "0.0000004",
        "huge": "1234567890123456789",
    }
    unrepresentable = {"too fine": "1.00000000000001", "too huge": "9" * 21}
    stock_records = [
        {
            "entity_set": "stock",
            "material": material,
            "plant": "P",
            "inventory_stock_type": "01",
            "quantity": qty,
        }
        for material, qty in (quantities | unrepresentable).items()
    ]
    item = {
        "purchase_order": "1",
        "purchase_order_item": "1",
        "order_quantity": "9" * 15,
        "net_price_amount": "9" * 15,
    }
    header = {"purchase_order": "1", "supplier_id": "V"}
    warehouse = Warehouse(
        spark,
        write_source(
            tmp_path,
            material_records=stock_records,
            po_headers=[header],
            po_items=[item],
        ),
    )

    inventory_df = warehouse.refresh(inventory.INVENTORY).filter(
        "material_number NOT LIKE 'too%'"
    )
    expected = sorted(
        (material, float(qty), "LOW") for material, qty in quantities.items()
    )
    assert (
        rows(inventory_df, "material_number", "available_qty", "stockout_risk")
        == expected
    )
    assert set(
        rows(
            warehouse.storage("validation", "silver_inventory").read(), "unfit_numbers"
        )
    ) == {(2,)}

    assert rows(warehouse.refresh(PURCHASE_ORDERS), "net_amount") == [(None,)]
    metrics_df = warehouse.storage("validation", "silver_purchase_orders").read()
    assert rows(metrics_df, "unfit_numbers", "unfit_amounts") == [(0, 1)]
