"""Tests for parsing and loading landed files. All malformed lines are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.bronze.ingest import (
    bronze_budget_csv_ingest,
    bronze_json_ingest,
    load_landed_files,
)
from tallyhouse.bronze.promote import (
    landed_files_to_silver,
    promote_entity_folders,
    promote_landed_files,
)
from tallyhouse.bronze.split import bronze_entity_split
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.logistics import silver_logistics_rates
from tallyhouse.silver.maintenance import MAINTENANCE_ORDERS
from tallyhouse.sources.extracts import RAW_FX_RATES
from tallyhouse.sources.feeds import BUDGET_FEED, LOGISTICS_FEED
from tests.support import (
    collect_as_dict,
    counting_scans,
    make_raw_df,
    read_source,
    rows,
    run_crosscheck_sql,
    write_source,
)

HEADER = ",".join(BUDGET_FEED.fields)
QUOTED_LINE = '007,"Café ""East"", 2", a\\b ,"",2025-01,1.50,eur,,2100'
QUOTED_FIELDS = (
    "007",
    'Café "East", 2',
    " a\\b ",
    None,
    "2025-01",
    "1.50",
    "eur",
    None,
    "2100",
)


def parse(spark, feed, lines):
    return feed.parse(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )


def make_landing_rows(files):
    return [
        {"file_path": path, "line_number": line_number, "line_text": text}
        for path, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def write_landing_files(landing_dir, files):
    for relative_path, text in files.items():
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_text(text, encoding="utf-8")


def test_valid_json_line_contains_exactly_one_object(spark):
    valid_lines = [
        "{}",
        ' {"carrier":"x"} ',
        '{"other":[{"a":1}]}',
        '{"delivery_guaranteed":"yes"}',
        '{"carrier":7}\r',
    ]
    malformed_lines = [
        '{"carrier":"x',
        '{"carrier":"x"} junk',
        "{}{}",
        "{},{}",
        "{},",
        "{}]",
        "[{}]",
        "null",
        "12",
        '"text"',
        "{'carrier':'x'}",
        '{"rate_usd":NaN}',
        "<html>timeout</html>",
        "\t",
        '{},{"_end_of_line":""}] junk',
        '{"rate_usd":01}',
        "{1:2}",
    ]
    expected = (
        dict.fromkeys(valid_lines, "good")
        | dict.fromkeys(malformed_lines, "bad")
        | dict.fromkeys(["", "  "], "empty")
    )
    parsed_df = parse(spark, LOGISTICS_FEED, expected)
    assert collect_as_dict(parsed_df, "line_text", "line_kind") == expected
    assert parsed_df.filter("line_kind != 'good' AND carrier IS NOT NULL").isEmpty()


def test_json_values_are_decoded_and_invalid_boolean_does_not_affect_other_fields(
    spark,
):
    lines = [
        r'{"carrier":"Møll \"A\"\n","rate_usd":12345678.25,"delivery_guaranteed":true}',
        '{"delivery_guaranteed":"true","carrier":"b","rate_usd":null}',
        '{"Carrier":"c","rate_usd":" 1 ","delivery_guaranteed":false}',
    ]
    actual = rows(
        parse(spark, LOGISTICS_FEED, lines),
        "carrier",
        "rate_usd",
        "delivery_guaranteed",
    )
    assert actual == [
        (None, " 1 ", False),
        ('Møll "A"\n', "12345678.25", True),
        ("b", None, None),
    ]


def test_unquoted_json_numbers_keep_original_formatting(spark):
    line = r'{"carrier":"a \":7,","shipment_id":1.50,"other":[-1, 2],"rate_usd": 1e3 }'
    assert rows(
        parse(spark, LOGISTICS_FEED, [line]), "carrier", "shipment_id", "rate_usd"
    ) == [('a ":7,', "1.50", "1e3")]


def test_valid_csv_line_has_exactly_nine_fields(spark):
    expected = {
        QUOTED_LINE: "good",
        "," * 8: "good",
        "," * 7: "bad",
        "," * 9: "bad",
        'a,"b,,,,,,,': "bad",
        ',,,,,,,,"21': "bad",
        " ": "empty",
        "": "empty",
    }
    assert (
        collect_as_dict(parse(spark, BUDGET_FEED, expected), "line_text", "line_kind")
        == expected
    )
    assert rows(parse(spark, BUDGET_FEED, [QUOTED_LINE]), *BUDGET_FEED.fields) == [
        QUOTED_FIELDS
    ]


def test_very_wide_or_deeply_nested_lines_are_marked_bad_without_raising(spark):
    for feed, line in (
        (BUDGET_FEED, "x," * 30_000),
        (LOGISTICS_FEED, '{"carrier":' + "[" * 30_000),
    ):
        assert rows(parse(spark, feed, [line]), "line_kind") == [("bad",)]


def test_landed_files_are_loaded_from_nested_folders(spark, tmp_path):
    files = {
        "budget/2025/01/a.csv": f"{HEADER}\n{QUOTED_LINE}\ntoo,short\n",
        "logistics/a/b/deep +1.json": '{"carrier":"y"}\r\n{"carr',
        "logistics/top.json": '{"carrier":"x"}\n\n',
    }
    write_landing_files(tmp_path / "in", files)
    warehouse = Warehouse(
        spark, str(tmp_path), location=str(tmp_path / "out"), schema_prefix="nested_"
    )
    counts_df = load_landed_files(warehouse, str(tmp_path / "in"))
    assert rows(counts_df, "file_path", "good_lines", "bad_lines") == list(
        zip(files, (1, 1, 1), (1, 1, 0), strict=True)
    )
    assert rows(spark.table("nested_bronze.logistics"), "carrier") == [("x",), ("y",)]
    assert rows(spark.table("nested_bronze.budget"), *BUDGET_FEED.fields) == [
        QUOTED_FIELDS
    ]
    assert rows(spark.table("nested_bronze.budget_quarantine")) == [
        ("budget/2025/01/a.csv", "too,short")
    ]


def test_json_ingest_quarantines_malformed_lines_handles_unusual_paths_and_is_idempotent(
    spark, tmp_path
):
    unusual_paths = [
        "",
        "loose",
        "../up/x.json",
        "new feed/a+b %2F é😀*.json",
        "_hidden/.name",
        "котировки" * 40,
    ]
    files = {
        "logistics/2025/01/a.json": ['{"carrier":\n"x"}', '{"carrier":"x"}', "{", ""],
        "budget/b.csv": [HEADER],
    }
    source = write_source(
        tmp_path / "in",
        landing_lines=make_landing_rows(files | dict.fromkeys(unusual_paths, ["{}"])),
    )
    for _ in range(2):
        counts_df = bronze_json_ingest(
            spark, source, location=str(tmp_path / "out"), schema_prefix="json_"
        )
        assert collect_as_dict(counts_df, "file_path", "good_lines") == {
            "logistics/2025/01/a.json": 2
        } | dict.fromkeys(unusual_paths, 1)
        assert rows(spark.table("json_bronze.logistics"), "carrier") == [("x",), ("x",)]
        assert rows(spark.table("json_bronze.logistics_quarantine")) == [
            ("logistics/2025/01/a.json", "{")
        ]
        assert collect_as_dict(
            spark.table("json_bronze.unlisted"), "file_path", "line_text"
        ) == dict.fromkeys(unusual_paths, "{}")


def test_csv_ingest_stores_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    source = write_source(
        tmp_path / "in",
        landing_lines=make_landing_rows(
            {"budget/b.csv": [HEADER, QUOTED_LINE, " ", "a,b"]}
        ),
    )
    result_df = bronze_budget_csv_ingest(
        spark, source, location=str(tmp_path / "out"), schema_prefix="csv_"
    )
    assert rows(result_df, "line_number", "is_good", "cost_center") == [
        (2, True, "007"),
        (4, False, None),
    ]
    assert rows(spark.table("csv_bronze.budget"), *BUDGET_FEED.fields) == [
        QUOTED_FIELDS
    ]
    assert rows(spark.table("csv_bronze.budget_quarantine"), "line_text") == [("a,b",)]


def test_entity_split_selects_entity_columns_and_retains_unknown_entity_sets(
    spark, tmp_path
):
    records = [
        {
            "entity_set": "address",
            "supplier_id": "01",
            "city": "Oslo",
            "contract_id": "stray",
        },
        {"entity_set": "Address", "supplier_id": "02", "contract_id": "kept"},
        {"entity_set": "unknown", "supplier_id": "03"},
    ]
    source = write_source(tmp_path / "in", vendor_records=records)
    for _ in range(2):
        audit_df = bronze_entity_split(
            spark, source, location=str(tmp_path / "out"), schema_prefix="split_"
        )
        assert collect_as_dict(
            audit_df.filter("row_count > 0"), "entity_set", "size_rank"
        ) == {"address": 1, "Address": 1, "unknown": 1}
    output_file = next(
        Path(tmp_path).glob("out/bronze/vendor_records/*/entity=address/*.json")
    )
    assert set(json.loads(output_file.read_text())) == {
        "record_id",
        "landed_at",
        "supplier_id",
        "city",
    }
    assert rows(
        spark.table("split_bronze.vendor_records_address"), "supplier_id", "city"
    ) == [("01", "Oslo")]
    assert collect_as_dict(
        spark.table("split_bronze.vendor_records_unknown"), "supplier_id", "contract_id"
    ) == {"02": "kept", "03": None}


def test_promotion_to_silver_deduplicates_by_latest_path_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_order_lines(**statuses):
        return "\n".join(
            json.dumps({"MaintenanceOrder": key[0], "SystemStatusText": status})
            for key, status in statuses.items()
        )

    def land_and_promote(files):
        write_landing_files(tmp_path / "in", files)
        audit_df = promote_landed_files(warehouse, str(tmp_path / "in"), rates_df)
        return {name: metrics for name, *metrics in rows(audit_df)}

    options = {"location": str(tmp_path / "out"), "schema_prefix": "promoted_"}
    warehouse = Warehouse(spark, str(tmp_path / "in"), **options)
    rates_df = make_raw_df(
        spark,
        RAW_FX_RATES,
        [{"base_currency": "USD", "target_currency": "EUR", "exchange_rate": 0.5}],
    )
    first_batch = {
        "budget/2025/01/a.csv": f"{HEADER}\n{QUOTED_LINE}\n{QUOTED_LINE}\ntoo,short\n",
        "budget/2025/02/only header.csv": HEADER,
        "logistics/2025/03/a.json": '{"shipment_id":"S","rate_usd":"7"}',
        "maint_order/2025/03/a.json": make_order_lines(A1="CRTD", B="CRTD", A2="REL"),
    }
    audit = land_and_promote(first_batch)
    assert audit == {
        "silver_budget": [2, 2, 1, 2, 6.0],
        "silver_logistics_rates": [1, 1, 0, 1, 7.0],
        "silver_maintenance_components": [0, 0, 0, 0, None],
        "silver_maintenance_notifications": [0, 0, 0, 0, None],
        "silver_maintenance_orders": [1, 3, 0, 2, None],
    }
    second_batch = {
        "maint_order/2025/01/stale.json": make_order_lines(A="CLSD"),
        "maint_order/2025/04/new [1].json": make_order_lines(B="TECO"),
    }
    assert land_and_promote(second_batch) == audit | {
        "silver_maintenance_orders": [3, 5, 0, 2, None]
    }
    assert collect_as_dict(
        warehouse.read(MAINTENANCE_ORDERS), "order_number", "order_status"
    ) == {"A": "RELEASED", "B": "TECO"}
    assert spark.table("promoted_bronze.maint_order").count() == 5
    assert len(warehouse.feed_table(BUDGET_FEED).loads()) == 1
    assert rows(
        silver_logistics_rates(spark, str(tmp_path / "in"), **options), "shipment_id"
    ) == [("S",)]


def test_each_incremental_load_matches_full_recompute(spark, tiny_source, tmp_path):
    tables = read_source(tiny_source)
    late_paths = {
        line["file_path"]
        for line in tables["landing_lines"]
        if line["landed_at"] >= datetime(2026, 1, 1)
    }
    early_lines = [
        line for line in tables["landing_lines"] if line["file_path"] not in late_paths
    ]
    sources = {
        1: write_source(
            tmp_path, landing_lines=early_lines, fx_rates=tables["fx_rates"]
        ),
        2: tiny_source,
    }
    audit_specs = {
        "silver_budget": ("budget", "budget_amount_usd"),
        "silver_logistics_rates": ("logistics", "rate_usd"),
        "silver_maintenance_notifications": ("maint_notification", "resolution_days"),
        "silver_maintenance_orders": ("maint_order", "planned_duration_days"),
        "silver_maintenance_components": ("maint_component", "required_qty"),
    }
    audit_rows = rows(landed_files_to_silver(spark, tiny_source))
    assert len(audit_rows) == 10
    for load_number, table_name, *metrics in audit_rows:
        folder, measure_column = audit_specs[table_name]
        file_paths = {
            line["file_path"]
            for line in (early_lines if load_number == 1 else tables["landing_lines"])
        }
        if folder == "budget":
            valid_flags = run_crosscheck_sql(
                sources[load_number], "bronze_budget_csv_ingest"
            )["is_good"].to_pylist()
            line_counts = [valid_flags.count(True), valid_flags.count(False)]
        else:
            ingest_stats = run_crosscheck_sql(
                sources[load_number], "bronze_json_ingest"
            ).to_pylist()
            line_counts = [
                sum(row[column] for row in ingest_stats if row["folder"] == folder)
                for column in ("good_lines", "bad_lines")
            ]
        values = run_crosscheck_sql(sources[load_number], table_name)[measure_column]
        file_count = sum(path.startswith(f"{folder}/") for path in file_paths)
        assert metrics == pytest.approx(
            [file_count, *line_counts, len(values), sum(values.drop_null().to_pylist())]
        )


def test_entity_folders_are_read_recursively_and_may_be_missing(spark, tmp_path):
    stock = {
        "record_id": 1,
        "material": " 0é",
        "plant": "",
        "inventory_stock_type": "01",
        "quantity": "2.5",
    }
    write_landing_files(
        tmp_path / "stock",
        {"2026/07/a.json": json.dumps(stock), "b.json": '{"record_id":2}'},
    )
    warehouse = Warehouse(spark, str(tmp_path))
    audit_df = promote_entity_folders(
        warehouse, {"material_records_stock": str(tmp_path / "stock")}
    )
    assert [row for row in rows(audit_df) if row[1:] != (0, 0, None)] == [
        ("silver_inventory", 2, 1, 2.5)
    ]
    assert rows(
        warehouse.storage("validation", "material_source").read(), "content"
    ) == [("MASTER DATA",)]


def test_entity_folder_is_scanned_once_for_its_table_and_once_for_all_counts(
    spark, tmp_path
):
    stock = {"material": "M", "plant": "P", "inventory_stock_type": "01"}
    overflow_record = stock | {"record_id": 1, "quantity": "9" * 21}
    latest_record = stock | {"record_id": 2, "quantity": "4"}
    entity_sets = {
        "material_records_stock": [
            overflow_record,
            overflow_record,
            latest_record,
            {"record_id": 3, "quantity": "9" * 21},
            {},
        ],
        "material_records_doc_item": [
            {"record_id": 1, "material_document": "1", "quantity": "5"}
        ],
        "plant_orders_planned": [
            {"record_id": 1, "planned_order": "1", "total_quantity": "6"}
        ],
        "vendor_records_supplier": [{"record_id": 1, "supplier_id": "V"}],
        "vendor_records_address": [{"record_id": 2, "supplier_id": "V"}],
    }
    write_landing_files(
        tmp_path,
        {
            f"{name}/a.json": "\n".join(map(json.dumps, records))
            for name, records in entity_sets.items()
        },
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with counting_scans(spark) as scan_counts:
        audit_rows = rows(
            promote_entity_folders(
                warehouse, {name: str(tmp_path / name) for name in entity_sets}
            )
        )

    assert [row for row in audit_rows if row[1:] != (0, 0, None)] == [
        ("silver_inventory", 3, 1, 4.0),
        ("silver_material_documents", 1, 1, 5.0),
        ("silver_planned_orders", 1, 1, 6.0),
        ("silver_vendors", 1, 1, None),
    ]
    assert set(
        rows(
            warehouse.storage("validation", "silver_inventory").read(), "unfit_numbers"
        )
    ) == {(2,)}
    assert rows(warehouse.storage("validation", "material_source").read()) == [
        ("DOCUMENT DATA", 6)
    ]
    # No counts are computed for addresses, so that folder is scanned only once.
    assert [scan_counts[name] for name in entity_sets] == [2, 2, 2, 2, 1]
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
