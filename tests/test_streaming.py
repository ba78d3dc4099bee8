"""Test streams and incremental loads with late-arriving corrections, duplicates and failures."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import RAW_JOURNAL
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.streaming.balances import CostCenterStream, StockBalanceStream
from tallyhouse.streaming.freight import FreightOfferStream
from tallyhouse.streaming.orders import (
    IncrementalMonthlySpend,
    OrderStateStore,
    OrderLineStream,
)
from tallyhouse.streaming.sessions import SessionContextStream
from tests.support import (
    assert_same_table,
    to_erp_date,
    path_of,
    make_raw_df,
    make_raw_table,
    write_corrupted_source,
    rows,
    run_crosscheck_sql,
    write_source,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes an input batch, runs a new stream instance to completion and returns the stream."""

    def run_batch(stream_type, **records):
        stream = stream_type(
            Warehouse(spark, str(tmp_path), location=str(tmp_path / "out"))
        )
        for extract in stream.extracts:
            input_dir = Path(path_of(extract, tmp_path))
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_raw_table(extract, records.get(extract.name, ())),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        stream.start(stream.warehouse.source).awaitTermination()
        return stream

    return run_batch


@pytest.fixture
def fail_once(monkeypatch):
    """Provide a helper that injects a single failure just `before` or `after` a table commit takes effect."""

    def inject_failure(table_name, batch_id, moment):
        original_commit = VersionedTable.commit

        def failing_commit(self, staged, **metadata):
            if (
                f"/{table_name}/" not in staged.path
                or metadata.get("batch") != batch_id
            ):
                return original_commit(self, staged, **metadata)
            monkeypatch.undo()
            if moment == "after":
                original_commit(self, staged, **metadata)
            raise OSError("power cut")

        monkeypatch.setattr(VersionedTable, "commit", failing_commit)

    return inject_failure


def header(record_id, supplier_id, **more):
    return {
        "record_id": record_id,
        "purchase_order": "1",
        "supplier_id": supplier_id,
        **more,
    }


def item(record_id, item_number, price, **more):
    return {
        "record_id": record_id,
        "purchase_order": "1",
        "purchase_order_item": item_number,
        "order_quantity": "2",
        "net_price_amount": price,
        **more,
    }


def test_order_lines_join_latest_header_regardless_of_arrival_order(deliver):
    def run_batch(**records):
        return rows(
            deliver(OrderLineStream, **records).target.read(),
            "po_item",
            "vendor_id",
            "net_amount",
        )

    assert run_batch(po_items=[item(5, "a", "3")]) == []
    assert run_batch(
        po_headers=[header(5, "V")], po_items=[item(4, "a", "9"), item(6, "b", "n/a")]
    ) == [("a", "V", 6), ("b", "V", None)]
    assert run_batch(po_headers=[header(7, None)]) == []
    assert run_batch(po_headers=[header(6, "late"), header(8, "")]) == [
        ("a", "", 6),
        ("b", "", None),
    ]


def test_corrected_and_cancelled_movements_are_retracted(deliver):
    def run_batch(*versions):
        base_movement = {
            "entity_set": "doc_item",
            "material_document": "1",
            "material": "M",
            "plant": "P",
            "goods_movement_type": "101",
            "quantity": "5",
        }
        stream = deliver(
            StockBalanceStream,
            material_records=[base_movement | version for version in versions],
        )
        return rows(
            stream.target.read(), "storage_location", "movement_count", "stock_qty"
        )

    assert run_batch({"record_id": 2}, {"record_id": 2}) == [(None, 1, 5)]
    assert run_batch(
        {"record_id": 3, "storage_location": "L", "goods_movement_type": "261"}
    ) == [("L", 1, -5)]
    assert run_batch({"record_id": 4, "is_cancelled": True}) == []
    assert run_batch({"record_id": 1}) == []


def test_rate_increase_changes_best_offer_and_malformed_lines_are_quarantined(deliver):
    def run_batch(*lines):
        return deliver(
            FreightOfferStream,
            landing_lines=[
                {
                    "record_id": record_id,
                    "file_path": "logistics/a",
                    "line_number": 1,
                    "line_text": text,
                }
                for record_id, text in lines
            ],
        )

    def make_quote(carrier, day, rate):
        return json.dumps(
            {
                "shipment_id": "S",
                "carrier": carrier,
                "run_date": f"2025-01-0{day}",
                "rate_usd": rate,
            }
        )

    columns = ("priced_quotes", "carrier", "rate_usd")
    # The truncated JSON line is synthetic test data.
    assert rows(
        run_batch(
            (1, make_quote("x", 2, "5")), (2, make_quote("y", 2, "7")), (3, '{"ship')
        ).target.read(),
        *columns,
    ) == [(2, "x", 5)]
    assert rows(
        run_batch(
            (4, make_quote("x", 3, "9")), (5, make_quote("y", 1, "1"))
        ).target.read(),
        *columns,
    ) == [(2, "y", 7)]
    stream = run_batch(
        (6, make_quote("x", 4, None)), (7, make_quote("y", 2, "0")), (3, '{"ship')
    )
    assert stream.target.read().isEmpty()
    assert rows(stream.quarantine.read(), "line_text") == [('{"ship',)]


def test_late_journal_line_reads_only_its_partition_of_multi_year_state(spark, deliver):
    def make_line(company, year, document, **overrides):
        key = {
            "company_code": company,
            "fiscal_year": year,
            "accounting_document": document,
            "ledger_gl_line_item": "1",
        }
        return (
            key
            | {
                "cost_center": "C",
                "posting_date": to_erp_date("2025-03-01"),
                "amount": "1",
            }
            | overrides
        )

    documents = ("0100000001", "0100000002", "0100500001")
    history = [
        make_line(company, year, doc)
        for company in "AB"
        for year in ("2025", "2026")
        for doc in documents
    ]
    state = deliver(CostCenterStream, journal_entries=history).ledger_lines
    late_line = make_line("A", "2025", documents[0], record_id=99, amount="5")
    input_files = state.read(
        matching=make_raw_df(spark, RAW_JOURNAL, [late_line]).select(*state.key)
    ).inputFiles()
    assert rows(
        spark.read.parquet(*input_files),
        "company_code",
        "fiscal_year",
        "accounting_document",
    ) == [("A", "2025", documents[0]), ("A", "2025", documents[1])]
    assert rows(
        deliver(CostCenterStream, journal_entries=[late_line]).result(),
        "line_count",
        "actual_amount",
    ) == [(12, 16)]
    new_partition_lines = [make_line("A", "2027", documents[0])]
    assert rows(
        deliver(CostCenterStream, journal_entries=new_partition_lines).result(),
        "line_count",
    ) == [(13,)]


def test_late_header_reads_only_its_partition_of_order_state(spark, deliver):
    po_numbers = ("4500000001", "4500100001", "4500200001")
    stream = deliver(
        OrderLineStream,
        po_headers=[
            header(1, "V", purchase_order=po_number) for po_number in po_numbers
        ],
        po_items=[
            item(1, "a", "3", purchase_order=po_number) for po_number in po_numbers
        ],
    )
    boundary_keys_df = spark.createDataFrame(pa.table({"po_number": po_numbers[::2]}))
    state_store = OrderStateStore(spark, stream.home)
    for state in (state_store.headers, state_store.items):
        input_files = state.read(matching=boundary_keys_df).inputFiles()
        assert rows(spark.read.parquet(*input_files), "po_number") == rows(
            boundary_keys_df
        )
    stream = deliver(
        OrderLineStream, po_headers=[header(2, "W", purchase_order=po_numbers[0])]
    )
    assert rows(stream.result(), "po_number", "vendor_id") == list(
        zip(po_numbers, "WVV")
    )


def test_quote_lookup_reads_only_matching_state_partitions(spark, deliver):
    shipment_ids = ("SHP-00000001", "SHP-00100001", "SHP-00200001")
    lines = [
        {
            "file_path": "logistics/a",
            "line_text": json.dumps({"shipment_id": shipment_id}),
        }
        for shipment_id in shipment_ids
    ]
    boundary_keys_df = spark.createDataFrame(
        pa.table({"shipment_id": shipment_ids[::2]})
    )
    input_files = (
        deliver(FreightOfferStream, landing_lines=lines)
        .quotes.read(matching=boundary_keys_df)
        .inputFiles()
    )
    assert rows(spark.read.parquet(*input_files), "shipment_id") == rows(
        boundary_keys_df
    )


def test_json_messages_are_ingested_and_deduplicated_by_id(spark, tmp_path):
    def run_batch(filename, *messages):
        defaults = {"session_id": "s", "message_role": "assistant"}
        records = [
            defaults
            | {"message_id": message_id, "sent_at": sent_at, "message_text": text}
            for message_id, sent_at, text in messages
        ]
        (tmp_path / "agent_messages.json" / filename).write_text(
            "\n".join(map(json.dumps, records))
        )
        stream.start(stream.warehouse.source).awaitTermination()
        return rows(
            stream.result(), "turn_count", "current_analysis_type", "insight_count"
        )

    (tmp_path / "agent_messages.json").mkdir()
    stream = SessionContextStream(Warehouse(spark, str(tmp_path), source_format="json"))
    # These chat messages are synthetic test data.
    latest_message = (1, "2025-01-02T10:00:00", "I recommend to reorder")
    late_message = (2, "2025-01-01T10:00:00", "spend")
    assert run_batch("a.json", latest_message, latest_message) == [(1, "inventory", 1)]
    assert run_batch("b.json", latest_message, late_message) == [(2, "inventory", 1)]
    assert spark.read.parquet(*stream.seen.read().inputFiles()).count() == 2


def test_repeated_backfill_copies_no_new_files(spark, tiny_source, tmp_path):
    warehouse = Warehouse(spark, tiny_source, location=str(tmp_path))
    balances = rows(StockBalanceStream(warehouse).backfill(periods=1))
    inbox_files = sorted(tmp_path.glob("streams/*/inbox/*/*.parquet"))
    assert set(pq.read_table(inbox_files)["entity_set"].to_pylist()) == {"doc_item"}
    assert rows(StockBalanceStream(warehouse).backfill()) == balances
    assert sorted(tmp_path.glob("streams/*/inbox/*/*.parquet")) == inbox_files


def test_backfill_is_incremental_unless_historical_data_changes(spark, tmp_path):
    def run_backfill(*landing_days):
        base_movement = {"entity_set": "doc_item", "material": "M", "plant": "P"}
        movements = [
            base_movement
            | {"material_document": str(day), "landed_at": datetime(2025, 1, day)}
            for day in landing_days
        ]
        source = write_source(tmp_path / "in", material_records=movements)
        balances_df = StockBalanceStream(
            Warehouse(spark, source, location=str(tmp_path / "out"))
        ).backfill(periods=1)
        inbox_table = pq.read_table(
            sorted(tmp_path.glob("out/streams/*/inbox/*/*.parquet"))
        )
        return balances_df.first().movement_count, inbox_table.num_rows

    assert run_backfill(1, 3) == (2, 2)
    assert run_backfill(1, 3, 4) == (3, 3)
    assert run_backfill(1, 3, 4, 2) == (4, 7)


@pytest.mark.parametrize(
    ("stream_type", "name", "moment"),
    [
        (OrderLineStream, "stream_purchase_order_upsert", "before"),
        (StockBalanceStream, "stream_stock_balances", "before"),
        (CostCenterStream, "stream_cost_center_actuals", "after"),
        (FreightOfferStream, "stream_logistics_quotes", "before"),
        (SessionContextStream, "stream_session_context", "before"),
        (SessionContextStream, "stream_session_context", "after"),
    ],
)
def test_stream_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, tiny_source, tmp_path, fail_once, stream_type, name, moment
):
    source = write_corrupted_source(tiny_source, tmp_path / "in")
    warehouse = Warehouse(spark, source, location=str(tmp_path / "out"))
    fail_once("target", 1, moment)
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream_type(warehouse).backfill(periods=3)
    assert_same_table(
        stream_type(warehouse).backfill(periods=1).toArrow(),
        run_crosscheck_sql(source, name),
    )


def test_incremental_load_regroups_updated_orders_and_is_idempotent_and_resumable(
    spark, tmp_path, fail_once
):
    header_fields = {"creation_date": to_erp_date("2025-03-09")}
    headers = [header(5, "A", landed_at=datetime(2025, 3, 9, 2, 30), **header_fields)]
    items = [item(5, "a", "3", landed_at=datetime(2025, 3, 9, 2, 30))]

    def run_load():
        source = write_source(tmp_path / "in", po_headers=headers, po_items=items)
        monthly_spend = IncrementalMonthlySpend(
            Warehouse(spark, source, location=str(tmp_path / "out"))
        )
        monthly_spend.load()
        return rows(
            monthly_spend.totals(),
            "vendor_id",
            "spend_month",
            "po_count",
            "line_item_count",
            "total_spend",
        )

    assert run_load() == [("A", date(2025, 3, 1), 1, 1, 6)]
    output_paths = set((tmp_path / "out").rglob("*"))
    assert run_load() == [("A", date(2025, 3, 1), 1, 1, 6)]
    assert set((tmp_path / "out").rglob("*")) == output_paths

    headers += [
        header(6, "B", landed_at=datetime(2025, 4, 1), **header_fields),
        header(4, "stale", landed_at=datetime(2025, 4, 2), **header_fields),
    ]
    fail_once("totals", 2, "before")
    with pytest.raises(OSError, match="power cut"):
        run_load()
    items += [
        item(6, "a", "n/a", landed_at=datetime(2025, 5, 1)),
        item(7, "b", "", landed_at=datetime(2025, 5, 1)),
    ]
    assert run_load() == [("B", date(2025, 3, 1), 1, 2, None)]
