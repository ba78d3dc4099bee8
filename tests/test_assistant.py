"""Tests for the assistant's tools and memory. All chat messages are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.assistant import discovery, memory
from tallyhouse.assistant.adhoc import ReadOnlySqlExecutor
from tallyhouse.assistant.insights import tag_replies
from tallyhouse.assistant.knowledge import agent_knowledge_export
from tallyhouse.plans.rebuild import GOLD_MARTS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import ALL_EXTRACTS, RAW_FX_RATES, RAW_MESSAGES
from tests.support import (
    collect_as_dict,
    path_of,
    make_raw_df,
    rows,
    run_crosscheck_sql,
    write_source,
)


def make_messages_df(spark, *messages):
    return make_raw_df(
        spark,
        RAW_MESSAGES,
        [
            {"session_id": "s", "user_id": "u", "message_role": "assistant", **message}
            for message in messages
        ],
    )


def test_tags_are_extracted_from_full_message_text(spark):
    long_text = (
        "😀" * 20_000
        + " I RECOMMEND to reorder from Vendor vnd-1, VND-, VND-0042 or VND-7"
    )
    messages_df = make_messages_df(
        spark,
        {
            "message_text": long_text,
            "tool_names": [
                "inventory_health",
                "spend_analytics_by_vendor_scorecard",
                None,
                "x",
            ],
        },
        {
            "message_text": "Overspending: consolidate VND-1",
            "tool_names": ["SPEND_ANALYTICS"],
        },
        {"message_text": None, "tool_names": None},
        {"message_text": "spend", "message_role": "user"},
    )
    assert rows(tag_replies(messages_df).drop("session_id")) == [
        (1, "inventory", "VND-0042", "😀" * 200, "vendor_scorecard"),
        (2, "consolidation", None, None, None),
        (3, None, None, None, None),
    ]


def test_session_messages_are_ordered_by_time_then_id_and_duration_ignores_dst(spark):
    messages_df = make_messages_df(
        spark,
        {
            "message_id": 3,
            "sent_at": datetime(2025, 3, 9, 3, 30, 30),
            "message_text": None,
            "message_role": "system",
        },
        {
            "message_id": 9,
            "sent_at": datetime(2025, 3, 9, 1, 30),
            "message_text": "b" * 600,
        },
        {
            "message_id": 8,
            "sent_at": datetime(2025, 3, 9, 1, 30),
            "message_text": " a ",
            "message_role": "user",
        },
    )
    assert rows(
        memory.summarise_sessions(messages_df),
        "duration_minutes",
        "first_question",
        "last_response",
    ) == [(120.5, " a ", None)]
    assert rows(
        memory.recent_conversation(messages_df), "recent_messages", "context_text"
    ) == [
        (
            [" a ", "b" * 500, ""],
            f"User:  a ...\nAssistant: {'b' * 100}...\nAssistant: ...",
        )
    ]


def test_history_returns_latest_messages_untruncated_and_breaks_ties_by_id(spark):
    noon = datetime(2025, 3, 9, 12)
    long_message = {
        "message_id": 7,
        "sent_at": noon,
        "message_text": "x" * 20_000,
        "tool_names": ["b", None, "b"],
    }
    messages_df = make_messages_df(
        spark,
        *({"message_id": message_id, "sent_at": noon} for message_id in (5, 6)),
        *[long_message] * 2,
        {"message_id": 1, "sent_at": datetime(2025, 3, 9, 13), "message_text": ""},
        {"message_id": 2, "session_id": "S"},
    )
    columns = (
        "history_position",
        "message_id",
        "message_count",
        "message_text",
        "tool_names",
    )
    assert rows(memory.last_messages(messages_df, 3, "s"), *columns) == [
        (1, 6, 3, None, None),
        (2, 7, 3, "x" * 20_000, ["b", None, "b"]),
        (3, 1, 3, "", None),
    ]
    assert rows(memory.last_messages(messages_df, 1), "session_id", "message_id") == [
        ("S", 2),
        ("s", 1),
    ]
    with pytest.raises(memory.UnknownSessionError):
        memory.last_messages(messages_df, session_id="s ")


def test_preferences_keep_first_seen_order_and_latest_ten_sessions(spark):
    texts = ["reorder", "spend", "inventory", *["hello"] * 9]
    messages_df = make_messages_df(
        spark,
        *(
            {"session_id": f"s{n:02}", "message_text": text}
            for n, text in enumerate(texts)
        ),
        {"user_id": "quiet"},
    )
    assert rows(memory.learn_preferences(messages_df)) == [
        ("quiet", [], 1, ["s"]),
        (
            "u",
            ["inventory", "spend_analysis"],
            12,
            [f"s{n:02}" for n in range(11, 1, -1)],
        ),
    ]


@pytest.fixture(scope="module")
def sql(spark, sample_source, built_location):
    return ReadOnlySqlExecutor(spark, sample_source, location=built_location)


@pytest.mark.parametrize(
    ("statement", "status"),
    [
        ("SELECT 1 AS last_update, 2 AS dropped;", "success"),
        (
            "WITH a AS (SELECT * FROM PO_ITEMS) SELECT plant, plant FROM a -- two plants",
            "success",
        ),
        ("SELECT * FROM gold.vendor_scorecard", "success"),
        ("describe po_items", "success"),
        ("/* what is in it */ -- really?\nDESCRIBE po_headers", "success"),
        ("EXPLAIN FORMATTED SELECT * FROM po_items", "success"),
        ("SELECT 1; -- note", "success"),
        ("SELECT 1) UNION ALL (SELECT 2", "error"),
        ("SELECT 1; CREATE TABLE mine AS SELECT 1", "error"),
        ("EXPLAIN SELECT no_such_column FROM po_items", "error"),
        ("EXPLAIN EXECUTE IMMEDIATE 'CREATE TABLE mine AS SELECT 1'", "error"),
        ("BEGIN CREATE TABLE mine AS SELECT 1; END", "error"),
        ("SELECT 1; Truncate TABLE silver.vendors", "refused"),
        ("CREATE TABLE mine AS SELECT 1", "error"),
        ("CREATE OR REPLACE TEMP VIEW po_items AS SELECT 1", "error"),
        ("SET spark.sql.ansi.enabled = false", "error"),
        ("EXECUTE IMMEDIATE 'DR' || 'OP TABLE silver.vendors'", "error"),
        ("SELECT record_id / 0 FROM po_items", "error"),
        ("", "error"),
    ],
)
def test_only_read_only_statements_are_executed(spark, sql, statement, status):
    result = sql.run(statement)
    assert (result.status, result.message is None) == (status, status == "success")
    assert spark.catalog.tableExists("silver.vendors")
    assert not spark.catalog.tableExists("mine")
    assert not spark.catalog.tableExists("po_items")


def test_show_tables_includes_tables_not_yet_referenced(sql):
    table_names = {row.tableName for row in sql.run("SHOW TABLES").rows}
    assert {"fx_rates", "silver_budget", "gold_po_cycle_time"} <= table_names


def test_row_cap_preserves_order_and_total_row_count(sql):
    result = sql.run("SELECT id FROM range(1000) ORDER BY id DESC", row_cap=3)
    assert (result.row_count, [row.id for row in result.rows]) == (
        1000,
        [999, 998, 997],
    )


def test_catalog_description_matches_source_files(spark, tmp_path):
    source = write_source(tmp_path / "in", fx_rates=[{}] * 5)
    rates = pq.read_table(path_of(RAW_FX_RATES, source))
    pq.write_table(
        rates.add_column(0, "Quoted By", pa.array([1] * 5)),
        path_of(RAW_FX_RATES, source),
    )

    catalog_df = discovery.catalog_describe(
        spark, source, location=str(tmp_path / "out"), schema_prefix="described_"
    )
    source_tables = {
        extract.name: pq.read_table(path_of(extract, source))
        for extract in ALL_EXTRACTS
    }
    assert rows(catalog_df.dropna().drop("data_type", "is_nullable")) == sorted(
        (name, column, position, table.num_rows)
        for name, table in source_tables.items()
        for position, column in enumerate(table.column_names, start=1)
    )
    assert discovery.sample_rows(spark, "described_raw", "fx_rates").count() == 3
    for name in ("weather", "fx_rates; --"):
        with pytest.raises(discovery.UnknownTableError):
            discovery.describe_table(spark, "described_raw", name)


def test_any_stored_table_can_be_described_and_profiled_by_name(
    spark, sample_source, built_location
):
    warehouse = Warehouse(spark, sample_source, location=built_location)
    assert discovery.resolve_table(warehouse, "gold_spend_pareto") == (
        "gold",
        "spend_pareto",
    )
    assert discovery.resolve_table(warehouse, "silver.vendors") == ("silver", "vendors")
    description_df = discovery.describe_table(spark, "gold", "spend_pareto")
    assert set(collect_as_dict(description_df, "column_name", "row_count")) == set(
        spark.table("gold.spend_pareto").columns
    )
    assert discovery.profile_table(spark, "silver", "vendors").count() == 10
    assert rows(
        discovery.profile_table(spark, "gold", "spend_pareto", 1),
        "column_name",
        "percent_populated",
    ) == [("vendor_id", 100)]
    with pytest.raises(discovery.UnknownTableError):
        discovery.resolve_table(warehouse, "gold_weather")
    with pytest.raises(discovery.UnknownTableError):
        discovery.profile_table(spark, "gold", "weather")


def test_every_exported_example_runs_and_every_mart_has_metadata(
    spark, sql, sample_source, built_location
):
    examples = agent_knowledge_export(
        spark, sample_source, location=built_location
    ).collect()
    assert len({example.query_id for example in examples}) == 8
    for example in examples:
        assert sql.run(example.sql_query).status == "success"
        assert example.example_document.split("\n") == [
            f"QUESTION: {example.natural_language_question}",
            f"SQL: {example.sql_query}",
            f"TABLE: {example.source_table}",
            "---",
        ]
    warehouse = Warehouse(spark, sample_source, location=built_location)
    assert all(
        collect_as_dict(
            warehouse.storage("gold", "agent_query_examples").read(),
            "query_id",
            "keywords",
        ).values()
    )
    row_counts = collect_as_dict(
        warehouse.storage("gold", "agent_table_metadata").read(),
        "table_name",
        "row_count",
    )
    assert row_counts == {
        mart.full_name: warehouse.read(mart).count() for mart in GOLD_MARTS
    }


def test_mart_profiles_match_independently_computed_counts(
    spark, sample_source, built_location
):
    expected = []
    for mart in GOLD_MARTS:
        table = run_crosscheck_sql(sample_source, mart.full_name)
        non_nulls = {
            name: [value for value in table[name].to_pylist() if value is not None]
            for name in table.column_names
        }
        for rank, name in enumerate(
            sorted(non_nulls, key=lambda name: -len(non_nulls[name])), start=1
        ):
            distinct = {
                round(value + 1e-10, 6) if isinstance(value, float) else value
                for value in non_nulls[name]
            }
            expected.append(
                (
                    mart.full_name,
                    name,
                    table.num_rows,
                    len(non_nulls[name]),
                    len(distinct),
                    rank,
                )
            )
    actual_df = discovery.mart_discovery(
        spark, sample_source, location=built_location
    ).filter("data_type IS NOT NULL")
    assert rows(
        actual_df.drop("data_type", "percent_populated", "recommendation")
    ) == sorted(expected)
