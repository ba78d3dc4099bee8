"""Knowledge base of mart metadata and example queries that helps the assistant choose and query a mart."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import row_count
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.rebuild import GOLD_MARTS
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse


class MartMetadata(NamedTuple):
    """Mart documentation given to the assistant in addition to column names and row count."""

    description: str
    example_questions: list[str]
    keywords: list[str]
    query_hints: str


class QueryExample(NamedTuple):
    """A question and the SQL that answers it, with `{mart}` as a placeholder for the source table."""

    query_id: str
    source_table: str
    natural_language_question: str
    keywords: list[str]
    sql_query: str


MART_METADATA = {
    "spend_analytics": MartMetadata(
        "Ordered value and item counts per vendor, material group, organisation, currency and month.",
        [
            "How did ordering develop from month to month?",
            "Which plant orders the most of each material group?",
        ],
        ["spend", "orders", "trend", "category"],
        "Sum total_spend_usd. An order counts in po_count once for every row that it has items in.",
    ),
    "spend_pareto": MartMetadata(
        "One row per vendor and country, ranked by spend, with its share and the cumulative share.",
        ["How few vendors carry most of the spend?", "How long is the tail?"],
        ["pareto", "concentration", "rank", "tail"],
        "Sort by spend_rank. spend_tier is TOP 80% or TAIL SPEND.",
    ),
    "po_cycle_time": MartMetadata(
        "Days from order to scheduled delivery per vendor, material group and plant, with a rating.",
        ["Where do orders take longest?", "Which groups have many overdue items?"],
        ["cycle time", "lead time", "overdue"],
        "Weight avg_po_to_delivery_days by line_item_count when rows are combined.",
    ),
    "inventory_health": MartMetadata(
        "One row per stock position with its risk, age, planned demand, inbound supply and next action.",
        ["What is about to run out?", "Which stock has not moved for half a year?"],
        ["stock", "shortage", "coverage", "aging"],
        "Demand and inbound figures repeat for each storage location; do not sum them over locations.",
    ),
    "vendor_scorecard": MartMetadata(
        "One row per vendor with delivery, invoicing, quality and freight figures, a score and a tier.",
        ["Who deserves a longer contract?", "Whose lots are often rejected?"],
        ["score", "tier", "quality", "performance"],
        "A vendor without activity scores 52.5. Rates that relate items to orders may exceed 100.",
    ),
    "budget_vs_actuals": MartMetadata(
        "Each monthly budget line of a cost centre and account beside its postings in USD.",
        ["Where was the budget exceeded?", "How much of this year's budget is used?"],
        ["budget", "actuals", "variance", "cost centre"],
        "A budget line repeats per company and currency that posted. Use utilization_band for underspend.",
    ),
    "manufacturing_analytics": MartMetadata(
        "Production per material, plant and status, with customer demand, stock and planned supply.",
        ["Which demand cannot be met?", "Where is production behind plan?"],
        ["production", "demand", "supply gap", "completion"],
        "Demand, stock and planned supply repeat for each order_status; do not sum them over statuses.",
    ),
}

QUERY_EXAMPLES = (
    QueryExample(
        "top_vendors_by_spend",
        "spend_pareto",
        "With which ten vendors do we spend the most?",
        ["largest suppliers", "spend ranking"],
        "SELECT spend_rank, vendor_id, vendor_name, total_spend_usd, cumulative_spend_pct FROM {mart}"
        " WHERE spend_rank <= 10 ORDER BY spend_rank, vendor_id",
    ),
    QueryExample(
        "overdue_pos_by_vendor",
        "spend_analytics",
        "Who is behind with the most order items?",
        ["late", "backlog", "overdue"],
        "SELECT vendor_id, vendor_name, sum(overdue_items) AS late_items, sum(line_item_count) AS all_items"
        " FROM {mart} GROUP BY vendor_id, vendor_name HAVING late_items > 0 ORDER BY late_items DESC",
    ),
    QueryExample(
        "critical_stock_materials",
        "inventory_health",
        "What has to be reordered right now?",
        ["reorder", "shortage", "out of stock"],
        "SELECT material_number, plant, storage_location, net_coverage_qty, action_priority FROM {mart}"
        " WHERE stockout_risk = 'CRITICAL' OR (stockout_risk = 'HIGH' AND open_po_inbound_qty = 0)"
        " ORDER BY net_coverage_qty",
    ),
    QueryExample(
        "vendor_performance_comparison",
        "vendor_scorecard",
        "How do our vendors compare, best first?",
        ["score", "tier", "rating"],
        "SELECT vendor_id, vendor_name, country, vendor_tier, vendor_score, on_time_delivery_pct,"
        " invoice_accuracy_pct, lot_acceptance_rate_pct FROM {mart} ORDER BY vendor_score DESC, vendor_id",
    ),
    QueryExample(
        "monthly_spend_trend",
        "spend_analytics",
        "How much have we ordered in each month of this year?",
        ["trend", "per month", "year to date"],
        "SELECT spend_month, sum(total_spend_usd) AS spend_usd, sum(line_item_count) AS items FROM {mart}"
        " WHERE spend_month >= trunc(current_date(), 'year') GROUP BY spend_month ORDER BY spend_month",
    ),
    QueryExample(
        "budget_overrun",
        "budget_vs_actuals",
        "Where did we spend more than was budgeted?",
        ["overspent", "variance", "cost centre"],
        "SELECT fiscal_year, cost_center, count(*) AS exceeded_lines, sum(variance_usd) AS excess_usd"
        " FROM {mart} WHERE budget_status = 'OVER BUDGET' GROUP BY ALL ORDER BY excess_usd DESC",
    ),
    QueryExample(
        "supply_demand_gaps",
        "manufacturing_analytics",
        "For which materials can we not meet customer demand?",
        ["shortfall", "supply gap", "demand"],
        "SELECT DISTINCT material_number, plant, open_customer_demand, -supply_demand_balance AS missing_qty"
        " FROM {mart} WHERE supply_demand_status = 'SUPPLY GAP' ORDER BY missing_qty DESC",
    ),
    QueryExample(
        "quality_failing_vendors",
        "vendor_scorecard",
        "Whose deliveries fail inspection too often?",
        ["defects", "rejected lots", "quality"],
        "SELECT vendor_id, vendor_name, lot_acceptance_rate_pct, avg_defect_rate_pct, poor_lots FROM {mart}"
        " WHERE total_inspection_lots > 0 AND (lot_acceptance_rate_pct < 80 OR avg_defect_rate_pct > 0.05)"
        " ORDER BY avg_defect_rate_pct DESC",
    ),
)


def _format_document(fields: dict[str, Column | str]) -> Column:
    """Format fields as `label: value` lines followed by a separator line."""
    return F.concat_ws(
        "\n",
        *(F.concat(F.lit(f"{label}: "), value) for label, value in fields.items()),
        F.lit("---"),
    )


def describe_mart(
    mart: DataFrame, table_name: str, metadata: MartMetadata
) -> DataFrame:
    """Return one row with a mart's metadata, actual columns and row count, plus a text document combining them."""
    fields = {
        "table_name": table_name,
        "column_names": mart.columns,
        **metadata._asdict(),
    }
    document = _format_document(
        {
            "TABLE": "table_name",
            "DESCRIPTION": "description",
            "COLUMNS": F.array_join("column_names", ", "),
            "ROWS": F.col("row_count").cast("string"),
            "EXAMPLE QUESTIONS": F.array_join("example_questions", " | "),
            "KEYWORDS": F.array_join("keywords", ", "),
            "QUERY HINTS": "query_hints",
        }
    )
    summary = mart.agg(
        *(F.lit(value).alias(name) for name, value in fields.items()),
        row_count().alias("row_count"),
    )
    return summary.withColumn("knowledge_document", document)


def agent_knowledge_export(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write the mart metadata and example query tables, and return the examples as documents.

    Each example is resolved against its mart first, so a reference to a missing column fails the export
    instead of misleading the assistant.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    marts = dict(
        zip(
            (mart.name for mart in GOLD_MARTS),
            run_concurrently(spark, warehouse.read, GOLD_MARTS),
            strict=True,
        )
    )
    full_names = {mart.name: mart.full_name for mart in GOLD_MARTS}
    for example in QUERY_EXAMPLES:
        spark.sql(example.sql_query, mart=marts[example.source_table])

    metadata = union_all(
        describe_mart(df, full_names[name], MART_METADATA[name])
        for name, df in marts.items()
    )
    warehouse.storage("gold", "agent_table_metadata").replace(metadata)

    examples = spark.createDataFrame(
        [
            item._replace(
                sql_query=item.sql_query.format(mart=full_names[item.source_table])
            )
            for item in QUERY_EXAMPLES
        ]
    )
    document = _format_document(
        {
            "QUESTION": "natural_language_question",
            "SQL": "sql_query",
            "TABLE": "source_table",
        }
    )
    with_documents = examples.withColumn("example_document", document)
    return (
        warehouse.storage("gold", "agent_query_examples")
        .replace(with_documents)
        .drop("keywords")
    )
