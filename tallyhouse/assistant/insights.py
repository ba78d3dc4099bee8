"""Extract topic tags from assistant replies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import row_count
from tallyhouse.functions.parsing import null_if_blank
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import RAW_MESSAGES

# Maps keywords to analysis types, in priority order: the first matching entry wins.
_ANALYSIS_KEYWORDS = {
    "consolidation": "consolidation",
    "consolidate": "consolidation",
    "spend": "spend_analysis",
    "inventory": "inventory",
    "reorder": "inventory",
}
ANALYSIS_TYPES = tuple(dict.fromkeys(_ANALYSIS_KEYWORDS.values()))
# Maps each session context column to the message tag whose latest value it holds.
CONTEXT_TAGS = {
    "current_analysis_type": "analysis_type",
    "vendor_focus": "vendor_focus",
    "last_table_queried": "table_queried",
}
# Marts that can be inferred from a tool name.
_TRACKED_MARTS = ("vendor_scorecard", "spend_analytics", "inventory_health")
_VENDOR_ID_PATTERN = r"VND-[0-9]+"
_SNIPPET_LENGTH = 200


def message_sort_key() -> Column:
    """Return a chronological sort key for messages, breaking ties by `message_id` (storage order)."""
    return F.struct("sent_at", "message_id")


def tag_messages(messages: DataFrame) -> DataFrame:
    """Replace each message's role, text and tools with four tag columns.

    Tags are null for anything but assistant replies. Supports streaming DataFrames.
    """
    is_reply = F.col("message_role") == "assistant"
    text = F.col("message_text")
    lowercase_text = F.col("folded_text")
    marts_by_tool = F.transform(
        F.when(is_reply, F.col("tool_names")),
        lambda tool: first_match(
            (mart, tool.contains(mart)) for mart in _TRACKED_MARTS
        ),
    )
    tags = {
        "analysis_type": first_match(
            (label, lowercase_text.contains(keyword))
            for keyword, label in _ANALYSIS_KEYWORDS.items()
        ),
        "vendor_focus": F.when(
            lowercase_text.contains("vendor"),
            null_if_blank(F.regexp_extract(text, _VENDOR_ID_PATTERN, 0)),
        ),
        "recommendation_snippet": F.when(
            lowercase_text.contains("recommend"), text.substr(1, _SNIPPET_LENGTH)
        ),
        "table_queried": F.try_element_at(F.array_compact(marts_by_tool), F.lit(-1)),
    }
    tagged = messages.withColumn(
        "folded_text", F.when(is_reply, F.lower(text))
    ).withColumns(tags)
    return tagged.drop("message_role", "message_text", "folded_text", "tool_names")


def tag_replies(messages: DataFrame) -> DataFrame:
    """Return one tagged row per reply. Deduplicates after tagging to avoid shuffling the full message text."""
    replies = messages.filter(F.col("message_role") == "assistant")
    return tag_messages(replies).drop("user_id", "sent_at").distinct()


def session_context_aggregates() -> list[Column]:
    """Return aggregate expressions for a session's counts, last activity and latest non-null tag values.

    Expects tagged, deduplicated messages.
    """

    def latest_non_null(tag: str) -> Column:
        return F.max_by(tag, F.when(F.col(tag).isNotNull(), message_sort_key()))

    return alias_columns(
        turn_count=row_count(),
        last_activity=F.max("sent_at"),
        **{column: latest_non_null(tag) for column, tag in CONTEXT_TAGS.items()},
        insight_count=F.count("recommendation_snippet"),
    )


def message_insights(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Tag every reply with its analysis type, vendor focus, queried mart and recommendation snippet."""
    return Warehouse(spark, source_dir, **options).report(tag_replies, RAW_MESSAGES)
