"""Session and user memory for the assistant.

Collected lists of messages or sessions are bounded in size, regardless of history length.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.assistant.insights import (
    ANALYSIS_TYPES,
    session_context_aggregates,
    message_sort_key,
    tag_messages,
)
from tallyhouse.functions.measures import row_count
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.records import top_per_key
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import RAW_MESSAGES

# Message count thresholds for summarising a session (inclusive) and rotating its context (exclusive).
_SUMMARY_FROM, _ROTATE_ABOVE = 20, 50
# Maximum message count and characters per message, for the recent window and the shorter prompt excerpt.
_WINDOW_MESSAGES, _WINDOW_LENGTH = 5, 500
_PROMPT_MESSAGES, _EXCERPT_LENGTH = 3, 100
_MAX_RECENT_SESSIONS = 10
DEFAULT_HISTORY_LIMIT = 50


class UnknownSessionError(LookupError):
    """Raised when the requested session has no messages."""


def _deduplicate_messages(messages: DataFrame, max_length: int) -> DataFrame:
    """Truncate message text to `max_length` characters and drop duplicate messages."""
    excerpt = F.substring("message_text", 1, max_length).alias("excerpt")
    return messages.select(
        "message_id", "session_id", "user_id", "sent_at", "message_role", excerpt
    ).distinct()


def _duration_minutes() -> Column:
    seconds = (F.max("sent_at") - F.min("sent_at")).cast("decimal(20,6)")
    return seconds.cast("double") / 60


def summarise_sessions(messages: DataFrame) -> DataFrame:
    """Return each session's user, length, first and last message excerpts, and summary and rotation flags."""
    sessions = _deduplicate_messages(messages, _EXCERPT_LENGTH).groupBy("session_id")
    return sessions.agg(
        *alias_columns(
            user_id=F.min_by("user_id", message_sort_key()),
            started_at=F.min("sent_at"),
            turn_count=row_count(),
            duration_minutes=_duration_minutes(),
            first_question=F.min_by("excerpt", message_sort_key()),
            last_response=F.max_by("excerpt", message_sort_key()),
            needs_summary=row_count() >= _SUMMARY_FROM,
            should_rotate=row_count() > _ROTATE_ABOVE,
        )
    )


def recent_conversation(messages: DataFrame) -> DataFrame:
    """Return each session's latest messages, oldest first, as arrays and as formatted prompt text."""

    def format_prompt_line(message: Column) -> Column:
        speaker = F.when(message["message_role"] == "user", "User: ").otherwise(
            "Assistant: "
        )
        return F.concat(
            speaker, message["excerpt"].substr(1, _EXCERPT_LENGTH), F.lit("...")
        )

    deduplicated = _deduplicate_messages(messages, _WINDOW_LENGTH).fillna(
        {"excerpt": ""}
    )
    recent = top_per_key(
        deduplicated, ["session_id"], "sent_at DESC, message_id DESC", _WINDOW_MESSAGES
    )
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("sent_at", "message_id", "message_role", "excerpt"))
    )
    window = F.col("window")
    prompt_messages = F.slice(
        window, -F.least(F.size(window), F.lit(_PROMPT_MESSAGES)), _PROMPT_MESSAGES
    )
    return (
        recent.groupBy("session_id")
        .agg(sorted_messages.alias("window"))
        .select(
            "session_id",
            *alias_columns(
                recent_messages=window["excerpt"],
                recent_roles=window["message_role"],
                context_text=F.array_join(
                    F.transform(prompt_messages, format_prompt_line), "\n"
                ),
            ),
        )
    )


def last_messages(
    messages: DataFrame,
    count: int = DEFAULT_HISTORY_LIMIT,
    session_id: str | None = None,
) -> DataFrame:
    """Return the last `count` untruncated messages per session, or for `session_id` only, numbered oldest first."""
    if session_id is not None:
        messages = messages.filter(F.col("session_id") == F.lit(session_id))
        if messages.isEmpty():
            raise UnknownSessionError(f"There is no session {session_id!r}.")
    latest = top_per_key(
        messages.dropDuplicates(["message_id"]),
        ["session_id"],
        "sent_at DESC, message_id DESC",
        count,
    )
    message_count = row_count().over(Window.partitionBy("session_id"))
    return latest.select(
        "message_id",
        "session_id",
        *alias_columns(
            history_position=(message_count - F.col("place") + 1).cast("int"),
            message_count=message_count,
        ),
        "message_role",
        "sent_at",
        "message_text",
        "tool_names",
    )


def learn_preferences(messages: DataFrame) -> DataFrame:
    """Return each user's analysis types in order of first occurrence, session count and most recent sessions."""
    first_seen = {
        label: F.min(F.when(F.col("analysis_type") == label, message_sort_key()))
        for label in ANALYSIS_TYPES
    }
    first_occurrences = [
        F.when(
            sort_key.isNotNull(),
            F.struct(*alias_columns(at=sort_key, kind=F.lit(label))),
        )
        for label, sort_key in first_seen.items()
    ]
    users = (
        tag_messages(messages)
        .groupBy("user_id")
        .agg(
            *alias_columns(
                preferred_analysis_types=F.sort_array(
                    F.array_compact(F.array(*first_occurrences))
                )["kind"],
                session_count=F.count_distinct("session_id"),
            )
        )
    )

    user_sessions = messages.groupBy("user_id", "session_id").agg(
        F.max("sent_at").alias("last_sent_at")
    )
    latest = top_per_key(
        user_sessions,
        ["user_id"],
        "last_sent_at DESC, session_id",
        _MAX_RECENT_SESSIONS,
    )
    sorted_session_ids = F.sort_array(F.collect_list(F.struct("place", "session_id")))[
        "session_id"
    ]
    return users.join(
        latest.groupBy("user_id").agg(sorted_session_ids.alias("recent_sessions")),
        "user_id",
    )


def _build_session_contexts(messages: DataFrame) -> DataFrame:
    sessions = tag_messages(messages).distinct().groupBy("session_id")
    first_user_id = F.min_by("user_id", message_sort_key())
    return sessions.agg(
        *alias_columns(user_id=first_user_id, duration_minutes=_duration_minutes()),
        *session_context_aggregates(),
    )


def digest_long_sessions(messages: DataFrame) -> DataFrame:
    """Build a digest to replace the full history of each session that reaches the summary threshold."""
    long_sessions = _build_session_contexts(messages).filter(
        F.col("turn_count") >= _SUMMARY_FROM
    )
    # Default values for tags that were never set in the session.
    defaults = {
        "current_analysis_type": "Not specified",
        "vendor_focus": "Multiple vendors",
        "last_table_queried": "Various",
    }
    return long_sessions.fillna(defaults).select(
        "session_id", "user_id", "turn_count", "duration_minutes", *defaults
    )


def compose_memory_prompts(messages: DataFrame) -> DataFrame:
    """Build one prompt per session from the user's preferences, the current focus and the latest messages."""

    def format_line(label: str, value: Column | str) -> Column:
        return F.concat(F.lit(label), value)

    preferences = F.nullif(F.array_join("preferred_analysis_types", ", "), F.lit(""))
    focus = F.concat_ws(
        "\n",
        format_line("Turn: ", F.col("turn_count").cast("string")),
        format_line("Analysis: ", "current_analysis_type"),
        format_line("Vendor: ", "vendor_focus"),
    )
    prompt = F.concat_ws(
        "\n",
        format_line("Preferred analyses: ", preferences),
        F.when(F.col("turn_count") > 1, focus),
        format_line("Recent conversation:\n", "context_text"),
    )
    sessions = _build_session_contexts(messages).join(
        recent_conversation(messages), "session_id"
    )
    with_preferences = lookup_join(sessions, learn_preferences(messages), ["user_id"])
    return with_preferences.select(
        "session_id", "user_id", prompt.alias("memory_prompt")
    )


def session_summaries(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarise every session and flag those long enough to need a summary or a context rotation."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_sessions, RAW_MESSAGES
    )


def session_prompt_context(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the recent conversation window passed to the assistant for each session."""
    return Warehouse(spark, source_dir, **options).report(
        recent_conversation, RAW_MESSAGES
    )


def session_history(
    spark: SparkSession,
    source_dir: str,
    *,
    count: int = DEFAULT_HISTORY_LIMIT,
    session_id: str | None = None,
    **options,
) -> DataFrame:
    """Return the latest untruncated messages of one or all sessions, numbered chronologically."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        last_messages, RAW_MESSAGES, count=count, session_id=session_id
    )


def user_preferences(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each user's long-term memory: preferred analysis types and most recent sessions."""
    return Warehouse(spark, source_dir, **options).report(
        learn_preferences, RAW_MESSAGES
    )


def long_session_digests(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the length and topics of each long session, for the assistant to use instead of the full history."""
    return Warehouse(spark, source_dir, **options).report(
        digest_long_sessions, RAW_MESSAGES
    )


def session_memory_prompts(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the complete memory section of the assistant's prompt for each session."""
    return Warehouse(spark, source_dir, **options).report(
        compose_memory_prompts, RAW_MESSAGES
    )
