"""The context of each assistant session, updated incrementally as messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.assistant.insights import CONTEXT_TAGS, message_sort_key, tag_messages
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import RAW_MESSAGES
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.upserts import serial_block

_COUNT_COLUMNS = ("turn_count", "insight_count")
# Each tag is stored with the sort key of the message that set it, so a late-arriving message cannot overwrite it.
_SET_BY_COLUMNS = {tag_name: f"{tag_name}_set_by" for tag_name in CONTEXT_TAGS}


class SessionContextStream(StreamJob):
    """Updates session contexts from new messages, deduplicating against seen IDs partitioned by serial block."""

    name = "session_context"
    extracts = (RAW_MESSAGES,)
    key = ("session_id",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.seen = self.table("messages", ["serial"], serial_block("serial"))

    def transform(self, messages: DataFrame) -> DataFrame:
        """Map each message to a single-message session context for later aggregation."""
        return tag_messages(messages).select(
            *alias_columns(
                serial="string(message_id)",
                session_id="session_id",
                turn_count="1L",
                last_activity="sent_at",
                insight_count="bigint(recommendation_snippet IS NOT NULL)",
                **CONTEXT_TAGS,
                **{
                    _SET_BY_COLUMNS[tag_name]: F.when(
                        F.isnotnull(tag_col), message_sort_key()
                    )
                    for tag_name, tag_col in CONTEXT_TAGS.items()
                },
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate messages within and across batches, then aggregate them into their session contexts."""
        contexts = self.seen.keep_newest(batch_df, batch_id, recency=["serial"]).select(
            *batch_df.columns[1:]
        )
        if self.target.last_batch(before=batch_id) is not None:
            contexts = contexts.unionByName(
                self.target.read(matching=contexts.select(*self.key), before=batch_id)
            )
        agg_exprs = alias_columns(
            **{name: F.sum(name) for name in _COUNT_COLUMNS},
            **{
                tag_name: F.max_by(tag_name, set_by_col)
                for tag_name, set_by_col in _SET_BY_COLUMNS.items()
            },
            **{
                name: F.max(name)
                for name in ("last_activity", *_SET_BY_COLUMNS.values())
            },
        )
        self.target.upsert(contexts.groupBy(*self.key).agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        """Return each session's turn count, last activity, latest tags and recommendation count."""
        return self.target.read().select(
            *self.key, "turn_count", "last_activity", *CONTEXT_TAGS, "insight_count"
        )


def stream_session_context(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Stream all assistant messages into the session context table, and return it."""
    return SessionContextStream(Warehouse(spark, source_dir, **options)).backfill()
