"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The remaining
0.4 is sampled: each document has an inclusion probability p and a random number u, and documents are selected in
ascending order of (u / (1 - u)) / (p / (1 - p)). The sample size is fixed in advance and, like the targets, is
measured in words. Only the last document is selected for its length: it is the next in order that covers the
shortfall. A source therefore misses its target by at most half a document, and a small source by far less.

Ranks and running totals are computed in slices, so no single task processes a huge source or millions of sources.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    skew_join_with_row_number,
    row_key,
    temp_column_name,
    text_or_empty,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import SortedSlices
from tallyhouse.sources.files import Scratch, materialize

MAX_COPIES = 3

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Relative tolerance within which a source is considered to have met its target.
_TARGET_TOLERANCE = 0.005
_OTHER_WHITESPACE = "\t\n\v\f\r"


def explicit_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source in `weights`, using `default` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *map(F.lit, chain.from_iterable(weights.items()))
        ).cast("map<string, double>")
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default)),
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = (
            SortedSlices.of(sources, [F.asc_nulls_last("source")])
            .with_running_sum("weight", F.lit(1))
            .rows()
        )
        return ranked.withColumn(
            "weight",
            F.lit(list(map(float, weights)))[(F.col("weight") - 1) % len(weights)],
        )

    return add_weights


def favour_full_documents(size: Column) -> Column:
    """Return a priority that grows logarithmically with word count, so fragments are sampled less often."""
    return F.log2(size + 2)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Callable[[Column], Column] = favour_full_documents,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A budget of `share` times the total word count is allocated to the sources by weight. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the others. Null is treated as its own
    source. Documents with no words contribute nothing to a target but are sampled like any other. Duplicate rows
    are sampled consecutively. Sampling depends only on `seed` and the rows' ids, sources and texts, so it is
    deterministic across reruns and task retries.

    Args:
        priority: Maps a document's size to a positive number to which its inclusion probability is proportional.
    """
    doc_sizes = docs.select(
        "source", *alias_columns(key=row_key("source"), size=_word_count())
    )
    sampled_count_col = temp_column_name()
    row_number_col = temp_column_name()
    with Scratch(docs.sparkSession) as scratch:
        unique_docs = scratch.keep(
            doc_sizes.groupBy("source", "key", "size").agg(F.count("*").alias("rows"))
        )
        unique_docs = unique_docs.withColumns(
            {
                "stratum": F.struct("source"),
                "words": F.col("rows") * F.col("size"),
                "priority": priority(F.col("size")),
            }
        )
        sources = unique_docs.groupBy("stratum", "source").agg(
            *alias_columns(
                source_size=F.sum("words"),
                priority_words=F.sum(F.col("words") * F.col("priority")),
            )
        )
        weighted_sources = scratch.keep(weighting(scratch.keep(sources)))
        targets = scratch.keep(
            _with_targets(weighted_sources, share, max_copies, scratch)
        ).drop("source")
        sample = _top_up_sample(
            scratch.keep(
                _sample_copies(
                    lookup_join(unique_docs, targets, ["stratum"]),
                    max_copies,
                    seed,
                    scratch,
                )
            )
        )
        plan = materialize(
            sample.select(
                "key", "rows", "size", "source_size", "target", "copies", "drawn"
            )
        )
    docs_with_plan = skew_join_with_row_number(
        docs,
        row_key("source"),
        plan.withColumnRenamed("drawn", sampled_count_col),
        row_number_col,
    )
    is_sampled = (F.col(row_number_col) < F.col(sampled_count_col)).cast("int")
    return docs_with_plan.withColumn("copies", F.col("copies") + is_sampled).drop(
        sampled_count_col, row_number_col
    )


def mix_sources(docs: DataFrame, weighting: Weighting, **options: object) -> DataFrame:
    """Repeat each row, unchanged, by the number of `copies` that `plan_mix` assigns it with the same options."""
    required_cols = ["doc_id", "source", "text"]
    aliases = [
        name if name in required_cols else temp_column_name() for name in docs.columns
    ]
    docs_with_plan = plan_mix(docs.toDF(*aliases), weighting, **options)
    exploded = docs_with_plan.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    )
    return exploded.select(*aliases).toDF(*docs.columns)


def _word_count() -> Column:
    """Count words separated by ASCII whitespace. Literal replace and split is several times faster than a regex."""
    text = text_or_empty()
    for char in _OTHER_WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("long")


def _with_targets(
    sources: DataFrame, share: float, max_copies: int, scratch: Scratch
) -> DataFrame:
    """Add each source's `target` using water-filling, which finds a common number of words per unit of weight.

    Sources reach capacity in ascending order of capacity per weight. Capping a prefix of that order and splitting
    the remaining budget among the other sources gives a candidate rate. The correct rate is the largest candidate.
    """
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = (
        SortedSlices.of(
            sources.filter(weight > 0), [capacity / weight, "source"], scratch
        )
        .with_running_sum("capacity_so_far", capacity)
        .with_running_sum("weight_so_far", weight)
        .rows()
    )
    remaining_words = share * (total_words or 0) - (F.col("capacity_so_far") - capacity)
    remaining_weight = (total_weight or 0) - (F.col("weight_so_far") - weight)
    words_per_weight = (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * words_per_weight)
    )


def _sample_copies(
    unique_docs: DataFrame, max_copies: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Add the guaranteed `copies` and `drawn`, the number of identical rows sampled for an extra copy within budget."""
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sample_words = F.col("target") - F.col("copies") * F.col("source_size")
    inclusion_prob = F.least(
        F.try_divide(sample_words * F.col("priority"), F.col("priority_words")),
        F.lit(1.0),
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2.0**52
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    scored = unique_docs.withColumn(
        "copies", F.least(F.floor(sampling_rate), F.lit(max_copies)).cast("int")
    )
    scored = scored.withColumns(
        {"odds_ratio": odds_ratio, "sample_words": sample_words}
    )

    sorted_slices = SortedSlices.of(scored, ["source", "odds_ratio", "key"], scratch)
    running_totals = sorted_slices.with_running_sum(
        "words_so_far", F.col("words"), within=["source"]
    ).rows()
    remaining_words = sample_words - (F.col("words_so_far") - F.col("words"))
    max_rows = F.coalesce(
        F.floor(F.try_divide(remaining_words, F.col("size"))), F.col("rows")
    )
    return running_totals.withColumn(
        "drawn",
        F.when(remaining_words > 0, F.least(max_rows, F.col("rows")))
        .otherwise(0)
        .cast("long"),
    )


def _top_up_sample(sample: DataFrame) -> DataFrame:
    """Sample one more row per source if it reduces the error: the first that meets the target, or else the closest."""
    shortfalls = sample.groupBy("stratum").agg(
        *alias_columns(gap="max(sample_words) - sum(drawn * size)")
    )
    abs_error = F.abs(F.col("size") - F.col("gap"))
    candidates = lookup_join(
        sample.filter("drawn < rows"), shortfalls, ["stratum"]
    ).filter(abs_error < F.col("gap"))
    best_candidate = F.min(
        F.struct(
            F.greatest(abs_error, F.col("target") * _TARGET_TOLERANCE),
            "odds_ratio",
            "key",
        )
    )
    top_up_keys = candidates.groupBy("stratum").agg(
        best_candidate["key"].alias("closing_key")
    )
    is_top_up = F.col("key").eqNullSafe(F.col("closing_key"))
    return lookup_join(sample, top_up_keys, ["stratum"]).withColumn(
        "drawn", F.col("drawn") + is_top_up.cast("int")
    )
