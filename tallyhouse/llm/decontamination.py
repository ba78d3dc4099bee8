"""Detect and remove benchmark contamination in a corpus, so that a model is not trained on its evaluation data.

The hashes of all benchmark word n-grams are broadcast. Each document n-gram is looked up in that set during
the corpus scan, and only the matches are then verified by exact word comparison. Only built-in Spark functions
are used.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import skew_join, text_key, text_or_empty
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import Scratch, materialize

NGRAM_SIZE = 10
# Maximum number of 8-byte n-gram hashes to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_NGRAMS = 20_000_000
# The equivalent limit for the 16-byte keys of contaminated texts.
MAX_BROADCAST_TEXTS = 2_000_000

_SEPARATOR_CHARS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Java regexes match a class of single characters with a lookup table, which is much faster than a class of ranges.
_ESCAPED_SEPARATORS = "".join(
    f"\\x{ord(character):02x}" for character in _SEPARATOR_CHARS
)
_WORD_PATTERN = f"[^{_ESCAPED_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add `n_words`, `hit_words` and `item_ids` to every document.

    Each benchmark item (`item_id`, `text`) is split into n-grams of `ngram_size` words. A shorter item yields one
    n-gram, and an item without words yields none. `hit_words` holds the one-based positions of the words covered by
    any matching n-gram. `item_ids` holds the distinct ids of the matching items as sorted strings; an item with a
    null id contributes to `hit_words` but is not listed. Both arrays are empty for clean, empty or null text.
    """
    words = F.array_remove(F.split(text_or_empty(), f"[{_ESCAPED_SEPARATORS}]"), "")
    with_word_count = docs.withColumn("n_words", F.size(words).cast("long"))
    annotated = skew_join(
        with_word_count,
        text_key(),
        _aggregate_hits_by_text(docs, benchmark, ngram_size, max_broadcast_ngrams),
    )
    return annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop documents containing a benchmark n-gram. Clean duplicates and empty or null texts are kept unchanged."""
    hits = _aggregate_hits_by_text(
        docs, benchmark, ngram_size, MAX_BROADCAST_NGRAMS
    ).select("key")
    return skew_join(
        docs,
        text_key(),
        F.broadcast(hits) if hits.count() <= MAX_BROADCAST_TEXTS else hits,
        "left_anti",
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Run `find_contamination` and remove each matched word and its trailing separators from `text`."""
    annotated = find_contamination(docs, benchmark, ngram_size)
    text, hits = F.col("text"), F.col("hit_words")
    tokens = F.regexp_extract_all(
        text, F.lit(f"{_WORD_PATTERN}[{_ESCAPED_SEPARATORS}]*"), 0
    )
    previous_hits = F.slice(F.array_prepend(hits, 0), 1, F.size(hits))
    hit_mask = F.flatten(
        F.zip_with(
            previous_hits,
            hits,
            lambda prev, hit: F.array_append(
                F.array_repeat(F.lit(0), hit - prev - 1), 1
            ),
        )
    )
    clean_tokens = F.zip_with(
        tokens, hit_mask, lambda token, is_hit: F.when(is_hit == 1, "").otherwise(token)
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_ESCAPED_SEPARATORS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
    return annotated.withColumn(
        "text", F.when(F.size(hits) > 0, clean_text).otherwise(text)
    )


def _split_words() -> Column:
    normalised = F.translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATOR_CHARS,
        ascii_lowercase + " " * len(_SEPARATOR_CHARS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def _explode_ngrams(texts: DataFrame, id_col: str) -> DataFrame:
    """Explode `words` into one row per n-gram (`window`) of `length` words, with its `start` position."""
    last_start = F.size("words") - F.col("length") + 1
    starts = F.when(
        (F.col("length") > 0) & (last_start > 0), F.sequence(F.lit(1), last_start)
    )
    exploded = texts.select("*", F.explode(starts).alias("start"))
    return exploded.select(
        id_col,
        "start",
        "length",
        F.slice("words", F.col("start"), F.col("length")).alias("window"),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its hash and the ids of the items that contain it."""
    items = benchmark.select(
        *alias_columns(item_id=F.col("item_id").cast("string"), words=_split_words())
    )
    ngrams = _explode_ngrams(
        items.withColumn("length", F.least(F.size("words"), F.lit(ngram_size))),
        "item_id",
    )
    grouped = ngrams.groupBy(
        "length",
        *alias_columns(hash=F.xxhash64("window"), phrase=F.concat_ws(" ", "window")),
    )
    return grouped.agg(F.collect_set("item_id").alias("item_ids"))


def _find_candidate_ngrams(
    docs: DataFrame, benchmark_ngrams: DataFrame, max_broadcast_ngrams: int
) -> DataFrame:
    """Return the corpus n-grams whose hash matches a benchmark n-gram."""
    ngram_count, lengths = benchmark_ngrams.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    hashes = benchmark_ngrams.select("hash")
    texts = docs.select(*alias_columns(key=text_key(), words=_split_words()))
    ngrams = _explode_ngrams(
        texts.withColumn("length", F.explode(F.lit(lengths).cast("array<int>"))), "key"
    )
    return (
        ngrams.withColumn("hash", F.xxhash64("window"))
        .join(
            F.broadcast(hashes) if ngram_count <= max_broadcast_ngrams else hashes,
            "hash",
            "left_semi",
        )
        .select("key", "start", F.concat_ws(" ", "window").alias("phrase"))
    )


def _aggregate_hits_by_text(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_broadcast_ngrams: int
) -> DataFrame:
    """Return `hit_words` and `item_ids` per contaminated text, materialized so Spark has accurate size statistics."""

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    with Scratch(docs.sparkSession) as scratch:
        benchmark_ngrams = scratch.keep(_build_benchmark_ngrams(benchmark, ngram_size))
        verified = lookup_join(
            _find_candidate_ngrams(docs, benchmark_ngrams, max_broadcast_ngrams),
            benchmark_ngrams,
            ["phrase"],
            "inner",
        )
        positions = F.sequence("start", F.col("start") + F.col("length") - 1)
        return materialize(
            verified.groupBy("key").agg(
                *alias_columns(
                    hit_words=collect_sorted_union(positions),
                    item_ids=collect_sorted_union(F.col("item_ids")),
                )
            )
        )
