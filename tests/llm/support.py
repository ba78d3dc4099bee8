"""Small test corpora and helpers. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "words",
    "rows",
    "hash",
    "item",
    "count",
    "start",
    "bytes",
    "_key_hash",
    "_slice",
    "a.b",
)
# Nulls in every column, empty and whitespace-only texts, a duplicate row, and an ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n", "a"),
    (None, "a text without any id", "b"),
    (None, None, None),
    (9004, "the same row twice", "b"),
    (9004, "the same row twice", "b"),
    (9005, "one id, first text ÄÖ 😀", ""),
    (9005, "one id and quite another text", "a"),
]


def make_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def numbered(texts: Iterable[str | None]) -> list[tuple]:
    """Convert texts to corpus rows with a single source and sequential IDs starting at 0."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) rows and add all `COLLIDING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows], CORPUS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))
    )


def records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dicts, asserting that any colliding columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    if "a.b" in df.columns:
        assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return rows


def identities(found: list[dict]) -> Counter:
    """Count the occurrences of each (doc_id, text, source) tuple in the collected rows."""
    return Counter((row["doc_id"], row["text"], row["source"]) for row in found)


def flag_repeated_ngrams(texts: list[bytes], ngram_size: int) -> list[bool]:
    """Flag each text containing a word n-gram that occurs more than once, within or across texts."""
    ngrams_per_text = [
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in map(bytes.split, texts)
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        any(ngram_counts[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_per_text
    ]


def find_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
