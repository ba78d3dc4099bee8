"""Score documents for toxicity with a factorization machine over hashed terms.

Terms are lowercased words and their prefixes, which act as language-independent stems. Feature hashing maps them to
a fixed range, so no vocabulary is stored. Features are binary, so a single insult is not diluted in a long text.
The model is trained on a bounded sample of labelled documents, then scores each full text without a shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RangeHasher,
    from_binary_array,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
)
from tallyhouse.llm.corpus import valid_utf8_text, text_key
from tallyhouse.llm.factorization import FactorizationMachine
from tallyhouse.llm.workers import distribute_library, chunk_texts
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.files import Scratch

THRESHOLD = 0.3
# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 30_000
FACTOR_RANK = 8

_HASH_BITS = 24
_STEM_LENGTHS = (3, 5, 7)
# Maximum number of predictive terms (cues), which are terms that occur significantly more often in toxic texts.
_MAX_PREDICTIVE_TERMS = 2_048
# Minimum G-test statistic for a predictive term. About 1 in 10,000 terms reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 15.0
# Maximum number of context terms: the most frequent remaining terms, which are fitted with a tighter prior.
_MAX_CONTEXT_TERMS = 256
_CUE_SCALES = (3.0, 0.3)
_CONTEXT_SCALES = (0.05, 0.05)
_CHUNK_BYTES = 1 << 18
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the term hash for each of its features."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rank: int = FACTOR_RANK,
) -> ToxicityModel:
    """Train a model on the documents labelled in `labels_df` (`doc_id`, `toxic`), sampling at most `max_examples`.

    Labels with a null id or value are ignored. Examples are deduplicated by id and by text, and are toxic if any of
    their labels is. With only one class, all texts get the same score; with no examples, all texts score 0.
    """
    distribute_library(docs_df.sparkSession)
    labels_by_doc = labels_df.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    deduped_labels_df = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    ).orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(deduped_labels_df.limit(max_examples)), "doc_id"
    )
    docs_by_text = labelled_df.groupBy(text_key().alias("key"))
    with Scratch(docs_df.sparkSession) as scratch:
        train_df = scratch.keep(
            docs_by_text.agg(
                *alias_columns(text=F.first(valid_utf8_text()), toxic=F.max("toxic"))
            )
        )
        predictive_terms, context_terms = _select_terms(train_df, scratch)
        terms = np.array(predictive_terms + context_terms, np.int64)

        def pack_features(texts: pa.Array) -> pa.Array:
            rows = (
                row
                for presence in _iter_presence_matrices(texts, terms)
                for row in np.packbits(presence, axis=1)
            )
            return pa.array([row.tobytes() for row in rows], pa.binary())

        features = F.arrow_udf(pack_features, "binary")("text").alias("features")
        sample = (
            train_df.select("key", "toxic", features)
            .orderBy("key")
            .limit(max_examples)
            .toArrow()
        )
    if not len(sample):
        return ToxicityModel(
            terms, FactorizationMachine(-np.inf, np.zeros(0), np.zeros((0, rank)))
        )
    packed_features = from_binary_array(sample["features"].combine_chunks())[0].reshape(
        len(sample), (len(terms) + 7) // 8
    )
    prior_scales = np.repeat(
        [_CUE_SCALES, _CONTEXT_SCALES],
        [len(predictive_terms), len(context_terms)],
        axis=0,
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            packed_features, np.asarray(sample["toxic"]), *prior_scales.T, rank
        ),
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 that depends only on the text. Empty or null text is scored as having no terms."""
    return docs_df.withColumn("score", _score_column(docs_df, model))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Duplicate rows are all kept or all dropped."""
    return docs_df.filter(_score_column(docs_df, model) < threshold)


def _score_column(docs_df: DataFrame, model: ToxicityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.machine.probabilities(presence.astype(np.float64))
            for presence in _iter_presence_matrices(texts, model.terms)
        ]
        return pa.array(np.concatenate(scores))

    distribute_library(docs_df.sparkSession)
    return F.arrow_udf(score, "double")(valid_utf8_text())


@cache
def _build_alphanumeric_mask() -> np.ndarray:
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk, yield the number of texts, and the text index and hash of every term."""
    for chunk in chunk_texts(texts, _CHUNK_BYTES, _CHUNK_ROWS):
        lowercased = [f"{text.lower()} " for text in texts[chunk].to_pylist()]
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
        word_boundaries = np.flatnonzero(
            np.diff(_build_alphanumeric_mask().take(code_points), prepend=False)
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        text_indices = (
            np.searchsorted(
                lengths_to_offsets(list(map(len, lowercased))), starts, "right"
            )
            - 1
        )
        hasher = RangeHasher(code_points)
        index_arrays = [text_indices]
        hash_arrays = [~hasher(starts, ends)]
        for length in _STEM_LENGTHS:
            (word_indices,) = np.nonzero(ends - starts >= length)
            index_arrays.append(text_indices[word_indices])
            hash_arrays.append(
                hasher(starts[word_indices], starts[word_indices] + length)
            )
        yield len(lowercased), np.concatenate(index_arrays), (
            np.concatenate(hash_arrays) >> (64 - _HASH_BITS)
        ).view(np.int64)


def _iter_presence_matrices(texts: pa.Array, terms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean document-term matrix for each chunk of texts."""
    feature_index_by_hash = np.zeros(1 << _HASH_BITS, np.uint16)
    feature_index_by_hash[terms] = np.arange(1, len(terms) + 1)
    for text_count, text_indices, term_hashes in _iter_term_hashes(texts):
        presence = np.zeros((text_count, len(terms) + 1), bool)
        presence[text_indices, feature_index_by_hash.take(term_hashes)] = True
        yield presence[:, 1:]


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    term_lists = []
    for text_count, text_indices, term_hashes in _iter_term_hashes(texts):
        packed_pairs = np.sort(text_indices << _HASH_BITS | term_hashes)
        text_indices, term_hashes = np.divmod(
            packed_pairs[run_start_mask(packed_pairs)], 1 << _HASH_BITS
        )
        term_lists.append(
            to_list_array(
                term_hashes.astype(np.int32),
                np.bincount(text_indices, minlength=text_count),
            )
        )
    return pa.concat_arrays(term_lists)


def _select_terms(train_df: DataFrame, scratch: Scratch) -> tuple[list[int], list[int]]:
    """Select the predictive terms and context terms. All other terms are too rare or too uninformative to model."""
    class_counts = alias_columns(
        toxic=F.count_if("toxic"), clean=F.count_if(~F.col("toxic"))
    )
    total_toxic, total_clean = map(F.lit, train_df.agg(*class_counts).first())
    terms = F.explode_outer(
        F.arrow_udf(_extract_distinct_terms, "array<int>")("text")
    ).alias("term")
    counts_df = (
        train_df.select("toxic", terms)
        .groupBy("term")
        .agg(*class_counts)
        .dropna()
        .filter("toxic + clean > 1")
    )

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (positives + negatives))).otherwise(
                0
            )
            for count in (positives, negatives)
        )

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    split_log_likelihood = log_likelihood(toxic_count, clean_count) + log_likelihood(
        total_toxic - toxic_count, total_clean - clean_count
    )
    counts_df = scratch.keep(
        counts_df.withColumn(
            "evidence",
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)),
        )
    )
    is_predictive = (F.col("evidence") >= _SIGNIFICANCE_THRESHOLD) & (
        toxic_count * total_clean > clean_count * total_toxic
    )
    predictive_df = (
        counts_df.filter(is_predictive)
        .orderBy(F.desc("evidence"), "term")
        .limit(_MAX_PREDICTIVE_TERMS)
    )
    context_df = (
        counts_df.filter(~is_predictive)
        .orderBy((toxic_count + clean_count).desc(), "term")
        .limit(_MAX_CONTEXT_TERMS)
    )
    return [row.term for row in predictive_df.collect()], [
        row.term for row in context_df.collect()
    ]
