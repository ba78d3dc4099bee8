"""Group near-duplicate documents using SimHash fingerprints indexed by deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs in
at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. Similar fingerprints
then share a signature, so an equi-join finds candidate pairs and a Hamming distance check verifies them, with no
false negatives. These longer segments give much smaller buckets than the d + 1 segments of an exact-match index.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import row_key, temp_column_name
from tallyhouse.llm.workers import apply_text_udf, get_shuffle_partitions
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Buckets with more fingerprints than this are salted to split their comparisons across tasks.
MAX_BUCKET_ROWS = 256

_HASH_SEED = 42
_FINGERPRINT_BITS = 64


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with `doc_id`, `key` (its `row_key`), `fingerprint`, `component_id` and `kept`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is the smallest id
    in the document's connected component, and is null only if all ids in the component are null. `kept` flags the
    document with that id and its duplicate rows; ties between different texts with the same id are broken by
    digest. Texts without words have a fingerprint of zero, which is matched like any other.
    """
    spark = docs.sparkSession
    fingerprint_expr = apply_text_udf(
        spark, lambda text: fingerprint(text, shingle_words), "long"
    )
    with Scratch(spark) as scratch:
        doc_fingerprints = scratch.keep(
            docs.select(
                "doc_id", *alias_columns(key=row_key(), fingerprint=fingerprint_expr)
            )
        )
        distinct_fingerprints = scratch.keep(
            doc_fingerprints.select("fingerprint").distinct()
        )
        components = connected_components(
            find_near_duplicate_pairs(distinct_fingerprints, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        grouped = lookup_join(doc_fingerprints, components, ["fingerprint"])
        grouped = scratch.keep(
            grouped.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives = grouped.groupBy("component").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
        )
        label_columns = alias_columns(
            component_id="first.doc_id", kept="key = first.key"
        )
        return materialize(
            lookup_join(grouped, representatives, ["component"]).select(
                *doc_fingerprints.columns, *label_columns
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per `group_near_duplicates` group: the one with the smallest id."""
    key_col = temp_column_name()
    kept_keys = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(kept_keys.hint("merge"), key_col, "left_semi")
        .drop(key_col)
    )


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash, setting each bit that is set in over half of its shingle hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return all (`source`, `target`) pairs of distinct fingerprints within Hamming distance `max_distance`.

    For each wildcard position, fingerprints with a 0 bit are joined to those with a 1 bit. Identical segments
    would match at every wildcard position, so they are paired only at the lowest one. The same pair may be found
    in more than one segment.
    """
    segments = _segment_masks(max_distance)
    bucket_keys = ["wildcard", "variant"]
    # Repartition before exploding, since even a small file of fingerprints produces many signatures.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    signatures = lookup_join(
        _build_signatures(repartitioned, segments),
        _find_skewed_buckets(fingerprints, segments, bucket_rows),
        bucket_keys,
    )
    num_salts = F.coalesce("salts", F.lit(1))
    is_bit_set = F.getbit("fingerprint", "wildcard") == 1
    is_lowest_bit = F.col("wildcard").isin([bits[0] for bits in segments])
    sources = signatures.filter(~is_bit_set | is_lowest_bit).select(
        *bucket_keys,
        *alias_columns(
            source="fingerprint", salt=F.pmod(F.hash("fingerprint"), num_salts)
        )
    )
    targets = signatures.filter(is_bit_set | is_lowest_bit).select(
        *bucket_keys,
        *alias_columns(
            target="fingerprint", salt=F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    )
    hamming_distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    candidate_pairs = sources.join(targets.hint("merge"), [*bucket_keys, "salt"])
    return candidate_pairs.filter(hamming_distance.between(1, max_distance)).select(
        "source", "target"
    )


def _segment_masks(max_distance: int) -> dict[range, int]:
    """Map each segment's range of bit positions to its bitmask."""
    num_segments = max_distance // 2 + 1
    segments = (
        range(
            _FINGERPRINT_BITS * i // num_segments,
            _FINGERPRINT_BITS * (i + 1) // num_segments,
        )
        for i in range(num_segments)
    )
    return {bits: sum(1 << bit for bit in bits) for bits in segments}


def _long_array_literal(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _build_signatures(fingerprints: DataFrame, segments: dict[range, int]) -> DataFrame:
    """Explode each fingerprint into one row per `wildcard` bit, with the segment's other bits in `variant`."""
    masks = _long_array_literal(
        [mask ^ (1 << bit) for bits, mask in segments.items() for bit in bits]
    )
    exploded = fingerprints.select(
        "*", F.posexplode(masks).alias("wildcard", "variant")
    )
    return exploded.withColumn(
        "variant", F.col("fingerprint").bitwiseAND(F.col("variant"))
    )


def _find_skewed_buckets(
    fingerprints: DataFrame, segments: dict[range, int], bucket_rows: int
) -> DataFrame:
    """Return the number of `salts` per skewed bucket, using segment counts, which are cheaper than signature counts."""
    skewed_segments = (
        fingerprints.select(
            "*", F.explode(_long_array_literal(list(segments.values()))).alias("mask")
        )
        .groupBy(
            "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("fingerprint")
        )
        .agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("salts"))
        .filter(F.col("salts") > 1)
    )
    segment_signatures = _build_signatures(skewed_segments, segments).filter(
        F.getbit("mask", "wildcard") == 1
    )
    return materialize(
        segment_signatures.groupBy("wildcard", "variant").agg(
            F.max("salts").alias("salts")
        )
    )
