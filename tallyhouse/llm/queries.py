"""Queries that run each operator with production parameters on a full table from a corpus directory.

The directory contains the Parquet tables `documents`, `benchmark`, `labels` and `embeddings`. Each query returns
an audit report with one row per input row, summarising texts, spans and files as counts and hashes.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embeddings import link_near_duplicates
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.mixing import plan_mix, cyclic_weights
from tallyhouse.llm.personal_data import BASE_KINDS, find_personal_data
from tallyhouse.llm.repeats import flag_repeats
from tallyhouse.llm.sharding import assign_shards, stored_size_bytes
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.files import new_scratch_path

NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# DuckDB reference implementation of `benchmark_contamination`, written for readability. Tests compare the two.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)
), tails AS (
    SELECT id, is_item, size, place,
        list(word) OVER (PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, is_item, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts)
), windows AS (
    SELECT id AS item_id, ahead AS words FROM tails WHERE is_item AND len(ahead) = least(size, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(words))) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(words)) FROM windows)) AS width FROM tails WHERE NOT is_item)
    JOIN windows ON ahead[:width] = words
), totals AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_hit=F.size("hit_words").cast("long"),
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
            contaminated=F.size("hit_words") > 0,
        ),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 400 bytes and hash the remaining bytes.

    `has_repeats` flags documents with such a passage, or with a shorter repeated passage of more than 50 words.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return flag_repeats(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *alias_columns(
            n_bytes=n_bytes,
            n_removed=n_bytes - F.length("kept_bytes"),
            n_spans=F.size("repeats").cast("long"),
            kept_sha256=F.sha2("kept_bytes", 256),
        ),
        "has_repeats",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return train_toxicity_model(
        docs, read_table(docs.sparkSession, corpus_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Use the `held_out` rows to evaluate generalisation."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, corpus_dir)).select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(),
            score="score",
            predicted=(F.col("score") >= THRESHOLD).cast("int"),
        ),
    )


def token_file_index(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as encoded token ids, read it back, and return each document's offset, length and checksum.

    Files are written to a new shared directory. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = new_scratch_path(spark)
    write_token_files(
        read_table(spark, corpus_dir, "documents"), path, tokenizer_file, EOS_TOKEN_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count emails, IP addresses, card and phone numbers per document, and list all PII spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256),
            spans=format_spans("spans"),
        ),
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's link count, component and `kept` flag, using a 0.98 cosine threshold within each label."""
    linked = link_near_duplicates(read_table(spark, corpus_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def licence_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains, and their most restrictive category."""
    return scan_licences(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *alias_columns(
            n_licences=F.size("licences").cast("long"),
            licences=F.array_join("licences", ","),
        ),
        "licence_category",
        "licence_scope",
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size. Identical texts share a shard."""
    audit_columns = {
        "size": stored_size_bytes(),
        "text_crc32": F.crc32(text_or_empty().cast("binary")),
        "law": F.lit("bytes"),
    }
    assigned = assign_shards(
        read_table(spark, corpus_dir, "documents").withColumns(audit_columns),
        NUM_SHARDS,
    )
    return assigned.select(
        "doc_id",
        *audit_columns,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling 1, 2, 3 and the total size preserved."""
    plan = plan_mix(
        read_table(spark, corpus_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", *alias_columns(taken="size * copies")
    )
