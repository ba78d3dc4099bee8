"""Tests for the report queries on a full sample corpus, against single-process reference implementations."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import BASE_KINDS, personal_spans
from tallyhouse.llm.simhash import fingerprint
from tests.llm.support import make_random_text, records, flag_repeated_ngrams
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def documents(tiny_source):
    return (
        pq.read_table(f"{tiny_source}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture
def report(spark, tiny_source, documents):
    """Return a function that runs a query, checks its schema and pairs each document with its single result row."""

    def run_query(query, columns):
        result_df = query(spark, tiny_source)
        assert ", ".join(map(" ".join, result_df.dtypes)) == f"doc_id bigint, {columns}"
        actual = sorted(records(result_df), key=lambda row: row["doc_id"])
        assert [row["doc_id"] for row in actual] == [doc["doc_id"] for doc in documents]
        return list(zip(documents, actual))

    return run_query


def test_contamination_matches_reference_sql(spark, sample_source):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_source}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(queries.BENCHMARK_CONTAMINATION_SQL))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, sample_source).toArrow(), expected
    )


def test_repeated_passages(report):
    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, has_repeats boolean"
    pairs = report(queries.repeated_passages, columns)
    texts = [doc["text"].encode() for doc, _ in pairs]
    windows = [
        [hash(text[start : start + 400]) for start in range(len(text) - 399)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows, has_repeated_ngram, (_, row) in zip(
        texts, windows, flag_repeated_ngrams(texts, 51), pairs
    ):
        mask = bytearray(b"." * len(text))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            mask[start : start + 400] = b"x" * 400
        kept_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        )
        n_spans = len(re.findall(b"x+", mask))
        has_repeats = n_spans > 0 or has_repeated_ngram
        assert list(row.values())[1:] == [
            len(text),
            len(text) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
            has_repeats,
        ]


def test_repeat_of_over_50_short_words_is_flagged_but_not_removed(spark, tmp_path):
    rng = random.Random(4)
    over_limit = make_random_text(rng, 51)
    at_limit = make_random_text(rng, 50)
    texts = [
        f"a {over_limit} b",
        f"c {over_limit} d",
        f"e {at_limit} f",
        f"g {at_limit} h",
        make_random_text(rng, 500),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = sorted(
        records(queries.repeated_passages(spark, str(tmp_path))),
        key=lambda row: row["doc_id"],
    )
    assert [row["has_repeats"] for row in actual] == [True, True, False, False, False]
    assert [row["kept_sha256"] for row in actual] == [
        sha256(text.encode()).hexdigest() for text in texts
    ]


def test_toxicity_scores(report):
    for doc, row in report(
        queries.toxicity_scores, "held_out boolean, score double, predicted int"
    ):
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.3)


def test_token_file_index(report):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    start = 0
    for doc, row in report(
        queries.token_file_index, "start bigint, n_tokens bigint, ids_crc32 bigint"
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            zlib.crc32(ids.tobytes()),
        )
        start += len(ids)


def test_personal_data_findings(report):
    count_columns = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    for doc, row in report(
        queries.personal_data_findings,
        f"{count_columns}, base_sha256 string, spans string",
    ):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in personal_spans(doc["text"])
        ]
        base_spans = [
            [span for span in spans if span.startswith(f"{kind}:")]
            for kind in BASE_KINDS
        ]
        digest = sha256(",".join(sum(base_spans, [])).encode()).hexdigest()
        assert list(row.values())[1:] == [
            *map(len, base_spans),
            digest,
            ",".join(spans),
        ]


def test_embedding_groups(spark, tiny_source):
    result_df = queries.embedding_groups(spark, tiny_source)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        result_df.count()
        == pq.read_metadata(f"{tiny_source}/embeddings.parquet").num_rows
    )


def test_licence_findings(report):
    columns = "n_licences bigint, licences string, licence_category string, licence_scope string"
    for doc, row in report(queries.licence_findings, columns):
        assert row["n_licences"] == len(
            set(re.findall("(?im)^.*(?:license|rights reserved).*$", doc["text"]))
        )


def test_balanced_shards(report):
    columns = "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    shard_sizes = Counter()
    for doc, row in report(queries.balanced_shards, columns):
        assert (row["size"], row["text_crc32"]) == (
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())


def test_simhash_groups(report):
    for doc, row in report(
        queries.simhash_groups, "fingerprint string, component_id bigint"
    ):
        assert row["fingerprint"] == f"{fingerprint(doc['text']) % 2**64:016x}"


def test_source_mix(report):
    pairs = report(
        queries.source_mix,
        "size bigint, source_size bigint, target double, taken bigint",
    )
    targets = {doc["source"]: row["target"] for doc, row in pairs}
    assert sum(targets.values()) == pytest.approx(
        sum(len(doc["text"].split()) for doc, _ in pairs)
    )
    for source, target in targets.items():
        source_rows = [row for doc, row in pairs if doc["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
