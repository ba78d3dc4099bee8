"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.sources.files import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    make_random_text,
    records,
)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def benchmark(spark, items):
    return make_corpus_df(spark, [(*item, None) for item in items]).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("broadcast_windows", [0, 1_000])
def test_hits_match_brute_force_search(spark, configure, broadcast_windows):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    long_item = make_random_text(rng, 25).split()
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:16])),
        (2, "Ärger im Büro"),
        (2, "Ärger im Büro"),
    ]
    items += [(None, "nameless item"), (4, None), (5, "?!"), (6, "solo")]
    texts = [
        " ".join(long_item[:9]),
        "_\0".join(long_item[3:18]).upper(),
        "ärger im Büro",
        "ÄRGER, im büro! Solo",
    ]
    texts += [
        "a nameless item",
        "solo solo",
        f"{make_random_text(rng, 40_000)} {' '.join(long_item[-10:])}",
    ]
    rows = numbered(texts) + EDGE_CASE_ROWS

    actual = records(
        find_contamination(
            make_corpus_df(spark, rows), benchmark(spark, items), 10, broadcast_windows
        )
    )
    assert identities(actual) == Counter(rows)
    for row in actual:
        words = tokenize_words(row["text"])
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, tokenize_words(text))
            for item_id, text in items
            if tokenize_words(text)
        ):
            ngram_size = min(10, len(item_words))
            ngrams = [
                item_words[start : start + ngram_size]
                for start in range(len(item_words) - ngram_size + 1)
            ]
            for start in range(len(words)):
                if words[start : start + ngram_size] in ngrams:
                    hit_positions |= set(range(start + 1, start + ngram_size + 1))
                    matched_ids.add(item_id)
        assert (row["n_words"], row["hit_words"]) == (len(words), sorted(hit_positions))
        assert row["item_ids"] == sorted(map(str, matched_ids - {None}))
    assert {row["doc_id"] for row in actual if row["hit_words"]} == {1, 3, 4, 5, 6}


def test_removes_contaminated_spans_or_documents(spark):
    rows = numbered(['"Keep: RED fox; keep, red-fox', "red fox", "a red hen", None])
    docs = make_corpus_df(spark, rows)
    items = benchmark(spark, [(1, "red fox")])
    cleaned_texts = {
        row["doc_id"]: row["text"]
        for row in records(remove_contaminated_spans(docs, items))
    }
    assert cleaned_texts == {0: '"Keep: keep, ', 1: "", 2: "a red hen", 3: None}
    assert identities(records(drop_contaminated(docs, items))) == Counter(rows[2:])


def test_plan_uses_broadcast_semi_join_and_no_python_udfs(
    spark, configure, monkeypatch
):
    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, *args, **kwargs)

    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialize(
        remove_contaminated_spans(
            make_corpus_df(spark, EDGE_CASE_ROWS), benchmark(spark, [(1, "same row")])
        )
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
    assert re.search(
        r"BroadcastHashJoin \[hash#.*LeftSemi|BroadcastHashJoin \[xxhash64.*LeftSemi",
        "".join(plans),
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert identities(
        records(
            drop_contaminated(
                make_corpus_df(spark, EDGE_CASE_ROWS), benchmark(spark, [])
            )
        )
    ) == Counter(EDGE_CASE_ROWS)
    assert (
        records(
            find_contamination(
                make_corpus_df(spark, []), benchmark(spark, [(1, "red fox")])
            )
        )
        == []
    )
