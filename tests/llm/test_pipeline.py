"""End-to-end pipeline tests on a synthetic corpus. A mild placeholder word stands in for toxic language."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tallyhouse.llm.queries import read_table
from tallyhouse.sources.files import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    make_random_text,
    records,
)

QUESTION = "which of these ten made up words is not like the others"


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(rows, toxic_ids=()):
        make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        labels = {
            "doc_id": range(150),
            "toxic": [int(doc_id in toxic_ids) for doc_id in range(150)],
        }
        pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": [QUESTION]}),
            tmp_path / "benchmark.parquet",
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_affects_only_its_target_rows(spark, folder_with):
    rng = random.Random(1)
    clean = [
        (doc_id, make_random_text(rng, 30), rng.choice("abc"))
        for doc_id in range(40, 160)
    ]
    clean += [
        (160, make_random_text(rng, 20_000), "c"),
        *(EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 8)),
    ]
    toxic = [
        (doc_id, f"{make_random_text(rng, 30)} nitwit", "a")
        for doc_id in (*range(40), 200)
    ]
    duplicates = [(201, clean[0][1].upper(), "b"), (202, f"{clean[120][1]} more", "a")]
    duplicates += [EDGE_CASE_ROWS[i] for i in (1, 2, 4, 6)]
    leaked = [(203, f"{make_random_text(rng, 30)}. {QUESTION.title()}?", "c")]
    source_dir = folder_with(clean + toxic + duplicates + leaked, toxic_ids=range(40))

    docs_df = read_table(spark, source_dir, "documents")
    results = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, source_dir))
        results.append(records(docs_df))

    non_toxic, deduped, decontaminated, mixed, sharded = map(identities, results)
    assert (non_toxic, deduped, decontaminated) == (
        Counter(clean + duplicates + leaked),
        Counter(clean + leaked),
        Counter(clean),
    )
    assert set(mixed) <= set(clean)
    assert max(mixed.values()) == 3
    assert sharded == mixed
    assert len({(row["shard"], row["slot"]) for row in results[-1]}) == mixed.total()


def test_build_resumes_from_last_completed_stage_after_write_failure(
    spark, folder_with, tmp_path, monkeypatch
):
    rows = [(doc_id, "word " * doc_id, "a") for doc_id in range(40)]
    source_dir = folder_with(rows)
    output_dir = str(tmp_path / "built")
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            calls.append(condition)
            return docs_df.filter(condition)

        return stage

    def build(*stages, resume):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "second", "shards"], stages))
        )
        calls.clear()
        return corpus_pipeline.build(spark, source_dir, output_dir, resume)

    first = make_filter_stage("doc_id >= 5")
    second = make_filter_stage("doc_id < 30")
    with pytest.raises(PySparkException, match="stopped"):
        build(
            first,
            make_filter_stage("if(doc_id < 30, true, raise_error('stopped'))"),
            resume=False,
        )
    shards = build(first, second, corpus_pipeline.sharded, resume=True)["shards"]
    assert calls == ["doc_id < 30"]
    assert identities(records(shards.read(spark))) == Counter(rows[5:30])
    for shard in range(8):
        files = sorted(Path(shards.path, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(max(slots) + 1))

    assert (
        build(first, second, corpus_pipeline.sharded, resume=True)["shards"] == shards
    )
    build(make_filter_stage("doc_id >= 25"), resume=False)
    assert build(first, second, resume=True)["second"].read(spark).count() == 5


def test_empty_corpus_produces_empty_output(spark, folder_with):
    result_df = corpus_pipeline.run(spark, folder_with([]))
    assert result_df.columns[-2:] == ["shard", "slot"]
    assert result_df.isEmpty()
