"""Tests for the helpers that join operator results back to corpus rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import skew_join_with_row_number, row_key
from tallyhouse.llm.mixing import plan_mix, explicit_weights
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.workers import apply_text_udf
from tallyhouse.sources.files import Folder, new_scratch_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, records


@pytest.mark.parametrize("flood_rows", [5, 1_000])
def test_duplicates_get_consecutive_row_numbers_regardless_of_skew(spark, flood_rows):
    rows = EDGE_CASE_ROWS + [(None, None, None)] * 200 + [(7, "again", "a")] * 50
    docs = make_corpus_df(spark, rows)
    key_counts = docs.groupBy(row_key().alias("key")).agg(F.count("*").alias("rows"))
    actual = records(
        skew_join_with_row_number(docs, row_key(), key_counts, "number", flood_rows)
    )
    expected = [
        (*row, row_number)
        for row, count in Counter(rows).items()
        for row_number in range(count)
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["source"], row["number"]) for row in actual
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("operator", "argument"),
    [(assign_shards, 2), (plan_mix, explicit_weights({"a": 1}))],
)
def test_only_operator_results_remain_in_scratch_storage(spark, operator, argument):
    scratch_root = Folder(spark, new_scratch_path(spark).rpartition("/")[0])
    scratch_root.make()
    existing_names = scratch_root.names()
    assert len(
        records(operator(make_corpus_df(spark, EDGE_CASE_ROWS), argument))
    ) == len(EDGE_CASE_ROWS)
    assert len(scratch_root.names() - existing_names) == 1


def test_text_udf_decodes_invalid_utf8_as_replacement_characters(spark):
    # This text is deliberately corrupted for the test.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        docs.select(apply_text_udf(spark, str.upper, "string")).first()[0] == "A\ufffdB"
    )
