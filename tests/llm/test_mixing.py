"""Tests for source mixing, covering hand-computed targets and properties of the resulting sample."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    mix_sources,
    plan_mix,
    cyclic_weights,
    explicit_weights,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    make_random_text,
    records,
)


def get_planned_amounts(plan, *group_cols):
    amounts = Counter()
    for row in plan:
        amounts[*(row[name] for name in group_cols)] += row["copies"] * row["size"]
    return amounts


def test_redistributes_excess_from_capped_sources(spark):
    rng = random.Random(1)
    sources = ["B"] * 820 + ["a"] * 10 + ["é"] * 100 + [None] * 70
    rows = [
        (doc_id, make_random_text(rng, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    plan = records(plan_mix(make_corpus_df(spark, rows), cyclic_weights([1, 2, 3])))
    # With 10,000 words, a and é hit their caps first. Their excess caps the null source, and B gets the rest.
    targets = {"B": 4_600, "a": 300, "é": 3_000, None: 2_100}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert get_planned_amounts(plan, "source") == {
        (source,): num_words for source, num_words in targets.items()
    }
    assert {row["copies"] for row in plan if row["source"] == "B"} == {0, 1}


def test_edge_case_rows_meet_targets_regardless_of_input_order(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, make_random_text(rng, rng.randint(0, 60)), rng.choice("aab"))
        for doc_id in range(300)
    ]
    rows += [(500, "a third of\vall\trows", "c")] * 160 + [
        (501, make_random_text(rng, 5_000), "d"),
        *EDGE_CASE_ROWS,
    ]
    weighting = explicit_weights({"a": 2, "b": 5, "c": 1, "d": 0}, default=1)
    plan = records(plan_mix(make_corpus_df(spark, rows), weighting))
    assert identities(plan) == Counter(rows)
    planned_amounts = get_planned_amounts(plan, "source")
    for row in plan:
        assert row["size"] == len((row["text"] or "").split())
        assert 0 <= row["copies"] <= 3
        assert abs(planned_amounts[(row["source"],)] - row["target"]) <= 30

    expected_counts = identities([row for row in plan for _ in range(row["copies"])])
    shuffled_df = make_corpus_df(spark, rng.sample(rows, len(rows))).withColumn(
        "target", F.lit("mine")
    )
    mixed_rows = records(mix_sources(shuffled_df, weighting))
    assert identities(mixed_rows) == expected_counts
    assert {row["target"] for row in mixed_rows} == {"mine"}


def test_small_source_meets_target_with_long_document_at_cutoff(spark):
    rows = [
        (doc_id, "word " * size, f"s{doc_id // 2}")
        for doc_id, size in enumerate([900, 100] * 20)
    ]
    plan = records(
        plan_mix(make_corpus_df(spark, rows), cyclic_weights([1]), share=0.1)
    )
    assert set(get_planned_amounts(plan, "source").values()) == {100}


def test_inclusion_probability_is_proportional_to_priority(spark):
    rows = [(doc_id, "word " * (1 + doc_id % 2), "a") for doc_id in range(6_000)]
    plan = records(
        plan_mix(
            make_corpus_df(spark, rows),
            explicit_weights({"a": 1}),
            share=0.5,
            priority=lambda size: size,
        )
    )
    # Inclusion probabilities of 0.3 and 0.6 are proportional to document size and sample half of the 9,000 words.
    assert get_planned_amounts(plan, "size") == pytest.approx(
        {(1,): 900, (2,): 3_600}, abs=80
    )


def test_handles_empty_corpus_and_blank_documents(spark):
    assert records(mix_sources(make_corpus_df(spark, []), cyclic_weights([1]))) == []
    plan = records(
        plan_mix(make_corpus_df(spark, EDGE_CASE_ROWS[:3]), cyclic_weights([1]))
    )
    assert [(row["size"], row["target"], row["copies"]) for row in plan] == [
        (0, 0, 0)
    ] * 3
