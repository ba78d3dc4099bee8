"""Tests for the toxicity model on held-out documents. Mild placeholder words stand in for toxic language."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.factorization import FactorizationMachine
from tallyhouse.llm.queries import read_table, toxicity_scores
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    make_random_text,
    records,
)


def make_labels_df(spark, pairs):
    columns = [pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "toxic"]))


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(-0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = np.array([1.0, 0, 1, 1, 0, 1])
    interactions = sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j]
        for i in range(6)
        for j in range(i)
    )
    assert model.probabilities(x[None])[0] == pytest.approx(
        1 / (1 + np.exp(0.5 - x @ model.weights - interactions))
    )


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    rng = random.Random(2)
    # Each word is equally frequent in toxic and non-toxic texts, so only word pairs predict the label.
    phrase_labels = {
        "rotten martians": 1,
        "rotten apples": 0,
        "green martians": 0,
        "green apples": 1,
    }
    phrases = rng.choices(list(phrase_labels), k=4_000)
    docs_df = make_corpus_df(
        spark,
        numbered(
            f"{make_random_text(rng, 8)} {phrase} {make_random_text(rng, 8)}"
            for phrase in phrases
        ),
    )
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, phrase_labels[phrase])
            for doc_id, phrase in enumerate(phrases[:3_600])
        ],
    )

    def held_out_accuracy(rank):
        scored = records(
            score_toxicity(
                docs_df.filter("doc_id >= 3600"),
                train_toxicity_model(docs_df, labels_df, rank=rank),
            )
        )
        return np.mean(
            [
                (row["score"] >= 0.5) == phrase_labels[phrases[row["doc_id"]]]
                for row in scored
            ]
        )

    assert held_out_accuracy(rank=8) > 0.98
    assert held_out_accuracy(rank=0) < 0.8


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    scored_df = (
        toxicity_scores(spark, source_dir)
        .join(read_table(spark, source_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.collect()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_handles_edge_cases_and_toxic_word_at_end_of_long_text(spark):
    rng = random.Random(3)
    training_rows = numbered(
        make_random_text(rng, 20) + " Nitwit!" * (doc_id % 5 == 0)
        for doc_id in range(200)
    )
    long_text = make_random_text(rng, 80_000)
    non_toxic_rows = [(300, long_text, "a"), *EDGE_CASE_ROWS]
    docs_df = make_corpus_df(
        spark, [*training_rows, *non_toxic_rows, (301, f"{long_text} “NITWITS”", "a")]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    model = train_toxicity_model(
        docs_df,
        make_labels_df(spark, [*labels, (0, 1), (None, 1), (9004, None), (9001, 0)]),
        150,
    )
    expected = [row for row in training_rows if row[0] % 5] + non_toxic_rows
    assert identities(records(drop_toxic(docs_df, model))) == Counter(expected)


def test_handles_empty_labels_or_documents(spark):
    model = train_toxicity_model(
        make_corpus_df(spark, EDGE_CASE_ROWS), make_labels_df(spark, [])
    )
    assert [
        row["score"]
        for row in records(score_toxicity(make_corpus_df(spark, EDGE_CASE_ROWS), model))
    ] == [0.0] * len(EDGE_CASE_ROWS)
    model = train_toxicity_model(
        make_corpus_df(spark, EDGE_CASE_ROWS), make_labels_df(spark, [(9001, 0)])
    )
    assert len(
        records(drop_toxic(make_corpus_df(spark, EDGE_CASE_ROWS), model))
    ) == len(EDGE_CASE_ROWS)
    assert records(score_toxicity(make_corpus_df(spark, []), model)) == []
