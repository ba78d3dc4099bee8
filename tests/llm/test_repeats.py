"""Tests for the suffix array against a naive sort, and for repeat removal against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.phrases import (
    CODE_BYTES,
    END_BITS,
    LENGTH_MASK,
    PhraseParser,
    word_codes,
)
from tallyhouse.llm.repeats import find_repeats, flag_repeats, remove_repeats
from tallyhouse.llm.suffix_array import with_suffix_ranks
from tallyhouse.sources.files import Scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    make_random_text,
    records,
    flag_repeated_ngrams,
)


@pytest.fixture
def working_tables(monkeypatch):
    """Capture the rows of the intermediate suffix and window comparison tables from the most recent search."""
    tables, original_keep = {}, Scratch.keep

    def spy_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        for name, column in {"suffixes": "in_doubt", "windows": "border_hash"}.items():
            if column in materialized_df.columns:
                tables[name] = records(materialized_df)
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    return tables


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    def get_windows(text):
        data = (text or "").encode()
        return [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]

    counts = Counter(window for _, text, _ in rows for window in get_windows(text))
    actual = records(find_repeats(make_corpus_df(spark, rows), min_bytes, **options))
    assert identities(actual) == Counter(rows)
    for row in actual:
        data = (row["text"] or "").encode()
        removal_mask = bytearray(len(data))
        for start, window in enumerate(get_windows(row["text"])):
            if counts[window] > 1:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        assert row["repeats"] == [{"start": run[0], "end": run[-1] + 1} for run in runs]
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return {row["doc_id"]: row["repeats"] for row in actual}


def test_suffix_ranks_match_sort_order_across_sequences(spark):
    rng = random.Random(1)
    sequences_by_id = {
        row_id: [
            [rng.randint(1, 2) for _ in range(rng.randint(1, 27))] for _ in range(12)
        ]
        + [[7] * 20]
        for row_id in range(5)
    } | {5: [[3]], 6: [[1], [2]]}
    rows = [
        (row_id, sum(sequences, []), list(map(len, sequences)))
        for row_id, sequences in sequences_by_id.items()
    ]
    with Scratch(spark) as scratch:
        sequences_df = scratch.keep(
            spark.createDataFrame(
                pa.table(list(zip(*rows)), ["id", "symbols", "lengths"])
            ).coalesce(1)
        )
        ranked = with_suffix_ranks(sequences_df, 27, scratch).collect()

    suffix_by_rank = {}
    for row in ranked:
        suffixes = [
            sequence[start:]
            for sequence in sequences_by_id[row.id]
            for start in range(len(sequence))
        ]
        suffix_by_rank |= dict(zip(row.ranks, suffixes, strict=True))
    assert len(suffix_by_rank) == sum(len(row.symbols) for row in ranked)
    assert [suffix_by_rank[rank] for rank in sorted(suffix_by_rank)] == sorted(
        suffix_by_rank.values()
    )


def test_400_byte_repeats_have_exact_byte_offsets(spark):
    rng = random.Random(2)
    passage = make_random_text(rng, 300)
    boilerplate = make_random_text(rng, 90)
    original = make_random_text(rng, 600)
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{passage[500:899]}>",
        f"({passage[500:899]})",
    ]
    texts += [passage[1000:1200], passage[1200:1400], passage[1000:1400]]
    texts += ["ü€😀" * 30 + original[:200]] * 2
    texts += [
        f"{make_random_text(rng, rng.randint(0, 40))}{boilerplate}{make_random_text(rng, rng.randint(0, 40))}"
        for _ in range(80)
    ]
    for _ in range(30):
        words = original.split()
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(len(words))] = rng.choice(["é", "è", ""])
        texts.append(" ".join(words))
    in_doc_repeat = make_random_text(rng, 80)
    texts += [
        f"{in_doc_repeat} {make_random_text(rng, 30_000)} {in_doc_repeat}",
        "x" + "a long refrain, again and again. " * 900 + "y",
    ]

    repeats = assert_matches_brute_force(
        spark, numbered(texts) + EDGE_CASE_ROWS, 400, page_rows=64
    )
    assert repeats[0] == repeats[1] == [{"start": 1, "end": 401}]
    assert repeats[2] == repeats[3] == repeats[6] == []


def test_frequent_passage_boundaries_are_compared_in_small_batches(
    spark, working_tables
):
    rng = random.Random(6)
    boilerplate = make_random_text(rng, 90)
    texts = [
        f"{make_random_text(rng, 30)} {boilerplate} {make_random_text(rng, 30)}"
        for _ in range(1_500)
    ]
    assert_matches_brute_force(
        spark,
        numbered(texts)
        + [(None, texts[0], None), (1, boilerplate, "a")]
        + EDGE_CASE_ROWS,
        400,
    )

    unresolved_rows = [
        row
        for row in working_tables["suffixes"]
        if row["in_doubt"] and row["block"] == 0
    ]
    max_page_size = max(Counter(row["page"] for row in unresolved_rows).values())
    assert (
        max(Counter((row["page"], row["lot"]) for row in unresolved_rows).values())
        < max_page_size / 3
    )


def test_finds_overlapping_repeats_with_binary_alphabet(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 90))) for _ in range(60)]
    texts += [
        "c" * 13,
        "d" * 14,
        "e" * 200,
        "f" + "gh" * 100 + "i",
        "f" + "gh" * 6,
        "hghghghghghi",
    ]
    assert_matches_brute_force(spark, numbered(texts), 13)


def test_removal_preserves_nulls_and_replaces_truncated_utf8(spark):
    rows = numbered(["ä shared ending", "Ĥ shared ending", "nothing in common", None])
    texts = {
        row["doc_id"]: row["text"]
        for row in records(remove_repeats(make_corpus_df(spark, rows), 12))
    }
    assert texts == {0: "�", 1: "�", 2: "nothing in common", 3: None}


def test_empty_input_has_no_repeats(spark):
    assert records(find_repeats(make_corpus_df(spark, []))) == []


def test_repeat_flags_respect_exact_word_threshold(spark):
    rng = random.Random(5)
    original = make_random_text(rng, 600)
    boilerplate = make_random_text(rng, 52)
    in_doc_repeat = make_random_text(rng, 51)
    texts = [
        f"a {original}",
        f"b {original}",
        "x" * 401,
        "y " * 51,
        "z " * 52,
        " " * 300,
        f"{in_doc_repeat} and {in_doc_repeat}",
    ]
    texts += [make_random_text(rng, 51)] * 2 + [make_random_text(rng, 50)] * 2
    texts += [
        f"{make_random_text(rng, rng.randint(0, 9))} {boilerplate} {make_random_text(rng, 3)}"
        for _ in range(40)
    ]
    for start in range(0, 540, 9):
        excerpt = rng.choice([" ", "\t", "\r\n"]).join(
            original.split()[start : start + rng.randint(49, 52)]
        )
        texts.append(
            f"{make_random_text(rng, rng.randint(0, 9))} {excerpt} {make_random_text(rng, rng.randint(0, 9))}"
        )
    rows = numbered(texts) + EDGE_CASE_ROWS

    actual = records(flag_repeats(make_corpus_df(spark, rows), page_rows=16))
    assert identities(actual) == Counter(rows)
    ngram_flags = flag_repeated_ngrams(
        [(row["text"] or "").encode() for row in actual], 51
    )
    reasons = [
        (bool(row["repeats"]), has_repeated_ngram)
        for row, has_repeated_ngram in zip(actual, ngram_flags)
    ]
    assert len(set(reasons)) == 4
    assert [row["has_repeats"] for row in actual] == list(map(any, reasons))


def test_only_word_aligned_windows_are_shuffled(spark, working_tables):
    rng = random.Random(7)
    boilerplate_words = make_random_text(rng, 56).split()
    excerpts = [
        " ".join(boilerplate_words[rng.randint(0, 5) : rng.randint(51, 56)])
        for _ in range(300)
    ]
    rows = (
        numbered(
            f"{make_random_text(rng, 20)} {excerpt} {make_random_text(rng, 20)}"
            for excerpt in excerpts
        )
        + EDGE_CASE_ROWS
    )

    actual = records(flag_repeats(make_corpus_df(spark, rows)))
    assert identities(actual) == Counter(rows)
    assert [row["has_repeats"] for row in actual] == flag_repeated_ngrams(
        [(row["text"] or "").encode() for row in actual], 51
    )
    shuffled_spans = [
        row["span"]
        for row in working_tables["windows"]
        if row["border_hash"] is not None
    ]
    assert {(span >> END_BITS) % CODE_BYTES for span in shuffled_spans} == {0}


def test_texts_below_word_threshold_are_not_flagged(spark):
    actual = records(
        flag_repeats(make_corpus_df(spark, numbered([" " * 200, "x" * 200, None])))
    )
    assert [row["has_repeats"] for row in actual] == [False] * 3


@settings(deadline=None)
@given(
    st.lists(
        st.text("aé\0\x08\t\n\r\x0e ", max_size=20).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_words_map_one_to_one_to_codes(texts):
    pairs = set()
    for text, encoded in zip(
        texts, word_codes(pa.array(texts)).to_pylist(), strict=True
    ):
        codes = [
            encoded[start : start + CODE_BYTES]
            for start in range(0, len(encoded), CODE_BYTES)
        ]
        pairs |= set(zip(text.split(), codes, strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({code for _, code in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.binary(min_size=40, max_size=300), min_size=1, max_size=5))
def test_phrase_parsing_is_independent_of_other_texts_in_batch(texts):
    parser = PhraseParser(40)
    batch_ids = parser.parse(pa.array(texts))["names"].to_pylist()
    assert batch_ids == [
        parser.parse(pa.array([text]))["names"][0].as_py() for text in texts
    ]
    assert all(
        0 < phrase_id & LENGTH_MASK <= parser.stride
        for ids in batch_ids
        for phrase_id in ids[:-1]
    )
