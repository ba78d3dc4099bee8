"""Tests for Huffman code optimality and lossless token file round trips."""

import heapq
import os
import random
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.huffman import CHECKPOINT_INTERVAL, CanonicalCode, code_lengths
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import encoder_for
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    numbered,
    make_random_text,
    records,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return encoder_for(Path(tokenizer_file).read_text("utf-8"))


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=20))
def test_loose_length_limit_matches_standard_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert code_lengths(np.array(counts), 20) @ np.array(counts) == cost


def test_code_is_optimal_under_tight_length_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 130])
    feasible = (
        lengths
        for lengths in product(range(1, 5), repeat=7)
        if sum(2.0**-bits for bits in lengths) <= 1
    )
    lengths = code_lengths(counts, 4)
    assert lengths.max() == 4
    assert lengths @ counts == min(counts @ lengths for lengths in feasible)
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(counts, 2)


def test_codes_are_canonical():
    payload, _ = CanonicalCode(np.array([2, 1, 3, 0, 3])).encode(np.array([1, 0, 2, 4]))
    assert (
        f"{int.from_bytes(payload[:2]):016b}" == "0" + "10" + "110" + "111" + "0000000"
    )


@settings(deadline=None)
@given(st.integers(1, 3_000), st.integers(1, 500), st.integers(9, 25))
def test_decoding_can_begin_at_any_checkpoint(n_tokens, vocab_size, max_bits):
    ids = np.random.default_rng(n_tokens).zipf(1.3, n_tokens) % vocab_size
    code = CanonicalCode(code_lengths(np.bincount(ids), max_bits))
    payload, checkpoints = code.encode(ids)
    for checkpoint_index in (0, len(checkpoints) - 1):
        remaining_ids = ids[checkpoint_index * CHECKPOINT_INTERVAL :]
        assert (
            code.decode(
                payload, checkpoints[checkpoint_index:], len(remaining_ids)
            ).tolist()
            == remaining_ids.tolist()
        )


TEXT_FRAGMENTS = [
    "Don",
    "'t",
    "'",
    "ÉtÉ",
    "ß",
    "×",
    "İ",
    "ΟΣ",
    "é",
    "́",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "!?",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.text(max_size=3)
        | st.text(st.characters(max_codepoint=255), max_size=3)
    )
)
def test_encoder_matches_tokenizers_library(encoder, library_ids, fragments):
    texts = ["".join(fragments), "", *fragments]
    encoded = encoder(pa.array(["sliced off", *texts], pa.binary())[1:]).to_pylist()
    assert [np.frombuffer(ids, encoder.typecode).tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_round_trip_returns_all_documents_in_doc_id_order(
    spark, tmp_path, tokenizer_file, library_ids
):
    rng = random.Random(1)
    rows = (
        numbered(
            [
                *(make_random_text(rng, rng.randint(1, 200)) for _ in range(60)),
                make_random_text(rng, 30_000),
            ]
        )
        + EDGE_CASE_ROWS
    )
    write_token_files(
        make_corpus_df(spark, rng.sample(rows, len(rows))),
        str(tmp_path),
        tokenizer_file,
        1,
        block_ids=1_000,
    )

    actual = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    stored_tokens = [
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ]
    assert Counter(stored_tokens) == Counter(
        (doc_id, *library_ids(text), 1) for doc_id, text, _ in rows
    )
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    sorted_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row["doc_id"] for row in actual] == sorted_doc_ids
    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    assert [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ] == sorted_doc_ids


def test_round_trip_handles_empty_input(spark, tmp_path, tokenizer_file):
    write_token_files(make_corpus_df(spark, []), str(tmp_path), tokenizer_file, 1)
    assert records(read_token_files(spark, str(tmp_path))) == []
