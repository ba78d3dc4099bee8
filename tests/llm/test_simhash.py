"""Tests for SimHash fingerprints against per-bit counts, and for near-duplicate search against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    make_random_text,
    records,
    find_component_min_ids,
)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "two Words", "a b c d", "a b c a b c a", "Ä\xa0b\x1fc\vD\re  f"],
)
def test_fingerprint_bits_are_set_by_strict_majority(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    ]
    assert fingerprint(text) % 2**64 == sum(1 << bit for bit in majority_bits)


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_near_duplicate_pairs_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63)}
    # The first cluster varies only in its low bits, which skews the buckets for the high segment.
    for bits in [range(10), *[range(64)] * 10]:
        centre = rng.getrandbits(64)
        for _ in range(40):
            fingerprints.add(
                (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3))))
                - 2**63
            )
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})),
        max_distance,
        bucket_rows=8,
    )
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert set(map(frozenset, pairs_df.collect())) == expected


def test_groups_match_connected_components(spark):
    rng = random.Random(5)
    texts = []
    for length in (5, 300, 1_000, 20_000):
        words = make_random_text(rng, length).split()
        for _ in range(12):
            words[rng.randrange(length)] = rng.choice(["this", "that"])
            texts.append(" ".join(words))
    rows = numbered(rng.sample(texts, len(texts))) + EDGE_CASE_ROWS
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1] or "") for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2
    ]
    actual = (
        group_near_duplicates(make_corpus_df(spark, rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        zip(ids, fingerprints, find_component_min_ids(ids, edges))
    )
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)


def test_deduplication_keeps_one_row_per_group(spark):
    deduped = identities(
        records(drop_near_duplicates(make_corpus_df(spark, EDGE_CASE_ROWS)))
    )
    assert deduped == Counter(EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 8))
    assert records(drop_near_duplicates(make_corpus_df(spark, []))) == []
