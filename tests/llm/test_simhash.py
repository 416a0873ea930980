"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelstream.llm import corpus, queries, simhash
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.building import make_documents, read_shared_table, words


def reference_simhash(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [tokens[i : i + 3] for i in range(len(tokens) - 2)] or [tokens] * bool(
        tokens
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = {fp: {fp} for _, fp in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    for doc_id, fp in fingerprints:
        members = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp]
        ]
        canonical_id = min(
            (member for member in members if member is not None), default=None
        )
        yield doc_id, f"{fp:016x}", canonical_id, len(members)


def make_edge_case_rows():
    edited_words, rows = words(400, 1), []
    for step in range(60):
        edited_words[6 * step] = f"edit{step}"
        rows.append((200 - step, " ".join(edited_words)))
    short_texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo",
        "É a b",
        "é a b",
        "a a a a b",
    ]
    long_text = " ".join(words(20_000, 2))
    rows += [rows[-1], (None, "one"), (None, "no id"), (-1, long_text), (50, long_text)]
    return [*rows, *enumerate(short_texts)]


def test_groups_edge_case_and_shared_rows_with_hot_keys_sharded(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_ROWS_PER_SHARD", 2)
    shared_rows = collect_rows(
        read_shared_table(spark, "documents", "sf0.001").select("doc_id", "text")
    )
    rows = make_edge_case_rows() + [
        (1000 + doc_id, text) for doc_id, text in shared_rows
    ]
    expected = list(expected_groups(rows))
    tables = {"documents": make_documents(spark, rows)}
    assert_rows(queries.near_duplicate_groups(spark, tables), expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = make_edge_case_rows()
    canonical_rows = {
        row for row, group in zip(rows, expected_groups(rows)) if group[0] == group[2]
    }
    assert_rows(
        simhash.drop_near_duplicates(make_documents(spark, rows)),
        make_documents(spark, canonical_rows),
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 16), (2, 32), (3, 8), (4, 2)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)]
    bit_masks = [1, 2, 4, 8, 2**31, 2**32, 2**62, 2**63]
    unsigned = {
        c ^ sum(rng.sample(bit_masks, rng.randint(0, 4)))
        for c in centres
        for _ in range(25)
    }
    signed = sorted(value - 2**64 * (value >> 63) for value in unsigned)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in signed]
    )
    assert_rows(
        simhash.find_hamming_pairs(
            fingerprints_df, max_distance=distance, segments=segments
        ),
        [
            (a, b)
            for a, b in combinations(signed, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )
