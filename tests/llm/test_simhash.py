import random
from itertools import combinations

import numpy as np
import pytest

from ratingmill.llm import gray_index, simhash
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.samples import make_documents, random_text, replace_random_words


def make_clustered_hashes(count):
    """Generate unique hashes a few bits from one of three centres, so that many share a block."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3)) for _ in range(count)
    )
    return np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    )


def are_close(a, b, distance=2):
    return int(a ^ b).bit_count() <= distance


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_gray_index_finds_exactly_the_pairs_within_hamming_distance(
    monkeypatch, distance
):
    monkeypatch.setattr(gray_index, "_FRONTIER", 50)
    hashes = make_clustered_hashes(201)
    batches = gray_index.GrayIndex(hashes).close_pairs(distance)
    pairs = combinations(range(len(hashes)), 2)
    expected = [(i, j) for i, j in pairs if are_close(hashes[i], hashes[j], distance)]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_connectivity_is_preserved_across_segments(spark, as_if_huge):
    hashes = make_clustered_hashes(150)
    fingerprints = frame(
        spark, "doc_id long, fingerprint long", enumerate(hashes.view(np.int64))
    )
    edges = {
        frozenset(edge)
        for edge in simhash.link_similar_fingerprints(fingerprints, 2, 4).collect()
    }
    ids = {doc_id: doc_id for doc_id in range(len(hashes))}
    actual = plain.connected_components(ids, lambda a, b: {a, b} in edges)
    assert actual == plain.connected_components(dict(enumerate(hashes)), are_close)


def test_near_duplicate_components_match_brute_force(spark):
    original = random_text(0, 300)
    texts = [replace_random_words(original, 1 + seed % 4, seed) for seed in range(30)]
    texts += [
        None,
        "",
        "\t",
        "One",
        "one\x0bTWO",
        "É a b",
        "é a b",
        "a a a a b",
        random_text(1, 40_000),
    ]
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in enumerate(texts)}
    expected = plain.connected_components(fingerprints, are_close)
    actual = simhash.near_duplicate_components(
        make_documents(spark, enumerate(texts))
    ).collect()
    assert {
        doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in actual
    } == fingerprints
    assert {doc_id: component for doc_id, _, component in actual} == expected


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_schema(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (None, a),
        (5, None),
        (6, ""),
        (7, b),
        (7, c),
        (8, c),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, a), (None, a), (5, None), (7, min(b, c))],
    )
