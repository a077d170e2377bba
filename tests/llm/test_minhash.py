import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingmill.llm import minhash
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.samples import make_documents, random_text, replace_random_words


@settings(deadline=None)
@given(st.lists(st.text("aA \n\x00é", max_size=40), min_size=1, max_size=6))
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    hashes = minhash.MinHash().shingles(pa.array([text.encode() for text in texts]))
    expected_shingles = [plain.shingles(text, 5) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected_shingles))
    pairs = set(zip(hashes.values, sum(expected_shingles, [])))
    assert len(pairs) == len(set(hashes.values)) == len(set(sum(expected_shingles, [])))


def test_estimates_jaccard_similarity_over_full_text(spark):
    long_text = random_text(1, 150_000)
    pairs = [
        (None, " \n"),
        ("A b", "a\tB"),
        ("", "a"),
        (long_text, f"{long_text} {random_text(2, 150_000)}"),
    ]
    texts = frame(spark, "left string, right string", pairs)
    fingerprints = minhash.with_fingerprints(texts, {"left": "left", "right": "right"})
    actual = [
        score
        for (score,) in fingerprints.select(
            minhash.estimate_similarity("left", "right")
        ).collect()
    ]
    assert actual == [1, 1, 0, pytest.approx(0.5, abs=0.15)]


def test_clusters_match_brute_force_when_buckets_are_split_into_blocks(spark):
    original = random_text(0, 100)
    shared_prefix = random_text(1, 70)
    texts = [
        *(replace_random_words(original, 1 + seed % 3, seed) for seed in range(40)),
        *(
            f"{shared_prefix} {random_text(seed // 2, 14)} end{seed}"
            for seed in range(100, 130)
        ),
        *[
            original,
            original.upper().replace("SS", "ß").replace("É", "é"),
            None,
            "",
            " ",
            "a b",
        ],
    ]
    shingle_sets = {
        doc_id: set(plain.shingles(text, 5)) for doc_id, text in enumerate(texts)
    }
    expected = plain.connected_components(
        shingle_sets, lambda a, b: plain.jaccard(a, b) >= 0.8
    )
    assert 20 < len(set(expected.values())) < 50
    docs = make_documents(spark, [*enumerate(texts), (3, texts[3]), (None, original)])
    clusters = minhash.cluster_near_duplicates(docs, block_rows=3)
    assert_rows(clusters, [*expected.items(), (3, expected[3]), (None, None)])


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(0, 14).split()
    # These documents have 10, 8 and 6 shingles.
    docs = make_documents(spark, [(n, " ".join(words[:n])) for n in (14, 12, 10)])
    assert_rows(minhash.cluster_near_duplicates(docs), [(14, 12), (12, 12), (10, 10)])


def test_empty_input_returns_no_clusters(spark):
    assert_rows(minhash.cluster_near_duplicates(make_documents(spark, [])), [])
