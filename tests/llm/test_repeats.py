import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingmill.llm import anchors, bwt
from ratingmill.llm.repeats import ChunkSizes, remove_repeated_spans
from tests.llm import plain
from tests.llm.samples import make_documents, random_text

STRINGS = st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4)


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_bwt_merge_builds_suffix_and_lcp_arrays(shards):
    def build_bwt(strings):
        text = np.array(
            [symbol for string in strings for symbol in [*string, 0]], np.uint8
        )
        return bwt.transform(text, np.array([len(string) + 1 for string in strings]))

    merged = bwt.merge(list(map(build_bwt, shards)), depth=20)
    with_sentinels = [
        [*string, index - 99] for index, string in enumerate(sum(shards, []))
    ]
    suffixes = [
        string[start:] for string in with_sentinels for start in range(len(string))
    ]
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[start] for start in merged.suffixes] == sorted_suffixes
    lcp_lengths = (
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    )
    assert merged.common.tolist() == [0, *lcp_lengths]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=16, max_size=80), min_size=1), st.integers(8, 16)
)
def test_equal_windows_share_an_anchor_and_each_window_is_in_one_excerpt(
    texts, ngram_size
):
    excerpts_per_text = anchors.extract_excerpts(
        pa.array(texts), window=16, gram=ngram_size, width=8
    ).to_pylist()
    anchor_by_window = {}
    for text, excerpts in zip(texts, excerpts_per_text):
        windows = [
            (e["start"] + n, e["anchor"])
            for e in excerpts
            for n in range(e["size"] - 15)
        ]
        assert [start for start, _ in windows] == list(range(len(text) - 15))
        assert all(
            anchor_by_window.setdefault(text[start : start + 16], anchor) == anchor
            for start, anchor in windows
        )


def assert_equals_brute_force(spark, rows, window, chunk_sizes=ChunkSizes()):
    result = remove_repeated_spans(
        make_documents(spark, rows), window, chunk_sizes
    ).collect()
    expected = plain.without_repeats([text for _, text in rows], window)
    actual = [
        (row.text or "", row.kept, list(map(tuple, row.removed))) for row in result
    ]
    assert sorted(actual) == sorted(
        (text or "", *values) for (_, text), values in zip(rows, expected)
    )


def test_removes_repeated_spans_of_at_least_window_length(spark):
    ascii_text = random_text(0, 3000).replace("é", "x").replace("ß", "y")
    exact_span = ascii_text[:400]
    short_span = ascii_text[500:899]
    repeated_span = ascii_text[1000:1500]
    long_text = random_text(1, 60_000)
    rows = [
        (1, f"<{exact_span}>1{short_span}2"),
        (2, f"é{exact_span}è3{short_span}4"),
        (3, f"{repeated_span}|{repeated_span}"),
        (4, "z" * 400),
        (5, "w" * 401),
        (6, "abc" * 2000),
        (7, long_text),
        (7, f"({long_text[22_000:23_500]})"),
        *[(8, random_text(2, 200))] * 2,
        *[(9, "too short")] * 2,
        (10, exact_span[:200]),
        (11, exact_span[200:]),
        (None, f"[{exact_span}"),
        (12, None),
        (13, ""),
    ]
    assert_equals_brute_force(spark, rows, 400)


@pytest.mark.parametrize("window", [32, 21])
def test_high_frequency_spans_are_chunked_without_losing_matches(spark, window):
    rng = random.Random(window)
    shared_text = random_text(0, 12)

    def make_noise(length):
        return "".join(rng.choices("ab", k=length))

    spans = (shared_text[rng.randrange(30) : rng.randrange(30, 70)] for _ in range(60))
    texts = [make_noise(20) + span + make_noise(30) for span in spans]
    texts += ["a" * rng.randrange(15, 60) + make_noise(9) for _ in range(20)]
    assert_equals_brute_force(
        spark, list(enumerate(texts)), window, ChunkSizes(50, 500)
    )
