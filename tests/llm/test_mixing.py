import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratingmill.llm import mixing
from ratingmill.llm.mixing import MixConfig
from tests.builders import get_physical_plan
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.samples import make_documents


def test_source_targets_are_redistributed_and_met_within_half_a_document(
    spark, as_if_huge
):
    rng = random.Random(0)
    doc_counts = {
        "": 3,
        "Z": 400,
        "a": 6000,
        "b": 900,
        "é": 50,
        "silent": 0,
        None: 2500,
    }
    rows = [
        (source, rng.randrange(10))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [("silent", 0), ("", 0)]
    doc_rows = [
        (n, "word\n" * size or None, source) for n, (source, size) in enumerate(rows)
    ]
    mix_plan_df = mixing.plan_mix(make_documents(spark, doc_rows))
    assert "Python" not in get_physical_plan(mix_plan_df)

    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in mix_plan_df.collect():
        source_sizes[row.source] += rows[row.doc_id][1]
        sampled_sizes[row.source] += rows[row.doc_id][1] * row.copies
        targets[row.source] = row.target
        assert 0 <= row.copies <= 2
    assert targets == pytest.approx(plain.target_source_sizes(source_sizes))
    assert sampled_sizes == pytest.approx(targets, abs=4.5)


def test_smaller_budget_selects_subset_of_larger_budget(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "'only' AS source")
    small_ids, large_ids = (
        {
            row.doc_id
            for row in mixing.mix_corpus(
                docs, MixConfig(budget=budget), F.lit(1)
            ).collect()
        }
        for budget in (0.2, 0.6)
    )
    assert (len(small_ids), len(large_ids)) == (100, 300)
    assert small_ids < large_ids


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    long_text = "word " * 200_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (None, "x", None),
        (2, None, "a"),
        (3, long_text * 9, "b"),
    ]
    docs = make_documents(spark, rows)
    mixed_df = mixing.mix_corpus(docs, MixConfig({"a": 1, None: 1}, budget=1))
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(mixed_df.select("doc_id", "text", "source"), rows[:4] * 2)
