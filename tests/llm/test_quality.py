from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingmill.llm import quality
from ratingmill.llm.factorisation import FactorisationMachine, SparseRows
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.samples import make_documents, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def to_sparse_rows(matrix):
    rows, features = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, features, matrix[rows, features])


def test_linear_time_margins_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    examples = rng.normal(size=(5, 6)).clip(0)
    weights = parameters[0]
    interactions = parameters[1:].T @ parameters[1:]
    pairs = list(combinations(range(6), 2))
    expected = [
        x @ weights + sum(x[i] * x[j] * interactions[i, j] for i, j in pairs)
        for x in examples
    ]
    assert FactorisationMachine(parameters).margins(
        to_sparse_rows(examples)
    ) == pytest.approx(expected)


def test_factorisation_machine_learns_xor_interaction():
    examples = to_sparse_rows(
        np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]], float)
    )
    labels = np.array([1, 0, 0, 1])
    model = FactorisationMachine.fit([(examples, labels)] * 20, features=4, rank=3)
    assert model.probabilities(examples) == pytest.approx(labels, abs=0.1)


def test_quality_filter_generalises_to_unseen_documents(spark):
    def make_text(seed):
        return (
            random_text(seed, 60)
            if seed % 3
            else random_text(seed, 60).replace(" ", "$$$ ")
        )

    text_with_noisy_suffix = (
        f"{random_text(1, 20_000)} {' '.join([make_text(3)] * 2000)}"
    )
    edge_cases = [
        (1, make_text(1)),
        (-1, None),
        (-2, ""),
        (None, make_text(4)),
        (300, text_with_noisy_suffix),
    ]
    docs = make_documents(
        spark, [*((seed, make_text(seed)) for seed in range(200)), *edge_cases]
    )
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(100)),
        (1, 1),
        (2, None),
        (None, 0),
    ]
    model = quality.fit_quality_model(
        docs, frame(spark, LABELS_SCHEMA, [*labels, (999, 0)]), sample_rows=60
    )

    filtered_df = quality.filter_by_quality(docs.filter("doc_id >= 100"), model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id"), [(seed,) for seed in range(100, 200) if seed % 3]
    )
    scores = dict(
        quality.with_quality_score(docs, model).select("doc_id", "score").collect()
    )
    assert 0 <= scores[-1] == scores[-2] <= 1
    assert scores[None] == scores[4]


def test_metadata_features_are_used_only_when_specified(spark):
    docs = make_documents(
        spark, [(n, "the same", "good" if n % 2 else None) for n in range(20)]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    model = quality.fit_quality_model(docs, labels, metadata=["source"])
    assert_rows(
        quality.filter_by_quality(docs, model).select("source").distinct(), [("good",)]
    )
    text_only_scores = quality.with_quality_score(
        docs, quality.fit_quality_model(docs, labels)
    )
    assert_rows(text_only_scores.agg(F.count_distinct("score")), [(1,)])


def test_model_fitted_without_labels_keeps_all_documents(spark):
    docs = make_documents(spark, [(1, "a")])
    model = quality.fit_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
    filtered_df = quality.filter_by_quality(docs, model)
    assert_rows(
        quality.with_quality_score(filtered_df, model).select("score"), [(0.5,)]
    )
