import pickle
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingmill.llm import language_model, maxent
from ratingmill.llm.language_model import TrainingConfig, score_documents
from ratingmill.settings import BROADCAST_BYTES, holding
from tests.builders import frame, max_shuffle_rows
from tests.llm import plain
from tests.llm.samples import make_documents, random_text


def test_slot_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    model = maxent.MaxEnt.untrained(rng.random(maxent.SLOTS), row_bits=8)
    slots = rng.integers(40, size=3000)
    tokens = maxent.Tokens.in_context(
        slots.astype(np.uint32), slots, np.array([1000, 2000])
    )
    trained = model.trained_on(tokens)
    all_slots = maxent.Tokens(
        np.arange(maxent.SLOTS), tokens.contexts[[7] * maxent.SLOTS]
    )
    probabilities = np.exp(trained.log_probabilities(all_slots))
    assert probabilities.sum() == pytest.approx(1, rel=1e-4)
    assert probabilities[:40].sum() > 0.5


def test_training_scatter_adds_fewer_than_four_values_per_weight_row(monkeypatch):
    rng = np.random.default_rng(0)
    model = maxent.MaxEnt.untrained(np.ones(maxent.SLOTS * maxent.CELLS), row_bits=15)
    outputs = rng.integers(maxent.SLOTS * maxent.CELLS, size=3000)
    tokens = maxent.Tokens.in_context(
        outputs.astype(np.uint32), outputs, np.array([3000])
    )
    scatter_sizes = []

    def spy_add_at(target, indices, values):
        scatter_sizes.append(indices.size)
        np.add.at(target, indices, values)

    numpy_attrs = {
        **vars(np),
        "random": np.random,
        "add": SimpleNamespace(at=spy_add_at),
    }
    monkeypatch.setattr(maxent, "np", SimpleNamespace(**numpy_attrs))
    updated_rows = model.trained_on(tokens).hits.sum()
    assert updated_rows == 3000 * 2 * maxent.SECTIONS
    assert sum(scatter_sizes) < 4 * updated_rows


def test_weight_updates_accumulate_for_duplicate_row_indices():
    rng = np.random.default_rng(0)
    weights, updates = (
        rng.random((num_rows, maxent.WIDTH), np.float32) for num_rows in (200, 500)
    )
    row_indices = rng.zipf(1.3, len(updates)) % len(weights)
    table = maxent._WeightTable(weights)
    table.add(row_indices, weights[row_indices], updates)
    np.add.at(weights, row_indices, updates)
    np.testing.assert_array_equal(table.weights, weights)


def test_model_pickles_compactly_and_restores_aligned_rows_and_native_dtypes():
    original = maxent.MaxEnt.untrained(np.ones(maxent.SLOTS), row_bits=10)
    original.weights[::8, 3] = np.random.default_rng(0).random(
        len(original.weights) // 8
    )
    assert len(pickle.dumps(original)) < original.weights.nbytes / 4
    restored = pickle.loads(pickle.dumps(original))
    np.testing.assert_array_equal(restored.weights, original.weights)
    assert restored.hits.dtype is np.dtype(np.float32)
    assert restored.weights.ctypes.data % restored.weights[0].nbytes == 0


def test_counts_are_exact_and_word_order_is_learned(spark, as_if_huge):
    rng = random.Random(0)
    phrases = [random_text(seed, 6) for seed in range(20)]
    train_texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(60)]
    train_texts += [
        None,
        "",
        " É\x0bé  A\ta ",
        train_texts[0],
        " ".join(rng.choices(phrases, k=9000)),
    ]
    unseen_text = " ".join(phrases)
    held_out_texts = [
        unseen_text,
        " ".join(reversed(unseen_text.split())),
        "unheard words",
    ]
    rows = [*((1, text) for text in train_texts), *zip((-1, -2, None), held_out_texts)]
    config = TrainingConfig(waves=2, row_bits=10, block_bytes=10_000)
    actual = score_documents(
        make_documents(spark, rows), F.col("doc_id") > 0, config
    ).collect()

    expected = plain.unigram_scores(
        train_texts + held_out_texts, [doc_id == 1 for doc_id, _ in rows]
    )
    np.testing.assert_allclose(
        sorted(row[2:6] for row in actual), sorted(expected), rtol=1e-12
    )
    held_out = {row.doc_id: row for row in actual if not row.learned}
    assert held_out[-1].score > 0.5 * held_out[-1].base_score
    assert held_out[-2].score < held_out[-2].base_score
    assert all(-np.inf < row.score < 0 for row in actual)


def test_shuffles_only_rare_word_counts_to_blocks(spark):
    rows = [(n, f"{random_text(0, 200)} rare{n}") for n in range(20)]
    with holding(spark, {BROADCAST_BYTES.key: "3500"}):
        scores = score_documents(
            make_documents(spark, rows), F.lit(True), TrainingConfig(1, 7, 2000)
        )
        assert max_shuffle_rows(scores) == len(rows)


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, 0), (1000, 1), (6000, 2), (10**6, 502)]
)
def test_common_words_fit_within_broadcast_limit(spark, limit, expected):
    word_counts = [
        (b"the", 2**40),
        (b"x" * 5000, 9),
        *((b"tied%d" % n, 2) for n in range(500)),
    ]
    vocabulary = frame(spark, "word binary, count bigint", word_counts)
    with holding(spark, {BROADCAST_BYTES.key: str(limit)}):
        assert (
            vocabulary.filter(language_model._is_common(vocabulary)).count() == expected
        )


def test_edge_case_scores_are_independent_of_broadcast_limit(spark):
    train_texts = [
        None,
        "",
        " \t",
        "a a A",
        "only once",
        *[random_text(0, 50)] * 3,
        random_text(1, 400),
    ]
    held_out_texts = [
        None,
        "unheard words",
        f"a unheard once {random_text(1, 30)} {random_text(2, 30)}",
        "a",
        "",
    ]
    rows = [
        *((1, text) for text in train_texts),
        *zip((-1, -1, None, None, -2), held_out_texts),
    ]
    expected = plain.unigram_scores(
        train_texts + held_out_texts, [doc_id == 1 for doc_id, _ in rows]
    )
    docs, scores = make_documents(spark, rows), []
    for limit in (0, 1500, 10**6):
        with holding(spark, {BROADCAST_BYTES.key: str(limit)}):
            actual = score_documents(
                docs, F.col("doc_id") > 0, TrainingConfig(1, 7, 500)
            ).collect()
        np.testing.assert_allclose(
            sorted(row[2:6] for row in actual), sorted(expected), rtol=1e-12
        )
        scores.append(sorted((row.doc_id or 0, row.score) for row in actual))
    np.testing.assert_allclose(scores[1:], scores[:-1], rtol=1e-12)


def test_all_tokens_are_unknown_without_training_documents(spark):
    (row,) = score_documents(
        make_documents(spark, [(1, "a b")]), F.lit(False), TrainingConfig(1, 7)
    ).collect()
    assert row[:6] == (1, False, 3, 0, 0, 0.0)
    assert -np.inf < row.score < 0


@pytest.mark.parametrize("gap", ["", "and", "and then"])
def test_learns_associations_between_rare_words_with_same_suffix(spark, gap):
    frequent_words = " ".join(f"word{n}" for n in range(600))
    pairs = [f"cue{n}ing {gap} reply{n}ing" for n in range(8)]
    rows = [*[(1, frequent_words)] * 60, *((1, pair) for pair in pairs * 50)]
    rows += [(-1, pair) for pair in pairs]
    rows += [(-2, f"cue{n}ing {gap} reply{(n + 1) % 8}ing") for n in range(8)]
    scores = score_documents(
        make_documents(spark, rows), F.col("doc_id") > 0, TrainingConfig(waves=1)
    )
    totals = dict(scores.groupBy("doc_id").sum("score").collect())
    assert totals[-1] > totals[-2] + len(pairs) * np.log10(2)


def test_probabilities_sum_to_one_over_vocabulary_and_one_unknown_word_per_slot(spark):
    texts = [random_text(seed, 100) for seed in range(40)]
    block = language_model._tokenise(
        pa.record_batch({"doc_id": range(40), "learned": [True] * 40, "text": texts})
    )
    columns = (block[name][0].as_py() for name in ("words", "cells", "counts"))
    vocabulary = spark.createDataFrame(
        list(zip(*columns)), "word binary, cell int, count long"
    )
    slots = language_model._assign_slots(vocabulary)
    tokens = language_model._read_tokens(block, slots)
    model = maxent.MaxEnt.untrained(slots.masses, row_bits=10).trained_on(tokens)
    cells = np.flatnonzero(slots.masses)
    all_cells = maxent.Tokens(cells, tokens.contexts[[7] * len(cells)])
    assert np.exp(model.log_probabilities(all_cells)).sum() == pytest.approx(
        1, rel=1e-4
    )


def test_unknown_words_with_same_suffix_are_equally_likely(spark):
    rows = [(-n, f"un{n}heard x y z") for n in range(1, 4)]
    scores = score_documents(
        make_documents(spark, rows), F.lit(False), TrainingConfig(1, 7)
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        [-5 * np.log10(512)] * 3, rel=1e-5
    )
