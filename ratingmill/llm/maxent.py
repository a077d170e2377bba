"""A hashed maximum-entropy next-token model with a class-factored softmax.

The outputs are the leaves of a tree with branching factor WIDTH. Predicting a token takes one
decision per level: its class, its slot within that class, and so on down to its output. The logits
of each decision are a fixed prior plus one weight row per context feature, indexed by hashing the
feature together with the tree node (Mikolov et al., "Strategies for training large scale neural
network language models", 2011).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from ratingmill.llm.words import GOLDEN_RATIO_64, lengths_to_offsets, mix64

WIDTH = 32
SLOTS = WIDTH * WIDTH

# Number of outputs per slot.
CELLS = WIDTH * WIDTH

# The previous word, the previous bigram, and skip-grams for the words two and three tokens back.
_WORD_FEATURES = 4

# Slot prediction also uses slot-level versions of the last three, as a backoff for rare words.
FEATURES = _WORD_FEATURES + 3

# One weight section per feature for slot prediction, and one per word feature for cell prediction.
SECTIONS = FEATURES + _WORD_FEATURES

_BATCH_TOKENS = 1024

# Features are hashed in chunks of this many tokens so the working arrays stay in the CPU cache.
_HASHED_TOKENS = 2**14

# Treats a weight row as a single element so numpy can copy it in one operation.
_ROW_DTYPE = np.dtype((np.void, 4 * WIDTH))

# Per-row learning rate: 1 / (_CALM + _PER_BATCH_HIT * batch hits + _PER_PAST_HIT * past hits).
_CALM = 5.0
_PER_BATCH_HIT = 0.25
_PER_PAST_HIT = 0.01


class Tokens(NamedTuple):
    """Each token's output index and a 32-bit hash of each of its context features."""

    outputs: np.ndarray
    contexts: np.ndarray

    @classmethod
    def in_context(
        cls, words: np.ndarray, outputs: np.ndarray, lengths: np.ndarray
    ) -> "Tokens":
        """Build tokens from word hashes, outputs and text lengths. Contexts never span texts."""
        starts = lengths_to_offsets(lengths)[:-1]

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[starts] = SLOTS
            return shifted

        def compute_lags(values: np.ndarray) -> list[np.ndarray]:
            lag1 = lag(values.astype(np.uint32, copy=False))
            lag2 = lag(lag1)
            return [lag1, lag2, lag(lag2)]

        def build_features(lags: list[np.ndarray], chunk: slice) -> list[np.ndarray]:
            lag1, lag2, lag3 = (values[chunk].astype(np.uint64) for values in lags)
            return [lag1, lag1 << 32 | lag2, lag2, lag3]

        def write_feature_hashes(columns: np.ndarray, lags: list[np.ndarray]) -> None:
            for start in range(0, len(outputs), _HASHED_TOKENS):
                chunk = slice(start, start + _HASHED_TOKENS)
                for column, feature in zip(
                    columns, build_features(lags, chunk)[-len(columns) :]
                ):
                    column[chunk] = mix64(feature + GOLDEN_RATIO_64)

        # Each set of lags is three full-length arrays, so keep only one set in memory at a time.
        contexts = np.empty((len(outputs), FEATURES), np.uint32)
        write_feature_hashes(contexts.T[:_WORD_FEATURES], compute_lags(words))
        write_feature_hashes(
            contexts.T[_WORD_FEATURES:], compute_lags(outputs // CELLS)
        )
        return cls(outputs, contexts)


class _Decisions(NamedTuple):
    """Each decision's token index, weight rows, priors, and target as a flat index into priors."""

    owners: np.ndarray
    rows: np.ndarray
    priors: np.ndarray
    taken: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """Model state: the log priors of each decision, the weights, and per-row update counts."""

    priors: np.ndarray
    weights: np.ndarray
    hits: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, row_bits: int) -> "MaxEnt":
        """Create a model with probabilities proportional to `masses` and 2^row_bits rows per section.

        The number of outputs must be a power of WIDTH, at most SLOTS * CELLS.
        """
        levels = [masses.reshape(-1, WIDTH)]
        while len(levels[0]) > 1:
            levels.insert(0, levels[0].sum(1).reshape(-1, WIDTH))
        branch_masses = np.vstack(levels) + 1e-30
        priors = (
            np.log(branch_masses / branch_masses.sum(1, keepdims=True))
            .clip(-60)
            .astype(np.float32)
        )
        num_rows = SECTIONS << row_bits
        return cls(
            priors,
            np.zeros((num_rows, WIDTH), np.float32),
            np.zeros(num_rows, np.float32),
        )

    def __reduce__(self) -> tuple:
        """Omit all-zero weight rows when pickling to reduce the data sent to executors."""
        is_nonzero = self.weights.any(axis=1)
        return _deserialize_model, (
            self.priors,
            is_nonzero,
            self.weights[is_nonzero],
            self.hits,
        )

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the natural log probability of each token's output given its context."""
        log_probs = np.zeros(len(tokens.outputs), np.float32)
        buffer = _aligned_zeros(2 * _BATCH_TOKENS)
        for batch in self._batches(tokens, np.arange(len(log_probs))):
            odds = _compute_odds(
                self.weights, batch, repeat(buffer[: len(batch.taken)])
            )
            probs = odds.take(batch.taken) / (odds @ np.ones(WIDTH, np.float32))
            np.add.at(log_probs, batch.owners, np.log(probs.clip(1e-37)))
        return log_probs

    def trained_on(self, tokens: Tokens) -> "MaxEnt":
        """Return a new model after one epoch of stochastic gradient descent over the tokens."""
        table = _WeightTable(self.weights)
        hits = self.hits.copy()
        buffers = _aligned_zeros(FEATURES * 2 * _BATCH_TOKENS).reshape(
            FEATURES, -1, WIDTH
        )
        order = np.random.default_rng(0).permutation(len(tokens.outputs))
        for batch in self._batches(tokens, order):
            batch_weights = buffers[:, : len(batch.taken)]
            gradient = _compute_odds(table.weights, batch, batch_weights)
            gradient *= _expand_to_rows(-1 / (gradient @ np.ones(WIDTH, np.float32)))
            gradient.ravel()[batch.taken] += 1
            past_hits = hits.take(batch.rows)
            np.add.at(hits, batch.rows.ravel(), np.float32(1))
            batch_hits = hits.take(batch.rows) - past_hits
            inverse_rates = (
                _CALM + _PER_BATCH_HIT * batch_hits + _PER_PAST_HIT * past_hits
            )
            # Iterate in reverse: the most recently read rows are the most likely to be cached.
            for feature in reversed(range(len(inverse_rates))):
                deltas = _expand_to_rows(inverse_rates[feature])
                table.add(
                    batch.rows[feature],
                    batch_weights[feature],
                    np.divide(gradient, deltas, out=deltas),
                )
        return MaxEnt(self.priors, table.weights, hits)

    def _batches(self, tokens: Tokens, order: np.ndarray) -> Iterator[_Decisions]:
        """Yield mini-batches of decisions: all slot decisions first, then all cell decisions.

        The two kinds share no weights, so only one kind's sections are accessed at a time.
        Nodes with a single possible branch are skipped.
        """
        # Nodes are numbered level by level from the root, and branches node by node.
        level_starts = [0]
        while level_starts[-1] * WIDTH + 1 < len(self.priors):
            level_starts.append(level_starts[-1] * WIDTH + 1)
        offsets = WIDTH * np.array(level_starts)[:, None]
        shifts = (WIDTH.bit_length() - 1) * np.arange(len(level_starts))[::-1, None]
        has_alternatives = self.priors.ravel() < 0
        salts = mix64(np.arange(len(self.priors), dtype=np.uint64)).astype(np.uint32)
        section_size = len(self.weights) // SECTIONS
        section_groups = np.split(
            section_size * np.arange(SECTIONS, dtype=np.uint32)[:, None], [FEATURES]
        )
        for top_level, section_starts in zip(
            range(0, len(level_starts), 2), section_groups
        ):
            levels = slice(top_level, top_level + 2)
            for start in range(0, len(order), _BATCH_TOKENS):
                batch_indices = order[start : start + _BATCH_TOKENS]
                branches = (
                    tokens.outputs.take(batch_indices) >> shifts[levels]
                ) + offsets[levels]
                decision_indices = np.flatnonzero(has_alternatives.take(branches))
                token_indices = batch_indices.take(decision_indices, mode="wrap")
                branches = branches.take(decision_indices)
                nodes = branches // WIDTH
                rows = (
                    tokens.contexts.take(token_indices, axis=0)
                    .T[: len(section_starts)]
                    .copy()
                )
                rows += salts.take(nodes)
                rows &= section_size - 1
                rows += section_starts
                targets = branches + WIDTH * (np.arange(len(nodes)) - nodes)
                yield _Decisions(
                    token_indices,
                    rows.astype(np.intp),
                    self.priors.take(nodes, 0),
                    targets,
                )


class _WeightTable:
    """A copy of the weights with a row-wise scatter-add that is much faster than `np.add.at`."""

    def __init__(self, weights: np.ndarray):
        # An extra dummy row at the end receives the writes that should be discarded.
        padded = _aligned_zeros(len(weights) + 1)
        self.weights = padded[:-1]
        self.weights[:] = weights
        self._rows = padded.view(_ROW_DTYPE).ravel()
        self._writer = np.empty(len(weights), np.int16)
        self._numbers = np.arange(2 * _BATCH_TOKENS, dtype=np.int16)
        # Adding pairs of weights as complex numbers halves the number of scattered writes.
        self._pairs = padded.view(np.complex64).ravel()
        self._pair_in_row = np.tile(np.arange(WIDTH // 2), 2 * _BATCH_TOKENS)

    def add(
        self, rows: np.ndarray, row_weights: np.ndarray, deltas: np.ndarray
    ) -> None:
        """Add each delta to its row. `row_weights` holds the current weights and is overwritten.

        A row's first delta is applied with a whole-row write. Only duplicates use scatter-add.
        """
        positions = self._numbers[: len(rows)]
        self._writer[rows[::-1]] = positions[::-1]
        duplicates = (self._writer.take(rows) != positions).nonzero()[0]
        target_rows = rows.copy()
        target_rows[duplicates] = len(self.weights)
        row_weights += deltas
        self._rows.put(target_rows, row_weights.view(_ROW_DTYPE), mode="clip")
        pair_indices = (rows.take(duplicates) * (WIDTH // 2)).repeat(WIDTH // 2)
        pair_indices += self._pair_in_row[: len(pair_indices)]
        np.add.at(
            self._pairs,
            pair_indices,
            deltas.take(duplicates, axis=0).view(np.complex64).ravel(),
        )


def _aligned_zeros(rows: int) -> np.ndarray:
    """Allocate zeroed weight rows, aligned so each spans two cache lines instead of three."""
    buffer = np.zeros((rows + 1) * _ROW_DTYPE.itemsize, np.uint8)
    start = -buffer.ctypes.data % _ROW_DTYPE.itemsize
    return (
        buffer[start : start + rows * _ROW_DTYPE.itemsize]
        .view(np.float32)
        .reshape(rows, WIDTH)
    )


def _deserialize_model(
    priors: np.ndarray, used: np.ndarray, rows: np.ndarray, hits: np.ndarray
) -> MaxEnt:
    weights = _aligned_zeros(len(used))
    weights.view(_ROW_DTYPE).put(np.flatnonzero(used), rows.view(_ROW_DTYPE))
    # Restore the built-in dtype: an unpickled array has its own, making `np.add.at` much slower.
    return MaxEnt(priors.view(np.float32), weights, hits.view(np.float32))


def _expand_to_rows(values: np.ndarray) -> np.ndarray:
    """Repeat each value across a full row, since numpy broadcasting is slow on rows this short."""
    return values.repeat(WIDTH).reshape(-1, WIDTH)


def _compute_odds(
    weights: np.ndarray, batch: _Decisions, buffers: Iterable[np.ndarray]
) -> np.ndarray:
    """Return unnormalised branch probabilities, gathering each feature's weights into a buffer."""
    logits = batch.priors
    for rows, buffer in zip(batch.rows, buffers):
        logits += weights.take(rows, axis=0, out=buffer, mode="clip")
    return np.exp(logits, out=logits)
