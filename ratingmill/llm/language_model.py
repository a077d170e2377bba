"""Score documents with a maximum-entropy language model trained on the corpus itself.

A token's probability is the probability of its cell given the context (see `maxent`) times the
word's relative frequency within that cell. The most frequent words each get a dedicated slot. Other
words are assigned to shared slots by suffix, and to a cell within the slot by a hash of the whole
word; two more softmax levels predict that cell. Words share a cell only on a hash collision.
Relative frequencies use exact word counts kept in a Spark table, so the vocabulary is unbounded.

The corpus is tokenised once into dictionary-encoded blocks, so counting words shuffles one row per
(block, word) instead of one per token. Common word counts are sent in a size-limited broadcast, so
scoring shuffles only the rare words and their tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.llm.maxent import CELLS, SECTIONS, SLOTS, WIDTH, MaxEnt, Tokens
from ratingmill.llm.rows import materialize, text_bytes
from ratingmill.llm.words import lengths_to_offsets, flatten_bytes, hash_spans
from ratingmill.llm.workers import list_array, distribute_package, slice_by_bytes
from ratingmill.operators.joins import join_lookup
from ratingmill.settings import BROADCAST_BYTES
from ratingmill.sources.scratch import Stored

# Additive smoothing applied to every word count, including the unknown word's.
SMOOTHING = 0.1

_DEDICATED_SLOTS = SLOTS // 2
_SUFFIX_BYTES = 3
_ROWS_PER_CHUNK = 128 * SECTIONS
_UPDATES_PER_MERGE = 256

# Size limit for the common-word broadcast, and the overhead per word on top of its text.
_COMMON_BYTES, _BYTES_PER_WORD = 12 * 2**20, 12

_BLOCK_SCHEMA = """doc_ids array<long>, learned array<boolean>, lengths array<int>, tokens binary,
            words array<binary>, counts array<int>, cells array<int>"""
_PREDICTION_SCHEMA = """block long, doc_ids array<long>, learned array<boolean>, lengths array<int>,
                per_count array<double>, counted array<double>, rare_words array<binary>,
                rare_lengths array<int>, rare_tokens array<int>, doubtful array<int>,
                if_unknown array<float>"""
_UPDATE_SCHEMA = "chunk int, origin long, hits binary, change binary"
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, counted double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each block of about `block_bytes` of text is used once, in one of `waves`.

    Tasks in a wave run SGD in parallel from the same weights, and their updates are averaged.
    Each weight section has 2^`row_bits` rows, for a total of 44 MB by default.
    """

    waves: int = 4
    row_bits: int = 15
    block_bytes: int = 12 * 2**20


class _SlotAssignment(NamedTuple):
    """The words with a dedicated slot, and the total smoothed word count of each cell."""

    own_words: pa.Array
    masses: np.ndarray


def score_documents(
    docs: DataFrame, is_training: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score every document.

    Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one
    token. Each row is counted and scored independently, regardless of its id. Returns doc_id,
    `learned`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and two log10
    probabilities of the text: `score` from the model and `base_score` from smoothed unigram counts.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("learned"),
        text_bytes().alias("text"),
    )
    blocks = materialize(
        texts.mapInArrow(
            lambda batches: _iter_token_blocks(batches, config.block_bytes),
            _BLOCK_SCHEMA,
        ).withColumn("block", F.monotonically_increasing_id())
    )
    block_words = blocks.frame.select(
        "block", F.posexplode(F.arrays_zip("words", "counts", "cells"))
    )
    vocabulary = materialize(
        block_words.filter("col.counts > 0")
        .groupBy(F.col("col.words").alias("word"), F.col("col.cells").alias("cell"))
        .agg(F.sum("col.counts").alias("count")),
        {"tokens": F.sum("count")},
    )
    slots_bc = spark.sparkContext.broadcast(_assign_slots(vocabulary.frame))
    model_bc = spark.sparkContext.broadcast(_train(blocks, slots_bc, config))

    is_common = _is_common(vocabulary.frame)
    common_counts_bc = spark.sparkContext.broadcast(
        vocabulary.frame.filter(is_common).select("word", "count").toArrow()
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _predict_block(
                block, slots_bc.value, model_bc.value, common_counts_bc.value
            )
            for block in _iter_rows(batches)
        )

    predictions = materialize(blocks.frame.mapInArrow(predict, _PREDICTION_SCHEMA))
    blocks.release()
    slots_bc.destroy()
    model_bc.destroy()
    common_counts_bc.destroy()

    lookup_keys = predictions.frame.selectExpr(
        "block AS owner", "posexplode(rare_words) AS (place, word)"
    )
    rare_vocabulary = vocabulary.bounding(vocabulary.frame.filter(~is_common))
    joined = join_lookup(lookup_keys, rare_vocabulary, ["word"], spread_by="owner")
    rare_counts = materialize(joined.select("owner", "place", "count"))
    vocabulary.release()

    by_block = predictions.frame.drop("rare_words").groupBy("block")
    scores = by_block.cogroup(rare_counts.frame.groupBy("owner")).applyInArrow(
        _score_block, _SCORE_SCHEMA
    )
    train_tokens = vocabulary.metrics["tokens"] or 0
    log_total = math.log10(train_tokens + SMOOTHING * (vocabulary.rows + 1))
    return scores.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _assign_slots(vocabulary: DataFrame) -> _SlotAssignment:
    top_words = (
        vocabulary.orderBy(F.desc("count"), "word").limit(_DEDICATED_SLOTS).collect()
    )
    by_cell = vocabulary.groupBy("cell").agg(F.sum("count"), F.count("*")).toArrow()
    cells, *totals = (column.to_numpy() for column in by_cell.columns)
    # Keep token and word counts as integers so removing a cell's only word leaves exactly zero.
    cell_counts = np.zeros((2, SLOTS * CELLS), np.int64)
    cell_counts[:, cells] = totals
    for slot, (_, cell, count) in enumerate(top_words):
        cell_counts[:, slot * CELLS] = count, 1
        cell_counts[:, cell] -= count, 1
    # Each shared slot also holds one unknown word.
    cell_counts[1, _DEDICATED_SLOTS * CELLS :: CELLS] = 1
    masses = cell_counts[0] + SMOOTHING * cell_counts[1]
    return _SlotAssignment(
        pa.array([row.word for row in top_words], pa.binary()), masses
    )


def _is_common(vocabulary: DataFrame) -> Column:
    """Return a predicate selecting the most frequent words that fit in the broadcast limit."""
    remaining_bytes = min(_COMMON_BYTES, BROADCAST_BYTES.of(vocabulary.sparkSession))
    # Four bins per doubling of the count give at most 256 rows, regardless of corpus size.
    frequency_bin = F.floor(4 * F.log2("count"))
    bin_sizes = vocabulary.groupBy(frequency_bin).agg(
        F.sum(F.octet_length("word") + _BYTES_PER_WORD)
    )
    for bin_index, bin_bytes in sorted(bin_sizes.collect(), reverse=True):
        remaining_bytes -= bin_bytes
        if remaining_bytes < 0:
            return frequency_bin > bin_index
    return F.lit(True)


def _train(
    blocks: Stored, slots_bc: Broadcast[_SlotAssignment], config: TrainingConfig
) -> MaxEnt:
    model = MaxEnt.untrained(slots_bc.value.masses, config.row_bits)
    num_waves = min(config.waves, blocks.rows)
    # A block id has the partition id in its upper bits and the row index in its lower 33 bits.
    wave = F.expr(f"(shiftright(block, 33) + (block & {2**33 - 1})) % {num_waves}")
    num_partitions = blocks.frame.select("block").rdd.getNumPartitions()
    for wave_index in range(num_waves):
        num_tasks = min(num_partitions, math.ceil(blocks.rows / num_waves))
        model = _train_wave(
            model, blocks.frame.filter(wave == wave_index), num_tasks, slots_bc
        )
    return model


def _train_wave(
    model: MaxEnt,
    blocks: DataFrame,
    num_tasks: int,
    slots_bc: Broadcast[_SlotAssignment],
) -> MaxEnt:
    """Run SGD in about `num_tasks` tasks and average their updates with a tree aggregation."""
    model_bc = blocks.sparkSession.sparkContext.broadcast(model)
    updates = blocks.drop("counts").mapInArrow(
        lambda batches: _compute_updates(batches, slots_bc.value, model_bc.value),
        _UPDATE_SCHEMA,
    )
    for level in reversed(
        range(math.ceil(math.log(num_tasks, _UPDATES_PER_MERGE)) or 1)
    ):
        merge_key = F.pmod(F.xxhash64("origin"), F.lit(_UPDATES_PER_MERGE**level))
        grouped = updates.withColumn("origin", merge_key).groupBy("chunk", "origin")
        updates = grouped.applyInArrow(_average_updates, _UPDATE_SCHEMA)

    averaged = materialize(updates)
    weights = model.weights.copy()
    hits = model.hits.copy()
    for chunk, _, chunk_hits, delta in averaged.frame.collect():
        rows = slice(chunk * _ROWS_PER_CHUNK, (chunk + 1) * _ROWS_PER_CHUNK)
        weights[rows] += np.frombuffer(delta, np.float16).reshape(-1, WIDTH)
        hits[rows] += np.frombuffer(chunk_hits, np.float32) / num_tasks
    averaged.release()
    model_bc.destroy()
    return MaxEnt(model.priors, weights, hits)


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], block_bytes):
            yield _tokenise(batch[rows])


def _tokenise(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenise documents into one dictionary-encoded block. The empty word marks end of text."""
    padded = pc.binary_join_element_wise(docs["text"].cast(pa.binary()), b"", b" ")
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(padded.view(pa.string())))
    )
    encoded = token_lists.flatten().view(pa.binary()).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    lengths = pc.list_value_length(token_lists).to_numpy()
    train_tokens = tokens[np.repeat(np.asarray(docs["learned"]), lengths)]
    word_bytes, offsets = flatten_bytes(encoded.dictionary)
    suffix_hashes = hash_spans(
        word_bytes, np.maximum(offsets[:-1], offsets[1:] - _SUFFIX_BYTES), offsets[1:]
    )
    slots = _DEDICATED_SLOTS + suffix_hashes % (SLOTS - _DEDICATED_SLOTS)
    # The first cell of each slot is reserved for its dedicated word or for the unknown word.
    cell_offsets = 1 + (hash_spans(word_bytes, offsets[:-1], offsets[1:]) >> 32) % (
        CELLS - 1
    )
    list_values = {
        "doc_ids": docs["doc_id"],
        "learned": docs["learned"],
        "lengths": lengths,
        "words": encoded.dictionary,
        "counts": np.bincount(train_tokens, minlength=len(suffix_hashes)).astype(
            np.int32
        ),
        "cells": (slots * CELLS + cell_offsets).astype(np.int32),
    }
    block = pa.record_batch(
        {
            name: list_array([0, len(values)], values)
            for name, values in list_values.items()
        }
    )
    # Split tokens into byte planes: high bytes compress much better apart from low bytes.
    compressed = pa.compress(
        tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    return block.add_column(3, "tokens", pa.array([compressed]))


def _get_list_values(block: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    return block[name][0].values


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _get_token_indices(block: pa.RecordBatch) -> np.ndarray:
    """Decompress a block's tokens into indices into its word dictionary."""
    num_bytes = 4 * pc.sum(_get_list_values(block, "lengths")).as_py()
    byte_planes = pa.decompress(block["tokens"][0].as_buffer(), num_bytes, "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.flatten().view(np.int32)
    )


def _sum_per_document(block: pa.RecordBatch, token_values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        token_values,
        lengths_to_offsets(_get_list_values(block, "lengths").to_numpy())[:-1],
    )


def _read_tokens(block: pa.RecordBatch, slots: _SlotAssignment) -> Tokens:
    """Convert a block's tokens to the model's output cells and context features."""
    token_indices = _get_token_indices(block)
    words = _get_list_values(block, "words").cast(pa.binary())
    lengths = _get_list_values(block, "lengths").to_numpy()
    dedicated_cells = pc.multiply(pc.index_in(words, slots.own_words), CELLS).cast(
        pa.int32()
    )
    word_cells = pc.coalesce(
        dedicated_cells, _get_list_values(block, "cells")
    ).to_numpy()
    word_bytes, offsets = flatten_bytes(words)
    hashes = hash_spans(word_bytes, offsets[:-1], offsets[1:]).astype(np.uint32)
    return Tokens.in_context(hashes[token_indices], word_cells[token_indices], lengths)


def _compute_updates(
    batches: Iterator[pa.RecordBatch], slots: _SlotAssignment, model: MaxEnt
) -> Iterator[pa.RecordBatch]:
    """Train on a partition's blocks and yield the weight and hit deltas in chunks of rows."""
    trained, block = model, None
    for block in _iter_rows(batches):
        train_mask = np.repeat(
            np.asarray(_get_list_values(block, "learned")),
            _get_list_values(block, "lengths"),
        )
        tokens = _read_tokens(block, slots)
        trained = trained.trained_on(
            Tokens(*(field.compress(train_mask, axis=0) for field in tokens))
        )
    if block is not None:
        hits = (trained.hits - model.hits).reshape(-1, _ROWS_PER_CHUNK)
        chunks = zip(*(m.weights.reshape(len(hits), -1) for m in (trained, model)))
        deltas = ((new - old).astype(np.float16) for new, old in chunks)
        yield pa.record_batch(
            {
                "chunk": np.arange(len(hits), dtype=np.int32),
                "origin": pa.repeat(block["block"][0], len(hits)),
                "hits": [chunk.tobytes() for chunk in hits],
                "change": [chunk.tobytes() for chunk in deltas],
            }
        )


def _average_updates(updates: pa.Table) -> pa.Table:
    """Merge a chunk's updates into one, averaging each row's deltas weighted by hit count."""
    sorted_updates = updates.sort_by("change")
    hits = np.array(
        [
            np.frombuffer(buffer, np.float32)
            for buffer in sorted_updates["hits"].to_pylist()
        ]
    )
    deltas = np.frombuffer(b"".join(sorted_updates["change"].to_pylist()), np.float16)
    weighted_sum = np.einsum(
        "ur,urw->rw", hits, deltas.astype(np.float32).reshape(*hits.shape, WIDTH)
    )
    mean = (weighted_sum / np.maximum(hits.sum(0), 1)[:, None]).astype(np.float16)
    keys = {name: updates[name][:1] for name in ("chunk", "origin")}
    return pa.table(
        {**keys, "hits": [hits.sum(0).tobytes()], "change": [mean.tobytes()]}
    )


def _compute_model_scores(
    block: pa.RecordBatch, slots: _SlotAssignment, model: MaxEnt
) -> tuple[np.ndarray, ...]:
    """Return per-document log10 probabilities per unit word count, `doubtful` and `if_unknown`.

    `doubtful` indexes the out-of-vocabulary (OOV) candidates: tokens whose word is absent from the
    block's training texts. If the word is absent from the whole training corpus, the token falls
    back to the unknown word's cell, which adjusts the log probability by `if_unknown`.
    """

    def score_tokens(tokens: Tokens) -> np.ndarray:
        log_masses = np.log10(slots.masses[tokens.outputs].clip(SMOOTHING))
        return model.log_probabilities(tokens) / math.log(10) - log_masses

    tokens = _read_tokens(block, slots)
    token_scores = score_tokens(tokens)
    oov_candidates = np.flatnonzero(
        (_get_list_values(block, "counts").to_numpy() == 0)[_get_token_indices(block)]
    )
    oov_tokens = Tokens(
        tokens.outputs[oov_candidates] // CELLS * CELLS, tokens.contexts[oov_candidates]
    )
    oov_deltas = (score_tokens(oov_tokens) - token_scores[oov_candidates]).astype(
        np.float32
    )
    return _sum_per_document(block, token_scores), oov_candidates, oov_deltas


def _predict_block(
    block: pa.RecordBatch,
    slots: _SlotAssignment,
    model: MaxEnt,
    common_counts: pa.Table,
) -> pa.RecordBatch:
    """Compute a block's partial scores from the model and the common word counts.

    `counted` sums the log10 counts of each document's common tokens. Only rare tokens are
    retained, as indices into `rare_words`, and `doubtful` indexes into those retained tokens.
    """
    model_scores, oov_candidates, oov_deltas = _compute_model_scores(
        block, slots, model
    )
    token_indices = _get_token_indices(block)
    words = _get_list_values(block, "words")
    counts = _lookup_common_counts(words, common_counts)
    is_rare = counts == 0
    rare_positions = np.flatnonzero(is_rare[token_indices])
    is_rare_candidate = is_rare[token_indices[oov_candidates]]
    list_values = {
        "per_count": model_scores,
        "counted": _sum_per_document(
            block, np.where(is_rare, 0, np.log10(counts + SMOOTHING))[token_indices]
        ),
        "rare_words": words.filter(is_rare),
        "rare_lengths": _sum_per_document(block, is_rare[token_indices]).astype(
            np.int32
        ),
        "rare_tokens": (np.cumsum(is_rare, dtype=np.int32) - 1)[
            token_indices[rare_positions]
        ],
        "doubtful": np.searchsorted(
            rare_positions, oov_candidates[is_rare_candidate]
        ).astype(np.int32),
        "if_unknown": oov_deltas[is_rare_candidate],
    }
    passthrough_columns = {
        name: block[name] for name in ("block", "doc_ids", "learned", "lengths")
    }
    new_columns = {
        name: list_array([0, len(values)], values)
        for name, values in list_values.items()
    }
    return pa.record_batch(passthrough_columns | new_columns)


def _lookup_common_counts(words: pa.Array, common_counts: pa.Table) -> np.ndarray:
    """Return the corpus count of each word in a block, or 0 if the word is not common."""
    word_indices = pc.index_in(common_counts["word"], words)
    counts = np.zeros(len(words), np.int64)
    counts[word_indices.drop_null().to_numpy()] = (
        common_counts["count"].filter(word_indices.is_valid()).to_numpy()
    )
    return counts


def _score_block(block: pa.Table, known: pa.Table) -> pa.Table:
    """Compute a block's final document scores using the corpus counts of its rare words."""
    lengths = _get_list_values(block, "lengths").to_numpy().astype(np.int64)
    token_indices, oov_candidates = (
        _get_list_values(block, name).to_numpy() for name in ("rare_tokens", "doubtful")
    )
    doc_indices = np.repeat(
        np.arange(len(lengths)), _get_list_values(block, "rare_lengths")
    )
    counts = np.zeros(token_indices.max(initial=0) + 1, np.int64)
    counts[known["place"].to_numpy()] = known["count"].to_numpy()
    log_counts = np.log10(counts + SMOOTHING)[token_indices]
    doc_log_counts = _get_list_values(block, "counted").to_numpy() + np.bincount(
        doc_indices, log_counts, len(lengths)
    )
    is_oov = (counts == 0)[token_indices]
    oov_deltas = (
        _get_list_values(block, "if_unknown").to_numpy() * is_oov[oov_candidates]
    )
    doc_oov_deltas = np.bincount(doc_indices[oov_candidates], oov_deltas, len(lengths))
    return pa.table(
        {
            "doc_id": _get_list_values(block, "doc_ids"),
            "learned": _get_list_values(block, "learned"),
            "n_tokens": lengths,
            "n_known": lengths
            - np.bincount(doc_indices[is_oov], minlength=len(lengths)),
            "counted": doc_log_counts,
            "score": _get_list_values(block, "per_count").to_numpy()
            + doc_oov_deltas
            + doc_log_counts,
        }
    )
