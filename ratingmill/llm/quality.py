"""Document quality classifier: a factorisation machine over words, text statistics and metadata.

The model is trained on a bounded sample of labelled documents and scores a corpus of any size in a
single scan. It has a fixed size of about two megabytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.llm.factorisation import FactorisationMachine, SparseRows
from ratingmill.llm.rows import pack_and_join, materialize, text_bytes
from ratingmill.llm.words import RaggedArray, flatten_bytes, hash_words
from ratingmill.llm.workers import list_array, apply_text_udf, struct_array
from ratingmill.operators.joins import join_lookup

SAMPLE_ROWS = 10_000
QUALITY_THRESHOLD = 0.5

_WORD_FEATURES = 2**15
_METADATA_FEATURES = 2**10
_RANK = 6
_BATCH_ROWS = 128

# Byte classes whose ratios are used as features. All remaining bytes (symbols) form one more class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 1 + 4
_NUM_FEATURES = _WORD_FEATURES + _METADATA_FEATURES + _NUM_STATISTICS + 1

_FEATURE_SCHEMA = (
    "struct<features: array<int>, values: array<float>, statistics: array<double>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its standardisation parameters and metadata columns."""

    machine: FactorisationMachine
    centres: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Train a classifier on binary `quality` labels (0 or 1), joined to documents on doc_id.

    At most `sample_rows` labelled documents are used, sampled by a hash of their id. Labels with
    nulls or no matching document are ignored, and multiple labels for a document are averaged. For
    duplicate ids, the row whose text sorts first is used. Without labels, every score is 0.5.
    The document's size bucket is always a feature; `metadata` names additional feature columns.
    """
    mean_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
    )
    doc_keys = docs.select(F.col("doc_id").alias("key"))
    sort_columns = [F.xxhash64("key").alias("draw"), "key"]
    sample = materialize(
        join_lookup(doc_keys, mean_labels, ["key"])
        .distinct()
        .select(*sort_columns, "label")
        .orderBy("draw", "key")
        .limit(sample_rows)
    )
    inputs = docs.select(
        "doc_id",
        text_bytes().alias("text"),
        _metadata_features(metadata).alias("facts"),
    )
    features_col = apply_text_udf(
        _extract_features, _FEATURE_SCHEMA, F.col("row.text"), F.col("row.facts")
    )
    examples = (
        pack_and_join(inputs, F.col("doc_id"), sample, "inner")
        .groupBy("draw", "key", "label")
        .agg(F.min("row").alias("row"))
        .select("draw", "key", "label", features_col.alias("description"))
        .toArrow()
        .sort_by([("draw", "ascending"), ("key", "ascending")])
    )
    mean_labels.release()
    sample.release()

    features = examples["description"].combine_chunks()
    targets = examples["label"].to_numpy()
    statistics = (
        _get_statistics_matrix(features)
        if len(targets)
        else np.zeros((1, _NUM_STATISTICS))
    )
    means = statistics.mean(0)
    scales = statistics.std(0) + 0.05
    batch_slices = [
        slice(start, start + _BATCH_ROWS)
        for start in range(0, len(targets), _BATCH_ROWS)
    ]
    batches = [
        (_build_feature_matrix(features[batch], means, scales), targets[batch])
        for batch in batch_slices
    ]
    machine = FactorisationMachine.fit(batches, _NUM_FEATURES, _RANK)
    return QualityModel(machine, means, scales, tuple(metadata))


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`: the probability of label 1, given the full text and its metadata.

    Every row is scored independently, including rows with null or empty text.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array, facts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        examples = _build_feature_matrix(
            _extract_features(texts, facts), local_model.centres, local_model.spreads
        )
        return pa.array(local_model.machine.probabilities(examples))

    return apply_text_udf(
        predict_batch, "double", text_bytes(), _metadata_features(model.metadata)
    )


def _metadata_features(columns: Sequence[str]) -> Column:
    """Return hashed feature indices for a row's size bucket and its value in each column."""
    values = [F.floor(F.log2(F.length(text_bytes()) + 1)), *map(F.col, columns)]
    hashes = (
        F.xxhash64(F.lit(position), value) for position, value in enumerate(values)
    )
    indices = (
        _WORD_FEATURES + F.pmod(hashed, F.lit(_METADATA_FEATURES)) for hashed in hashes
    )
    return F.array_distinct(F.array(*indices))


def _extract_features(texts: pa.Array, facts: pa.ListArray) -> pa.StructArray:
    """Return each text's L2-normalised hashed word features, metadata features and statistics."""
    data = flatten_bytes(texts)
    words = hash_words(data)
    word_buckets = (words.values % _WORD_FEATURES).astype(np.int64)
    entries, counts = np.unique(
        words.owners * _WORD_FEATURES + word_buckets, return_counts=True
    )
    rows, features = np.divmod(entries, _WORD_FEATURES)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    values = np.sqrt(counts / words.lengths[rows])

    metadata_offsets = facts.offsets.to_numpy() - facts.offsets[0].as_py()
    insert_at = np.repeat(offsets[1:], np.diff(metadata_offsets))
    features = np.insert(features, insert_at, facts.flatten().to_numpy())
    statistics = _compute_text_statistics(data, words, RaggedArray(counts, offsets))
    return struct_array(
        features=list_array(offsets + metadata_offsets, features.astype(np.int32)),
        values=list_array(
            offsets + metadata_offsets,
            np.insert(values, insert_at, 1).astype(np.float32),
        ),
        statistics=list_array(
            np.arange(len(texts) + 1) * _NUM_STATISTICS, statistics.ravel()
        ),
    )


def _compute_text_statistics(
    data: RaggedArray, words: RaggedArray, counts: RaggedArray
) -> np.ndarray:
    """Compute byte class ratios, three repetition metrics and the mean word length of each text.

    Ratios are smoothed towards zero for short texts, where a single capital would otherwise dominate.
    """
    num_texts = len(data.lengths)
    num_classes = len(_BYTE_CLASSES) + 1
    bins = (
        np.repeat(np.arange(num_texts) * num_classes, data.lengths)
        + _BYTE_CLASS_LOOKUP[data.values]
    )
    class_counts = np.bincount(bins, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
    row_indices = words.owners
    repeats_previous = (words.values[1:] == words.values[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    smoothed_lengths = words.lengths + 10
    ratios = [
        *(class_counts.T / (data.lengths + 50)),
        np.bincount(row_indices[1:][repeats_previous], minlength=num_texts)
        / smoothed_lengths,
        (words.lengths - counts.lengths) / smoothed_lengths,
        np.bincount(counts.owners, counts.values * (counts.values - 1), num_texts)
        / np.square(smoothed_lengths),
    ]
    return np.column_stack(
        [*np.sqrt(ratios), np.log((data.lengths + 60) / smoothed_lengths)]
    )


def _get_statistics_matrix(features: pa.StructArray) -> np.ndarray:
    return (
        features.field("statistics").flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
    )


def _build_feature_matrix(
    features: pa.StructArray, means: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Build the model input: word and metadata features, standardised statistics and a bias term."""
    num_rows = len(features)
    indices = features.field("features")
    standardised = np.clip((_get_statistics_matrix(features) - means) / scales, -4, 4)
    dense = np.column_stack([standardised, np.ones(num_rows)])
    rows, columns = np.indices(dense.shape).reshape(2, -1)
    return SparseRows(
        num_rows,
        np.concatenate([pc.list_parent_indices(indices).to_numpy(), rows]),
        np.concatenate(
            [indices.flatten().to_numpy(), _NUM_FEATURES - dense.shape[1] + columns]
        ),
        np.concatenate([features.field("values").flatten().to_numpy(), dense.ravel()]),
    )
