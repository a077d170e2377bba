"""Mixing the sources of a corpus to target weights, with built-in functions only.

A source's target is some whole passes over it and a part of one. The part is the documents whose
hash lies below a threshold, so a smaller budget always picks a subset of what a larger one picks.
The threshold is read from a histogram of sizes by the hash's leading bits, and only the bucket that
the budget ends in is counted again by further bits. Documents are never sorted or grouped by
source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.llm.rows import WORD_PATTERN, pack_and_join, materialize, unpack_rows
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.numbering import add_row_numbers

_HASH_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """How much of each source a mix takes.

    `weights` are given by source, where any other source weighs nothing, or as a sequence that
    repeats over the sources in code point order, null last. The sources share `budget` times the
    size of the corpus. None gives more than `max_passes` times its own size; what it can't give is
    shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_passes: int = 2
    seed: int = 0


def word_count(text: str = "text") -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Add each document's `copies` in the mix, and its source's `source_size` and `target`.

    Sizes are words unless `size` says otherwise. Documents are taken whole, so a source misses its
    target by at most half a document. Null is a source like any other. Rows of a source that share
    a doc_id, or lack one, get the same number of copies. The new columns replace any of their name.
    """
    sizes = materialize(
        docs.select(
            _source_key("source").alias("key"),
            _sampling_hash("doc_id", recipe).alias("draw"),
            F.coalesce(word_count() if size is None else size, F.lit(0)).alias("size"),
        )
    )
    sources = materialize(
        _with_thresholds(_compute_source_targets(sizes.frame, recipe), sizes.frame)
    )
    sizes.release()
    in_last_pass = _sampling_hash("row.doc_id", recipe) < F.col("threshold")
    return unpack_rows(
        pack_and_join(docs, _source_key("source"), sources, "inner"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("passes") + in_last_pass.cast("int")).cast("int"),
    )


def mix_corpus(
    docs: DataFrame, recipe: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """The mixed corpus: each document, with all its columns, as often as `plan_mix` says."""
    measured = (word_count() if size is None else size).alias("size")
    packed = docs.select("doc_id", "source", measured, F.struct("*").alias("document"))
    planned = plan_mix(packed, recipe, F.col("size"))
    return planned.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _source_key(source: str | Column) -> Column:
    """A key that is never null and sorts like the sources, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _sampling_hash(doc_id: str, recipe: MixConfig) -> Column:
    hashed = F.xxhash64(F.lit(recipe.seed), F.col(doc_id).cast("long"))
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)


def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each source's size and target, the whole passes in that, and the size that is still due."""
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = add_row_numbers(totals, ["key"], "place").frame
    weight = _source_weight(recipe)
    limit = F.col("source_size") * recipe.max_passes

    # The size per unit of weight rises whenever a source reaches its limit, until no more do.
    level, full_before = 0.0, -1
    while True:
        is_full = limit <= weight * level
        full, spent, open_weight, total = sources.agg(
            F.count_if(is_full),
            F.sum(F.when(is_full, limit).otherwise(0)),
            F.sum(F.when(~is_full, weight)),
            F.sum("source_size"),
        ).first()
        if full == full_before or not open_weight:
            break
        level = max(level, (recipe.budget * total - spent) / open_weight)
        full_before = full

    return (
        sources.select(
            "key", "source_size", F.least(weight * level, limit).alias("target")
        )
        .withColumn(
            "passes", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("due", F.expr("target - passes * source_size"))
    )


def _source_weight(recipe: MixConfig) -> Column:
    if isinstance(recipe.weights, Mapping):
        keys = F.array(
            *(_source_key(F.lit(name).cast("string")) for name in recipe.weights)
        )
        weights = F.lit([float(weight) for weight in recipe.weights.values()])
        return F.coalesce(F.map_from_arrays(keys, weights)[F.col("key")], F.lit(0.0))
    cycle = F.lit([float(weight) for weight in recipe.weights])
    return F.get(cycle, ((F.col("place") - 1) % len(recipe.weights)).cast("int"))


def _with_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the hash below which a source's documents come closest to the size that is due."""
    searches = materialize(
        targets.filter("due > 0").select("key", F.lit(0).alias("prefix"), "due")
    )
    found = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        narrowed = sizes.withColumn(
            "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        inside = join_lookup(narrowed, searches, ["key", "prefix"], spread_by="draw")
        edges = materialize(
            _boundary_buckets(inside, shift), {"open": F.count_if(~F.col("single"))}
        )
        # The last document is taken if that leaves the source nearer to its target.
        nearest = "draw + if(2 * due >= size, 1, 0) AS threshold"
        found.append(edges.frame.filter("single").selectExpr("key", nearest))
        if not edges.metrics["open"]:
            break
        still_open = edges.frame.filter("NOT single").selectExpr(
            "key", "bucket AS prefix", "due"
        )
        searches = edges.bounding(still_open)
    thresholds = reduce(DataFrame.unionByName, found)
    return targets.join(thresholds, "key", "left").fillna({"threshold": 0})


def _boundary_buckets(sizes: DataFrame, shift: int) -> DataFrame:
    """Each source's bucket in which the due size runs out, and what is still due on entering it."""
    # A source has at most 2^_BUCKET_BITS rows in this window.
    so_far = Window.partitionBy("key").orderBy("bucket")
    return (
        sizes.groupBy("key", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.first("due").alias("due"),
            F.min("draw").alias("draw"),
            (F.min("draw") == F.max("draw")).alias("single"),
        )
        .withColumn("due", F.col("due") - (F.sum("size").over(so_far) - F.col("size")))
        .filter("0 < due AND due <= size")
    )
