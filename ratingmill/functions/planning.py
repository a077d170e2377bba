"""Expression helpers that produce cheaper query plans without changing results."""

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_by_index(values: Iterable[int], index: Column) -> Column:
    """Look up an integer by zero-based index, returning null if it is out of bounds.

    The list is passed as a single JSON literal, which Spark constant-folds into an array. Passing
    it directly to `lit` would make one JVM call per element.
    """
    return F.get(
        F.from_json(F.lit(json.dumps(list(values))), "array<bigint>"), index.cast("int")
    )


def lookup_by_key(mapping: Mapping[str, int], key: Column) -> Column:
    """Return the integer for a string key, or null. Unlike a join, this works inside an array.

    Spark map lookups are linear scans, so the mapping is split into small buckets by CRC32 hash.
    """
    buckets = [{} for _ in range(len(mapping) + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")
    return F.try_element_at(
        F.get(hash_table, (F.crc32(key) % len(buckets)).cast("int")), key
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so the resulting column is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
