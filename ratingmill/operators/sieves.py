"""Filter a large table by a much smaller set of keys without shuffling the whole table.

The keys are broadcast if their measured size allows. Otherwise they are encoded in a Bloom filter
of bounded size, and only the rows that pass it are shuffled for an exact join with the keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.settings import BLOOM_FILTER_WORDS
from ratingmill.sources.scratch import Sized, store

# Each key sets three bits in one 64-bit word. At this load, the false positive rate is about 1%.
_KEYS_PER_WORD = 4


def split_by_bloom_filter(df: DataFrame, keys: Sized) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys` and definite non-matches without shuffling it."""
    key_cols = keys.frame.columns
    if keys.fits_broadcast:
        filter_df, join_on = keys.joinable, key_cols
    else:
        num_words = min(
            keys.rows // _KEYS_PER_WORD + 1, BLOOM_FILTER_WORDS.of(df.sparkSession)
        )
        # Cast so that a key has the same hash in both DataFrames, even if its type differs.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(df.schema[key].dataType) for key in key_cols)
        )
        word = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
        mask = F.lit(0)
        for shift in (0, 6, 12):
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        bloom = store(
            keys.frame.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        filter_df = F.broadcast(bloom.frame)
        join_on = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(mask) == mask)
    candidates, unmatched = (
        df.join(filter_df, join_on, how) for how in ("left_semi", "left_anti")
    )
    return candidates.select(df.columns), unmatched.select(df.columns)


def semi_join(df: DataFrame, keys: Sized) -> DataFrame:
    """Return the rows whose key is in `keys`."""
    candidates, _ = split_by_bloom_filter(df, keys)
    if keys.fits_broadcast:
        return candidates
    return candidates.join(keys.frame, keys.frame.columns, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, keys: Sized) -> DataFrame:
    """Return the rows whose key is not in `keys`."""
    candidates, unmatched = split_by_bloom_filter(df, keys)
    if keys.fits_broadcast:
        return unmatched
    return unmatched.unionByName(
        candidates.join(keys.frame, keys.frame.columns, "left_anti")
    )
