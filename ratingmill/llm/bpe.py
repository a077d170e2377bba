"""Byte-level BPE encoding and decoding of documents, in time linear in their length.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that re-encoding the pair's bytes yields the same two tokens. Each piece of text is therefore
encoded right to left: take the longest token that ends at the current position and is compatible
with the next token, and backtrack if there is none. Every suffix has exactly one valid encoding, so
no position is processed twice. Tokens are matched with an Aho-Corasick automaton, which treats each
byte as the corresponding Latin-1 character.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.llm.rows import text_bytes, with_struct_fields
from ratingmill.llm.words import lengths_to_offsets
from ratingmill.llm.workers import (
    list_array,
    apply_text_udf,
    distribute_package,
    struct_array,
)
from ratingmill.sources import files

# Pre-tokenisation pattern expected by the 50k byte-level vocabularies. It splits a text into pieces
# that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker cache limits: entries in each of the piece and token-pair caches, and piece length.
_CACHE_SIZE = 2**18
_MAX_CACHED_LENGTH = 64

_NO_TOKEN = -1


class BytePairCodec:
    """A BPE encoder and decoder. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs every byte, and lacks {missing}"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in files.read_text(spark, path).splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self) -> tuple:
        """Pickle only the vocabulary and pattern; each worker builds its own automaton."""
        return BytePairCodec, (self.ranks, self.pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode binary texts as token ids. Invalid UTF-8 bytes are preserved."""
        split = regex.compile(self.pattern).findall
        encode_piece = self._pieces.__getitem__
        encoded = [
            b"".join(map(encode_piece, split(text.decode("utf-8", "surrogateescape"))))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return list_array(
            lengths_to_offsets([len(text) // ids.itemsize for text in encoded]), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. A list with a null or unknown id decodes to null."""
        tokens = self._tokens_by_id
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        parts = list_array(
            lengths_to_offsets(lengths),
            tokens.take(pc.if_else(in_range, flat_ids, None)),
        )
        return pc.binary_join(parts, pa.scalar(b""))

    @cached_property
    def _pieces(self) -> "_Memo":
        return _Memo(_BacktrackingEncoder(self.ranks).encode)

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())


def encode(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids`, the encoding of each full text, without special tokens (empty for null).

    With `round_trip`, the same task also decodes the ids into a binary `decoded` column. Rows are
    encoded independently, and the new columns replace existing columns of the same name.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        if round_trip:
            return struct_array(
                token_ids=ids, decoded=broadcast_codec.value.decode(ids)
            )
        return struct_array(token_ids=ids)

    fields = (
        "token_ids: array<int>, decoded: binary"
        if round_trip
        else "token_ids: array<int>"
    )
    return with_struct_fields(
        docs, apply_text_udf(encode_batch, f"struct<{fields}>", text_bytes())
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column: empty for null input, null for an unknown id."""
    distribute_package(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_df.withColumn("decoded", decode_batch("token_ids"))


class _Memo(dict):
    """A bounded cache of token ids by piece, cleared when it is full."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._compute = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._compute(piece)
        if len(self) >= _CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[piece] = ids
        return ids


class _BacktrackingEncoder:
    """An encoder for individual pieces. Tokens are stored as Latin-1 strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ids.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._next_shorter = {
            rank: self._longest_by_end(token[1:]).get(len(token) - 2, _NO_TOKEN)
            for token, rank in self._ids.items()
        }
        self._compatible = lru_cache(_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> bytes:
        """Return the token ids of a piece, packed as 32-bit integers."""
        chars = piece.encode("utf-8", "surrogateescape").decode("latin-1")
        if chars in self._ids:
            return array("i", [self._ids[chars]]).tobytes()
        longest_matches = self._longest_by_end(chars)
        stack, end = [], len(chars) - 1
        token_id = longest_matches.get(end)
        while end >= 0:
            if token_id == _NO_TOKEN:
                token_id = stack.pop()
                end += len(self._tokens[token_id])
                token_id = self._next_shorter[token_id]
            elif not stack or self._compatible(token_id, stack[-1]):
                stack.append(token_id)
                end -= len(self._tokens[token_id])
                token_id = longest_matches.get(end)
            else:
                token_id = self._next_shorter[token_id]
        return array("i", stack[::-1]).tobytes()

    def _longest_by_end(self, chars: str) -> dict[int, int]:
        """Map each end position to its longest token, which the automaton reports first."""
        longest_matches = {}
        for end, token_id in self._automaton.iter(chars):
            longest_matches.setdefault(end, token_id)
        return longest_matches

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether merging two tokens' bytes, lowest rank first, yields the same pair."""
        expected = [self._tokens[left], self._tokens[right]]
        parts = list("".join(expected))
        get_rank = self._ids.get
        no_merge = float("inf")
        ranks = [get_rank(a + b, no_merge) for a, b in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) != no_merge:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == expected
