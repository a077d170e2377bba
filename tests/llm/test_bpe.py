import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingmill.llm import bpe
from ratingmill.llm.queries import load_codec
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.samples import make_documents, random_text


def make_reference_encoder(codec):
    return tiktoken.Encoding(
        "test", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


def encode_text(codec, text):
    return codec.encode(pa.array([text.encode()]))[0].as_py()


@pytest.fixture(scope="module")
def codec(spark):
    return load_codec(spark)


@pytest.fixture(scope="module")
def merged(codec):
    return make_reference_encoder(codec)


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(max_codepoint=0x7FF))
    | st.text("eaht 'sl\n\t0.-\x1c\x85中🙂　")
)
def test_backtracking_encoder_matches_tiktoken(codec, merged, text):
    assert encode_text(codec, text) == merged(text)


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = (
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *multibyte_tokens])
    codec = bpe.BytePairCodec({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("ab", k=length)) for length in range(200)]
    assert [encode_text(codec, text) for text in texts] == list(
        map(make_reference_encoder(codec), texts)
    )


def test_round_trips_long_pretokens_and_invalid_utf8(codec):
    texts = pa.array([b"ab" * 200_000, b"=" * 20_000, b"\xff\xc3 \x00", b""])
    assert codec.decode(codec.encode(texts)).equals(texts)


def test_round_trips_documents_without_truncation(spark, codec, merged):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>  it's"),
        (3, "same"),
        (None, random_text(0, 90_000)),
    ]
    decoded = bpe.decode(bpe.encode(make_documents(spark, rows), codec), codec)
    expected = [
        (doc_id, merged(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows(decoded.select("doc_id", "token_ids", "decoded"), expected)


def test_unknown_ids_decode_to_null(spark, codec):
    rows = [(None,), ([64],), ([64, None],), ([-1],), ([10**6],)]
    decoded = bpe.decode(frame(spark, "token_ids array<int>", rows), codec)
    assert [row.decoded for row in decoded.collect()] == [b"", b"a", None, None, None]
