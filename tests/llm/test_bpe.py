import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe
from tallyhouse.llm.pieces import encode_by_pieces
from tallyhouse.llm.vocabulary import Vocabulary
from tests.support import assert_same_rows, make_df

FRAGMENTS = [
    *" \n\t\xa0　\x1c\x85'sa0=.é가😀",
    "'ll",
    "'re",
    "  ",
    "====",
    "aaa",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_json):
    return Vocabulary.from_json(tokenizer_json)


@pytest.mark.parametrize("part_bytes", [100, 100_000])
def test_encoding_matches_reference_tokenizer(
    tokenizer, vocabulary, monkeypatch, part_bytes
):
    monkeypatch.setattr("tallyhouse.llm.pieces._PART_BYTES", part_bytes)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def assert_ids_match(texts):
        ids = encode_by_pieces(
            pa.array(texts),
            vocabulary.special_ids,
            lambda p: bpe.PairIndex(p, vocabulary).merged(),
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert pa.chunked_array(ids).to_pylist() == expected

    assert_ids_match()


def test_merges_match_reference_tokenizer_for_every_token(tokenizer, vocabulary):
    ids = bpe.PairIndex(vocabulary.tokens[:-1], vocabulary).merged().to_pylist()
    token_texts = map(tokenizer.id_to_token, range(len(ids)))
    assert ids == [
        [token.id for token in tokenizer.model.tokenize(token_text)]
        for token_text in token_texts
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, tokenizer, vocabulary
):
    cases = [
        [],
        [50256, 0],
        tokenizer.encode("😀").ids[:1],
        [127, 64, 99_999, 2**32 - 1, 102],
    ]
    df = make_df(
        spark, "token_ids binary", [(None,), *((pack_token_ids(ids),) for ids in cases)]
    )
    expected = [
        ("",),
        *((tokenizer.decode(ids, skip_special_tokens=False),) for ids in cases),
    ]
    assert_same_rows(bpe.with_decoded_text(df, vocabulary).select("decoded"), expected)


def test_rejects_unsupported_tokenizer_configs(tokenizer_json):
    config = json.loads(tokenizer_json)
    with pytest.raises(ValueError, match="only byte-level BPE"):
        Vocabulary.from_json(json.dumps(config | {"normalizer": {"type": "NFC"}}))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        Vocabulary.from_json(json.dumps(config))
