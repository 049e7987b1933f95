"""Test prefix-based BPE encoding against a reference implementation and the tokenizers library."""

import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stampbook.llm.bpe import (
    Codec,
    PrefixEncoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from stampbook.llm.tokenizing import library_encoder, tokenizer_path
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"abeS1  \n\t.,'<|>é́  İΣ中😀\x00\x1c\x85",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "aaaaaaa",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)


@cache
def loaded(name: str) -> tuple[str, Tokenizer, Codec]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return tokenizer_json, Tokenizer.from_str(tokenizer_json), Codec(tokenizer_json)


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, position = min(candidates)
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_random_merge_lists_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([token for token in tokens if len(token) < 5], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for length in range(60):
        word = "".join(rng.choices("aab", k=length))
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == reference_bpe_merge(word, merges)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="merge 0"):
        PrefixEncoder({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@given(TEXTS)
@settings(deadline=None)
def test_encode_and_decode_match_library(name, texts):
    tokenizer_json, tokenizer, codec = loaded(name)
    texts = [*texts, "a  <|endoftext|>", "a \n  b"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert (
        encoded.to_pylist()
        == library_encoder(tokenizer_json)(pa.array(texts)).to_pylist()
        == expected
    )
    assert codec.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_word_encoding_matches_library_across_alphabets():
    tokenizer_json, tokenizer, _ = loaded(WORD_BPE)
    texts = [
        f"{char} A{char}\n{char}e ΣΟ{char}{char}Σ" for char in map(chr, range(0x600))
    ] + ["", "long" * 5000]
    assert library_encoder(tokenizer_json)(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_matches_alphabetic_added_token_inside_word():
    tokenizer = Tokenizer.from_str(loaded(WORD_BPE)[0])
    text = "an unzzqxed word"
    tokenizer.add_tokens(["zzqx"])
    assert library_encoder(tokenizer.to_str())(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_text_is_not_split_when_add_prefix_space_is_set():
    config = json.loads(loaded(BYTE_BPE)[0])
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "Two words,\nand more."
    assert Codec(tokenizer_json).encode(pa.array([text])).to_pylist() == [
        Tokenizer.from_str(tokenizer_json).encode(text).ids
    ]


def test_edge_case_rows_round_trip_exactly(spark):
    path = tokenizer_path(BYTE_BPE)
    docs = documents(spark, make_edge_case_rows())
    decoded = decode_ids(encode_texts(docs, path), path)
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == collect_sorted_rows(
        docs.fillna("", "text"), "doc_id", "text"
    )


def test_null_and_unknown_ids_are_skipped():
    assert loaded(WORD_BPE)[2].decode(
        pa.array([[], [0, None, -1, 10**6, 1]])
    ).to_pylist() == ["", '! "']


def test_empty_input(spark):
    assert (
        encode_and_decode(documents(spark, []), tokenizer_path(WORD_BPE)).collect()
        == []
    )
