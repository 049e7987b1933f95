"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix of a word therefore has exactly one
valid last token: the token ending there that is *compatible* with the preceding token. An Aho-Corasick automaton
finds the tokens that are suffixes of each prefix, and the encoding is recovered by backtracking from the end of the
word. No merges are actually applied, and the running time is linear in the word length, even for very long words.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stampbook.llm.arrays import sizes_to_bounds
from stampbook.llm.tasks import map_column, to_struct_array
from stampbook.llm.tokenizing import (
    ChunkEncoder,
    broadcast_tokenizer,
    id_bytes,
    load_tokenizer,
    pack_ids,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# A character with the end-of-word suffix is a separate symbol, mapped into a Unicode private-use plane.
_WORD_END = 0xF0000


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, matching the ``tokenizers`` library with no special tokens added.

    Rows are encoded independently, so duplicate rows and null ids pass through. Null or empty text yields no ids.
    An existing ``ids`` column is replaced.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    ids = map_column(
        lambda texts: _load_codec(definition.value).encode(texts), "text", "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    A null list decodes as empty, and null or unknown ids are skipped. An existing ``decoded`` column is replaced.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)
    return encoded.withColumn(
        "decoded",
        map_column(
            lambda ids: _load_codec(definition.value).decode(ids), "ids", "string"
        ),
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` for each row.

    If ``packed``, ``ids`` is binary (little-endian uint32). Duplicate, null and empty rows follow ``encode_texts``.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        codec = _load_codec(definition.value)
        ids = codec.encode(texts)
        return to_struct_array(
            n_tokens=ids.value_lengths(),
            ids=pack_ids(ids) if packed else ids,
            decoded=codec.decode(ids),
        )

    schema = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}, decoded string"
    )
    return docs.select(
        "doc_id", map_column(round_trip, "text", schema).alias("bpe")
    ).select("doc_id", "bpe.*")


class PrefixEncoder:
    """BPE encoder for single words. ``merges`` must produce each token only once, before any merge that uses it."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        word_end: str = "",
    ):
        self._word_end = word_end
        id_to_text = {
            token_id: token for token, token_id in vocab.items() if len(token) == 1
        }
        if word_end:
            id_to_text |= {
                i: chr(_WORD_END + ord(token[0]))
                for token, i in vocab.items()
                if token[1:] == word_end
            }
        self._symbols = frozenset(id_to_text.values())
        vocab_size = max(vocab.values()) + 1
        self._rank = [-1] * vocab_size
        self._left = [-1] * vocab_size
        self._right = [-1] * vocab_size
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._compatible = lru_cache(maxsize=1 << 17)(self._stay_apart)
        for rank, (first, second) in enumerate(merges):
            left, right, token_id = vocab[first], vocab[second], vocab[first + second]
            if self._rank[token_id] >= 0 or any(
                self._rank[i] < 0 and i not in id_to_text for i in (left, right)
            ):
                raise ValueError(
                    f"merge {rank} makes a token a second time, or uses one that is not yet made"
                )
            # A token is unreachable if its own text encodes to a different sequence.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[token_id] = id_to_text[left] + id_to_text[right]
            self._rank[token_id], self._left[token_id], self._right[token_id] = (
                rank,
                left,
                right,
            )
            self._merge_rank[left, right] = rank
        self._length = [
            len(id_to_text.get(token_id, "")) for token_id in range(vocab_size)
        ]
        self._automaton = ahocorasick.Automaton()
        for token_id, symbols in id_to_text.items():
            self._automaton.add_word(symbols, token_id)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of one word, dropping out-of-vocabulary characters."""
        if word and self._word_end:
            word = word[:-1] + chr(_WORD_END + ord(word[-1]))
        if not self._symbols.issuperset(word):
            word = "".join(symbol for symbol in word if symbol in self._symbols)
        lengths = self._length
        is_compatible = self._compatible
        last_tokens, prefix_end = [], -1
        for end, token in self._automaton.iter(word):
            if end > prefix_end and (
                end < lengths[token]
                or is_compatible(last_tokens[end - lengths[token]], token)
            ):
                last_tokens.append(token)
                prefix_end = end
        ids = []
        while prefix_end >= 0:
            ids.append(last_tokens[prefix_end])
            prefix_end -= lengths[last_tokens[prefix_end]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated text preserves the boundary between them.

        The merges that built them are undone in reverse order. The boundary is lost if the two tokens adjacent to it
        have a merge that ranks before the one just undone. On equal ranks, the leftmost merge is applied first.
        """
        rank_limit = inf
        while self._merge_rank.get((left, right), inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._right[left]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False


class Codec:
    """BPE encoder and decoder. The ``tokenizers`` library normalises and pre-tokenises; ids are computed here."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        ):
            raise ValueError("added tokens must be matched literally")
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._words = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        tokenizer = load_tokenizer(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self.encode = ChunkEncoder(
            tokenizer,
            lambda chunks: map(id_bytes, map(self._encode_chunk, chunks)),
            capacity=340_000,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list with the tokenizer's decoder, or join its tokens with spaces if there is none."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        bounds = sizes_to_bounds(ids.value_lengths().to_numpy())
        if tokens.null_count:
            bounds = sizes_to_bounds(tokens.is_valid().to_numpy(zero_copy_only=False))[
                bounds
            ]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [
                self._decoder.decode(row_tokens)
                for row_tokens in token_lists.to_pylist()
            ],
            pa.string(),
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                ids.append(self._added[part])
                continue
            text = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in (
                [(text, None)]
                if self._splitter is None
                else self._splitter.pre_tokenize_str(text)
            ):
                ids += self._words.encode(word)
        return ids


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)
