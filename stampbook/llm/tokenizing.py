"""Shared tokenizer utilities: loading tokenizer files and encoding text with a per-chunk cache.

GPT-2 and CLIP-style tokenizers never let a token cross certain boundaries in a text. Splitting there gives *chunks*
of about one word, most of which a worker has seen before, so their ids are read from a cache instead of recomputed.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import compress
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stampbook.llm.arrays import (
    sizes_to_bounds,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
)
from stampbook.llm.words import is_between, is_whitespace, dictionary_encode_values

MAX_FILE_BYTES = 64 << 20
"""Maximum size of a tokenizer file that can be broadcast to the executors."""

_MAX_CACHED_CHUNK_LENGTH = 40
_CHUNKS_PER_CALL = 256
# End of the Latin, Greek and Cyrillic Unicode blocks. None of their letters composes with the preceding letter.
_END_OF_ALPHABETS = 0x530
# The split pattern of CLIP tokenizers.
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _CLIP_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# UTF-8 lead bytes of special tokens and non-ASCII whitespace, which change how preceding whitespace is grouped.
_UNSAFE_LEAD_BYTES = (ord("<"), 0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_file(path: str) -> bytes:
    """Read a local tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` file, so executors do not need a local copy."""
    return spark.sparkContext.broadcast(read_tokenizer_file(path).decode())


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON without truncation or padding, single-threaded for use in a Spark task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes texts as lists of token ids, calling ``encode`` only for uncached chunks.

    ``encode`` returns each chunk's ids in the ``id_bytes`` format. If the tokenizer is not known to support chunking,
    each text is one chunk. Each of the ``capacity`` cache entries takes about 120 bytes for the worker's lifetime.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int,
    ):
        self._encode, self._capacity = encode, capacity
        self._may_cut = _supports_chunking(tokenizer)
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, bounds = (
            _split_into_chunks(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        codes, distinct = dictionary_encode_values(chunks)
        packed = self._packed_ids(distinct.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), "<i4")[
            concat_ranges(sizes_to_bounds(sizes)[codes], sizes[codes])
        ]
        return pa.ListArray.from_arrays(
            sizes_to_bounds(sizes[codes])[bounds].astype(np.int32), ids
        )

    def _packed_ids(self, chunks: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        # Evict the newest entries first: chunks that are first seen later tend to be rarer.
        for _ in range(
            min(len(self._known), len(self._known) + len(cache_misses) - self._capacity)
        ):
            self._known.popitem()
        for index, ids in zip(
            cache_misses,
            self._encode([chunks[index] for index in cache_misses]),
            strict=True,
        ):
            packed[index] = ids
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunks[index]] = ids
        return packed


class _PlainWordEncoder:
    """Fast path that passes single alphabetic words directly to the model of a CLIP-style tokenizer.

    The library spends most of its time per word on normalising and splitting. A plain word is never split and is
    normalised letter by letter, so each letter's mapping is precomputed. Words are then encoded in batches, and their
    ids are separated at end-of-word tokens. No chunks are accepted for other tokenizer families.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._spellings: dict[int, str] = {}
        suffix = _word_end(tokenizer)
        vocabulary = self._model.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            for letter in filter(str.isalpha, map(chr, range(_END_OF_ALPHABETS))):
                normalized = (
                    tokenizer.normalizer.normalize_str(letter)
                    if tokenizer.normalizer
                    else letter
                )
                words = [
                    word
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                ]
                if (
                    normalized.isalpha()
                    and len(words) == 1
                    and words[0][-1] + suffix in vocabulary
                ):
                    self._spellings[ord(letter)] = words[0]

    def accepts(self, chunks: list[str]) -> np.ndarray:
        """Return a mask of the chunks that are a plain word with at most one leading whitespace character."""
        if not self._spellings:
            return np.zeros(len(chunks), bool)
        letters = "".join(map(chr, self._spellings))
        return np.asarray(
            pc.match_substring_regex(
                pa.array(chunks, pa.string()), rf"^[\t-\r ]?[{letters}]+$"
            )
        )

    def encode(self, chunks: list[str]) -> list[bytes]:
        """Return the packed token ids of each chunk. All chunks must pass ``accepts``."""
        words = " ".join(chunks).translate(self._spellings).split()
        flat_ids = []
        for batch in _batch_chunks(words):
            flat_ids += self._model.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        bounds = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            pack_ids(pa.ListArray.from_arrays(bounds, ids))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkEncoder:
    """Return this worker's cached encoder backed by the ``tokenizers`` library. It adds no special tokens."""
    tokenizer = load_tokenizer(definition)
    word_encoder = _PlainWordEncoder(tokenizer)

    def encode_with_pipeline(chunks: list[str]) -> Iterator[bytes]:
        for batch in _batch_chunks(chunks):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield id_bytes(encoding.ids)

    def encode(chunks: list[str]) -> list[bytes]:
        is_plain = word_encoder.accepts(chunks)
        plain_ids = iter(word_encoder.encode(list(compress(chunks, is_plain.tolist()))))
        fallback_ids = encode_with_pipeline(
            list(compress(chunks, (~is_plain).tolist()))
        )
        return [
            next(plain_ids if accepted else fallback_ids)
            for accepted in is_plain.tolist()
        ]

    return ChunkEncoder(tokenizer, encode, capacity=690_000)


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack one list of ids as little-endian 32-bit integers."""
    return pack(f"<{len(ids)}i", *ids)


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of ids as little-endian unsigned 32-bit integers."""
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return unflatten_bytes(
        data, 4 * sizes_to_bounds(ids.value_lengths().to_numpy()), pa.binary()
    )


def _batch_chunks(chunks: list[str]) -> Iterator[list[str]]:
    return (
        chunks[start : start + _CHUNKS_PER_CALL]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL)
    )


def _word_end(tokenizer: Tokenizer) -> str | None:
    """Return the end-of-word suffix if every run of letters reaches the model unsplit and gets one, else ``None``."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if (
        not suffix
        or tokenizer.model.continuing_subword_prefix
        or tokenizer.model.ignore_merges
    ):
        return None
    preserves_words = (
        _supports_chunking(tokenizer)
        and _get_pipeline_steps(tokenizer.pre_tokenizer, "pretokenizers")[0]
        == _CLIP_SPLIT
    )
    markers = [
        suffix,
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    return (
        suffix if preserves_words and all("<" in marker for marker in markers) else None
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before the last character of a whitespace run, and between an ASCII letter and a comma or full stop."""
    data, bounds = flatten_bytes(texts)
    can_start_word = data > ord(" ")
    for lead_byte in _UNSAFE_LEAD_BYTES:
        can_start_word &= data != lead_byte
    can_start_word[bounds[bounds < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace(data[:-1]) & can_start_word[1:]
    is_boundary[1:-1] |= is_between(data[:-1] | 0x20, "a", "z") & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, chunk_bounds), np.searchsorted(chunk_bounds, bounds)


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    """Return whether a text's ids always equal the concatenated ids of its chunks."""
    normalizers = _get_pipeline_steps(tokenizer.normalizer, "normalizers")
    pre_tokenizers = _get_pipeline_steps(tokenizer.pre_tokenizer, "pretokenizers")
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if pre_tokenizers[:1] == [_CLIP_SPLIT]:
        safe_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    elif not (pre_tokenizers and pre_tokenizers[0].get("use_regex")):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe_texts = pa.array(
        [f"x {token.content}x" for token in added_tokens], pa.string()
    )
    return (
        all(step in safe_normalizers for step in normalizers)
        and all(
            step == _CLIP_SPLIT or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and len(_split_into_chunks(probe_texts)[0]) == len(probe_texts)
    )


def _get_pipeline_steps(component: object | None, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(sequence_key, [config])
