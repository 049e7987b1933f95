"""Vectorised tokenisation and word shingling of text batches, on UTF-8 bytes with no Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stampbook.llm.arrays import (
    GOLDEN,
    sizes_to_bounds,
    unflatten_bytes,
    sliding_uint64,
    flatten_bytes,
    mix64,
    group_indices,
    concat_ranges,
)

_NON_ASCII_SEPARATOR = r"[^\pL\pM\pN\x00-\x7f]"


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return is_between(data | 0x20, "a", "z") | (data >= 0x80)


def dictionary_encode_values(
    values: pa.Array | np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenise on ASCII whitespace. ``lower`` lower-cases ASCII letters only."""
        data, bounds = flatten_bytes(pc.ascii_lower(texts) if lower else texts)
        return cls._runs(data, bounds, ~is_whitespace(data))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenise into lower-cased runs of Unicode letters, marks and digits, preserving character offsets."""
        data, bounds = flatten_bytes(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
        )
        return cls._runs(data, bounds, is_letter(data) | is_between(data, "0", "9"))

    @classmethod
    def _runs(
        cls, data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's id and the batch's vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = unflatten_bytes(self.data, offsets)
        return dictionary_encode_values(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing its eight-byte chunks, each mixed with the remaining byte count."""
        windows = sliding_uint64(self.data)

        def hash_chunks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - positions).view(np.uint64)
            return mix64(
                mix64(windows[positions] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        n_extra = (ends - starts - 1) // 8
        extra_hashes = hash_chunks(
            np.repeat(starts, n_extra) + 8 * concat_ranges(1, n_extra),
            np.repeat(ends, n_extra),
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, sizes_to_bounds(n_extra)[:-1]
        )
        return hashes

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``width``-word shingle, in text order, and each text's bounds in that array.

        A shorter text yields one shingle containing all its words; a text without words yields none.
        """
        values, bounds = self._shingles(
            self.hashes(), width, lambda acc, word: acc * GOLDEN + word
        )
        return mix64(values), bounds

    def shingle_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return shingle ids that are collision-free within this batch."""
        word_ids, vocab = self.numbered()
        base = len(vocab) + 1

        def combine(acc: np.ndarray, word: np.ndarray) -> np.ndarray:
            fits_int64 = int(acc.max(initial=0)) * base < 1 << 62
            return (
                acc if fits_int64 else dictionary_encode_values(acc)[0]
            ) * base + word

        values, bounds = self._shingles(word_ids + 1, width, combine)
        return dictionary_encode_values(values)[0], bounds

    def _shingles(
        self, codes: np.ndarray, width: int, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        # Zero-pad each text so that shingles never cross text boundaries and short texts still fill a shingle.
        padded = np.zeros(len(codes) + len(self.bounds) * width, codes.dtype)
        padded[np.arange(len(codes)) + group_indices(self.bounds) * width] = codes
        values = padded[:-width]
        for offset in range(1, width):
            values = combine(values, padded[offset : offset - width])
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        return values[
            concat_ranges(self.bounds[:-1] + np.arange(len(sizes)) * width, sizes)
        ], sizes_to_bounds(sizes)
