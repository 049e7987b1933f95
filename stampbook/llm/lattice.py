"""Subword segmentation lattices, evaluated with the forward-backward algorithm in log space."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from stampbook.llm.arrays import flatten_bytes, group_indices, find_run_starts
from stampbook.llm.tasks import slices_by_size
from stampbook.llm.tokenizing import read_tokenizer_file

_LATTICE_BYTES = 1 << 17


def read_pieces(path: str) -> dict[bytes, float]:
    """Read pieces and their unigram probabilities from a SentencePiece file. A space marks the start of a word.

    Unigram model scores are log-probabilities. BPE scores are merge ranks, converted to probabilities using Zipf's
    law. Missing single bytes are added with the rarest piece's probability, so that any word can be segmented.
    """
    model = SentencePieceProcessor(model_proto=read_tokenizer_file(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    are_ranks = (scores == scores.round()).all()
    weights = (
        1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        if are_ranks
        else np.exp(scores)
    )
    pieces = dict.fromkeys((bytes([byte]) for byte in range(256)), float(weights.min()))
    pieces |= zip(
        (model.id_to_piece(n).replace("▁", " ").encode() for n in ids),
        weights.tolist(),
        strict=True,
    )
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


@dataclass(frozen=True)
class _Arcs:
    """Concatenated lattices for a batch of words. Arcs are sorted by their start offset within the word."""

    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray
    steps: list[slice]
    firsts: np.ndarray
    lasts: np.ndarray

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths from the start of the word to each node."""
        return self._sweep(self.firsts, self.tails, self.heads, weights, self.steps)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths from each node to the end of the word."""
        return self._sweep(
            self.lasts, self.heads, self.tails, weights, self.steps[::-1]
        )

    def _sweep(
        self,
        roots: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        weights: np.ndarray,
        steps: list[slice],
    ):
        log_totals = np.full(self.lasts[-1] + 1, -np.inf)
        log_totals[roots] = 0
        for step in steps:
            np.logaddexp.at(
                log_totals, target[step], log_totals[source[step]] + weights[step]
            )
        return log_totals


class Lattice:
    """Segments words, each prefixed with a space, into ``pieces`` weighted by ``log_probabilities`` (natural log)."""

    def __init__(self, pieces: Sequence[bytes], log_probabilities: np.ndarray):
        self.pieces = pieces
        self.log_probabilities = log_probabilities

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations."""
        marginals = np.zeros(len(words))
        for chunk in slices_by_size(pc.binary_length(words), _LATTICE_BYTES):
            arcs = self._arcs(words[chunk])
            marginals[chunk] = arcs.forward(self.log_probabilities[arcs.pieces])[
                arcs.lasts
            ]
        return marginals

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting words by ``counts``."""
        expected = np.zeros(len(self.pieces))
        for chunk in slices_by_size(pc.binary_length(words), _LATTICE_BYTES):
            arcs = self._arcs(words[chunk])
            weights = self.log_probabilities[arcs.pieces]
            alpha = arcs.forward(weights)
            beta = arcs.backward(weights)
            alpha += np.repeat(
                np.log(counts[chunk]) - alpha[arcs.lasts], arcs.lasts - arcs.firsts + 1
            )
            expected += np.bincount(
                arcs.pieces,
                np.exp(alpha[arcs.tails] + weights + beta[arcs.heads]),
                len(expected),
            )
        return expected

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte transition table and each node's piece id (-1 if none). Node 0 is the dead state, 1 the root."""
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(sorted(prefixes, key=len), start=1)
        }
        transitions = np.zeros(
            (len(node_ids) + 1, 256), np.min_scalar_type(len(node_ids))
        )
        for prefix, node_id in node_ids.items():
            if prefix:
                transitions[node_ids[prefix[:-1]], prefix[-1]] = node_id
        node_to_piece = np.full(len(transitions), -1)
        node_to_piece[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return transitions, node_to_piece

    def _arcs(self, words: pa.Array) -> _Arcs:
        data, bounds = flatten_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        )
        (transitions, node_to_piece), byte_to_word = self._trie, group_indices(bounds)
        starts = np.arange(len(data))
        node = np.ones(len(data), transitions.dtype)
        length = 0
        matches = []
        while len(starts):
            node = transitions[node, data[starts + length]]
            length = length + 1
            piece = node_to_piece[node]
            matches.append(
                (starts[piece >= 0], starts[piece >= 0] + length, piece[piece >= 0])
            )
            can_extend = (node > 0) & (
                starts + length < bounds[byte_to_word[starts] + 1]
            )
            starts = starts[can_extend]
            node = node[can_extend]
        tails, heads, pieces = map(np.concatenate, zip(*matches, strict=True))
        depth = tails - bounds[byte_to_word[tails]]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        steps = [
            slice(*step)
            for step in pairwise([*find_run_starts(depth[order]).tolist(), len(order)])
        ]
        # A word of n bytes has n + 1 nodes, so add the word index to convert byte offsets to node ids.
        shift = byte_to_word[tails[order]]
        word_idx = np.arange(len(words))
        nodes = (tails[order] + shift, heads[order] + shift)
        return _Arcs(
            *nodes,
            pieces[order],
            steps,
            firsts=bounds[:-1] + word_idx,
            lasts=bounds[1:] + word_idx
        )
