"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

In each of ``num_bins`` rounds, every element of a set is hashed to a bin and a value; each of ``num_bins`` further
rounds assigns all elements to one bin in turn. A bin keeps the minimum value from the first round that fills it. As a
result, no bin stays empty, a large set needs only one round, and two sets match in a bin with probability equal to
their Jaccard similarity. The number of matching bins obeys Chernoff bounds, as if the bins were independent.
"""

from math import ceil, log

import numpy as np

from stampbook.llm.arrays import mix64, concat_ranges, generate_seeds
from stampbook.llm.tasks import slices_by_size

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_HASH_BATCH_SIZE = 1 << 16


def bands_needed(similarity: float, rows: int, miss: float) -> int:
    """Return how many bands of ``rows`` bins limit the false negative rate at ``similarity`` to ``miss``."""
    return 1 if similarity >= 1 else ceil(log(miss) / log(1 - similarity**rows))


def sketch_sets(elements: np.ndarray, bounds: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` bins for each set of 64-bit ``elements``. Only empty sets have empty bins."""
    if not 0 < num_bins < 1 << (63 - _VALUE_BITS):
        raise ValueError(f"a sketch cannot have {num_bins} bins")
    sketches = np.full((len(bounds) - 1, num_bins), _EMPTY_BIN)
    sizes = np.diff(bounds)
    salts = generate_seeds(2 * num_bins)
    unfilled, next_round = np.flatnonzero(sizes), 0
    while len(unfilled):
        # A value's high bits hold its round number, so batching rounds does not change the result.
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 2 + 1, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        for batch in slices_by_size(sizes[unfilled] * len(rounds), _HASH_BATCH_SIZE):
            set_ids = unfilled[batch]
            hashes = mix64(
                elements[concat_ranges(bounds[set_ids], sizes[set_ids])] ^ salts[rounds]
            )
            bins = np.where(
                rounds < num_bins,
                (hashes & 0xFFFFFF) * num_bins >> 24,
                rounds - num_bins,
            ).view(np.int64)
            values = rounds << _VALUE_BITS | hashes >> (64 - _VALUE_BITS)
            np.minimum.at(
                sketches.ravel(),
                (bins + np.repeat(set_ids * num_bins, sizes[set_ids])).ravel(),
                values.ravel(),
            )
        next_round += len(rounds)
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
    return sketches


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """Hash each band of ``rows`` bins to a 64-bit key. Salting keeps the keys of different bands unrelated."""
    salted = mix64(sketches + generate_seeds(sketches.shape[1]))
    return salted.reshape(len(sketches), -1, rows).sum(axis=2).view(np.int64)
