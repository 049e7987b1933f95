"""Format-preserving encryption using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002. This is not a certified FF1 implementation. As
with any deterministic pseudonymisation, anyone who knows a value's pseudonym can identify all its occurrences.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import sha256, shake_256
from math import prod

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations derived from ``key``, one per ``tweak``. Set ``backwards`` to apply the inverses."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < 16:
            raise ValueError("the key needs at least 16 bytes")

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, size)``. There are no fixed points unless ``size`` is 1.

        The network defines a secret cyclic ordering of the domain, and each value maps to its neighbour.
        """
        position = self._walk(value, size, tweak, range(_ROUNDS))
        return self._walk(
            (position + (-1 if self.backwards else 1)) % size,
            size,
            tweak,
            range(_ROUNDS)[::-1],
        )

    def permute_symbols(
        self, symbols: Sequence[str], alphabets: Sequence[Sequence[str]], tweak: str
    ) -> list[str]:
        """Permute ``symbols`` as a single mixed-radix integer, preserving the alphabet at each position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, rounds: range) -> int:
        """Cycle-walk the Feistel network, whose domain size is a power of four, until the result is below ``size``."""
        half_bits = ((size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        num_bytes = half_bits // 8 + 1
        keyed_hash = shake_256(
            sha256(self.key).digest() + f"{tweak}\0{size:x}\0".encode()
        )
        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(bytes([round_idx]) + right.to_bytes(num_bytes))
                left, right = right, left ^ (
                    int.from_bytes(round_hash.digest(num_bytes)) & mask
                )
            value = right << half_bits | left
            if value < size:
                return value
