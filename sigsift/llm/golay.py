"""The binary Golay code as a hash that tolerates flipped bits.

Every 23-bit value lies within three flipped bits of exactly one of 4,096 codewords.
Two values that differ in two bits or fewer have a common neighbour one bit away from
each, so the sets of codewords nearest to their one-bit neighbourhoods meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial divided by the generator: its syndrome."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _error_table() -> np.ndarray:
    """The flipped bits (three at most) that each of the 2,048 syndromes stands for."""
    errors = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(23), k)], dtype=np.int64)
    table = np.empty(2048, dtype=np.int64)
    table[_remainder(errors)] = errors
    return table


_ERRORS = _error_table()
_NEIGHBOURS = np.array([0, *(1 << b for b in range(23))], dtype=np.int64)


def nearest(values: np.ndarray) -> np.ndarray:
    """Number (0 to 4,095) of the codeword nearest to each 23-bit value."""
    return (values ^ _ERRORS[_remainder(values)]) >> 11


def neighbourhood(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords nearest to each value or one of its one-bit neighbours: six at most.

    Returns an array of shape (n, 6) and a mask of the entries that count.
    """
    codes = np.sort(nearest(values[:, None] ^ _NEIGHBOURS), axis=1)
    new = np.ones(codes.shape, dtype=bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    order = np.argsort(~new, axis=1, kind="stable")[:, :6]
    return np.take_along_axis(codes, order, axis=1), np.take_along_axis(new, order, axis=1)
