"""The binary Golay code: finding the codewords near a 23-bit word.

The code has 4096 codewords of 23 bits, any two at least 7 bits apart, and
every word is within 3 bits of exactly one. The tables follow from the
generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
"""

from __future__ import annotations

import itertools

import numpy as np

GENERATOR = 0b101011100011
BITS, MESSAGE_BITS = 23, 12
CHECK_BITS = BITS - MESSAGE_BITS


def remainders(words: np.ndarray) -> np.ndarray:
    """The remainder of each word on division by the generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def _patterns(weight: int) -> np.ndarray:
    """All 23-bit words with so many bits set."""
    chosen = np.array(list(itertools.combinations(range(BITS), weight)), np.int64)
    return (1 << chosen.reshape(len(chosen), weight)).sum(axis=1)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the error of up to 3 bits, and the errors of 4 bits (-1: none)."""
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        errors = _patterns(weight)
        nearest[remainders(errors)] = errors
    errors = _patterns(4)
    rests = remainders(errors)
    order = np.argsort(rests, kind="stable")
    next_best = np.full((1 << CHECK_BITS, 5), -1, np.int64)
    # Five errors of 4 bits share each remainder that a 3-bit error has.
    next_best[rests[order].reshape(-1, 5)[:, 0]] = errors[order].reshape(-1, 5)
    return nearest, next_best


class Decoder:
    """Numbers codewords from 0 to 4095 and finds those near a word."""

    def __init__(self):
        self.nearest_error, self.next_errors = _tables()

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """The number of the codeword within 3 bits of each word."""
        return (words ^ self.nearest_error[remainders(words)]) >> CHECK_BITS

    def within_four(self, words: np.ndarray) -> np.ndarray:
        """The numbers of all codewords within 4 bits, six per word, padded with -1."""
        errors = self.next_errors[remainders(words)]
        further = np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)
        return np.column_stack([self.nearest(words), further])
