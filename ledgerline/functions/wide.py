"""Exact sums of decimals in numpy: numbers of 128 bits as digits of 24 bits, which have room to be multiplied and added."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BITS, DIGITS = 24, 6
LOW = (1 << BITS) - 1


def digits(numbers: pa.Array) -> np.ndarray:
    """Digits (digit, number) of a decimal column without NULLs, lowest first, each with the number's sign."""
    words = np.frombuffer(numbers.buffers()[1], dtype=np.uint64).reshape(-1, 2)[numbers.offset:numbers.offset + len(numbers)]
    low, high = words[:, 0], words[:, 1]
    negative = high >> 63 == 1
    high, low = np.where(negative, ~high + (low == 0), high), np.where(negative, ~low + np.uint64(1), low)
    parts = np.stack([low, low >> 24, low >> 48 | high << 16, high >> 8, high >> 32, high >> 56]) & np.uint64(LOW)
    return parts.astype(np.int64) * np.where(negative, -1, 1)


def products(left: np.ndarray, row: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each digit of the products of left[:, row] and the whole numbers ``right``; digits that are all 0 are left out."""
    parts = {at: part for at, part in enumerate((right & LOW, right >> BITS & LOW, right >> 2 * BITS)) if part.any()}
    used = [at for at in range(DIGITS) if left[at].any()]
    for digit in range(DIGITS):
        pairs = [(at, digit - at) for at in used if digit - at in parts]
        if pairs:
            yield digit, sum(left[at][row] * parts[other] for at, other in pairs)


def carry(sums: np.ndarray) -> None:
    """Move what is beyond 24 bits of a digit (second axis) to the next one."""
    for digit in range(DIGITS - 1):
        sums[:, digit + 1] += sums[:, digit] >> BITS
        sums[:, digit] &= LOW


def decimals(sums: np.ndarray, precision: int, scale: int) -> pa.Array:
    """The decimal column with these digits (digit, number)."""
    parts = sums.copy()
    carry(parts[None])
    parts = parts.astype(np.uint64)
    words = np.stack([parts[0] | parts[1] << 24 | parts[2] << 48, parts[2] >> 16 | parts[3] << 8 | parts[4] << 32 | parts[5] << 56], axis=1)
    return pa.Array.from_buffers(pa.decimal128(precision, scale), len(words), [None, pa.py_buffer(np.ascontiguousarray(words))])
