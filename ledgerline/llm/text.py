"""Helpers shared by the text operators: words, shingle hashes and stable row draws."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.array([(int(MIX) * (2 * i + 1) + 2 * i) % 2**64 | 1 for i in range(64)], dtype=np.uint64)


def id_remainder(id_column: Column, divisor: int) -> Column:
    """CRC-32 of the id's text, modulo `divisor`: a draw that never changes with the data around a row."""
    return F.crc32(id_column.cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """At most about `most` rows, chosen by a hash of their id, so reruns choose the same rows."""
    total = rows.count()
    if total <= most:
        return rows
    share = int(most / total * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_000)) < share)


def byte_words(text: str | None) -> list[bytes]:
    """Words as runs without ASCII white space, with A-Z lower-cased and every other letter as it is."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    flat = np.empty(len(words), dtype=object)
    flat[:] = words
    return pd.util.hash_array(flat, categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` neighbouring items, sensitive to their order."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total += hashes[i:i + count] * _STEPS[i]
    return mixed(total)


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word runs; a shorter text counts as one run of all its words."""
    hashes = word_hashes(byte_words(text))
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes
