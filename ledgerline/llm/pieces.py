"""SentencePiece ids of texts and back, with a Viterbi search over many words at once.

Words of equal length advance together, one character at a time. The hashes of all substrings that end there are
looked up among the sorted hashes of the pieces, and the best way to reach each place is stored with a pointer
back. Unigram models take the way with the highest total score. Merge models (BPE) allow a step only if merging
the two neighbouring pieces' characters in order of score gives back just these two pieces; exactly one way
through a word satisfies this everywhere, and it is the one that merging the whole word gives.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

SPACE = "▁"
LETTER = r"[^\W\d_]"
BASE = np.uint64(0x9E3779B97F4A7C15)
MOST_CACHED = 250_000
PAIR_BITS = 21
#: Longer units are cut where no piece can cross.
LONG_UNIT = 40
UNKNOWN_PENALTY = 10.0


class PieceCoder:
    """Encodes and decodes with given pieces.

    `pieces` and `scores` are those of the model, `byte_ids` the ids of the 256 byte pieces, and `merges` tells
    merge models from unigram models. A character without a piece becomes its bytes.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], special: set[int], merges: bool):
        self.pieces, self.scores, self.byte_ids, self.merges = pieces, np.array(scores), byte_ids, merges
        self.id_of = {piece: i for i, piece in enumerate(pieces) if i not in special and i not in set(byte_ids)}
        self.longest = max(map(len, self.id_of))
        self.powers = np.cumprod(np.full(self.longest + 1, BASE), dtype=np.uint64) * np.uint64(pow(int(BASE), -1, 2**64))
        hashes = np.array([self._hash(piece) for piece in self.id_of], dtype=np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.fromiter(self.id_of.values(), dtype=np.int64)[order]
        self.unknown = len(pieces)
        self.scores = np.append(self.scores, self.scores.min() - UNKNOWN_PENALTY)
        breaks = "" if any("\n" in piece and len(piece) > 1 for piece in self.id_of) else "\n"
        self.units = re.compile(f"{self._before_mark()}{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")
        self.bytes_of = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for value, i in enumerate(byte_ids):
            self.bytes_of[i] = bytes([value])
        for i in special:
            self.bytes_of[i] = b""
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.inner_pairs = {piece[i:i + 2] for piece in self.id_of for i in range(len(piece) - 1)}
        self.maybe_piece = np.zeros(2**20, dtype=bool)
        self.maybe_piece[self.keys >> np.uint64(44)] = True
        # Pairs of pieces looked up before, each in the place that its hash gives, and whether they stay apart.
        self.pair_keys, self.pair_apart = np.full(2**PAIR_BITS, -1), np.zeros(2**PAIR_BITS, dtype=bool)
        self.edges: tuple[dict[int, list[tuple[str, float]]], ...] = ({}, {})

    def _before_mark(self) -> str:
        """Pattern of a word that ends before a punctuation mark which no piece joins to a letter."""
        joined = set(re.findall(f"(?<={LETTER})[{re.escape(string.punctuation)}]", "\n".join(self.id_of)))
        marks = "".join(set(string.punctuation) - joined)
        return f"{SPACE}*{LETTER}+(?=[{re.escape(marks)}])|" if marks else ""

    @staticmethod
    def _hash(text: str) -> int:
        total = 0
        for letter in text:
            total = (total * int(BASE) + ord(letter) + 1) % 2**64
        return total

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """The parts of a short text after merging neighbours, highest score first, then leftmost, down to `least` parts."""
        parts = list(text)
        while len(parts) > least:
            joined = [self.id_of.get(a + b) for a, b in zip(parts, parts[1:])]
            at = max(range(len(joined)), key=lambda i: (-np.inf if joined[i] is None else self.scores[joined[i]], -i))
            if joined[at] is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, piece: int, side: int) -> list[tuple[str, float]]:
        """The parts that a piece has had at its end (side 1) or start (0) while it was merged, each with the score
        of the merge that took it in. A piece that merging never gives has none."""
        found = self.edges[side].get(piece)
        if found is None:
            text, below = self.pieces[piece], -np.inf
            found = [(text, below)] if len(self._merged(text)) == 1 else []
            while found and len(text) > 1:
                below, text = self.scores[self.id_of[text]], self._merged(text, 2)[side]
                found.append((text, below))
            self.edges[side][piece] = found
        return found

    def _stays(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of one piece to the start of the next before these are whole."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        for end, end_taken in ends:
            for start, start_taken in starts:
                joined = self.id_of.get(end + start)
                if joined is not None and self.scores[joined] > end_taken and self.scores[joined] >= start_taken:
                    return False
        return bool(ends and starts)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring pieces stays as it is when its characters are merged."""
        keys = left * (self.unknown + 1) + right
        place = (keys.view(np.uint64) * BASE >> np.uint64(64 - PAIR_BITS)).view(np.int64)
        apart, missing = self.pair_apart[place], np.flatnonzero(self.pair_keys[place] != keys)
        if len(missing):
            new, which = np.unique(keys[missing], return_inverse=True)
            found = np.array([self.unknown in pair or self._stays(*pair) for pair in (divmod(key, self.unknown + 1) for key in new.tolist())])
            apart[missing] = found[which]
            self.pair_keys[place[missing]] = keys[missing]
            # Two new pairs may share a place; the answer kept there must be that of the key kept there.
            kept = self.pair_keys[place[missing]] == keys[missing]
            self.pair_apart[place[missing][kept]] = apart[missing][kept]
        return apart

    def segment(self, words: list[str]) -> list[list[int]]:
        """Piece ids of words that all have the same length; characters without a piece get the id `unknown`."""
        count, length = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(count, length)
        hashes = np.zeros((length + 1, count), dtype=np.uint64)
        for i in range(length):
            hashes[i + 1] = hashes[i] * BASE + codes[:, i] + np.uint64(1)
        best = np.full((length + 1, count), -np.inf)
        best[0], every = 0, np.arange(count)
        back, piece = np.zeros((length + 1, count), dtype=np.int64), np.full((length + 1, count), self.unknown)
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                key = hashes[end] - hashes[start] * self.powers[end - start]
                rows = every if end - start == 1 else np.flatnonzero(self.maybe_piece[key >> np.uint64(44)])
                slot = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                known = self.keys[slot] == key[rows]
                if end - start == 1:
                    found = np.where(known, self.ids[slot], self.unknown)
                else:
                    rows, found = rows[known], self.ids[slot[known]]
                total = best[start, rows] + self.scores[found]
                better = total > best[end, rows]
                if self.merges and start:
                    better[better] = self._apart(piece[start, rows[better]], found[better])
                rows = rows[better]
                best[end, rows], back[end, rows], piece[end, rows] = total[better], start, found[better]
        at, steps = np.full(count, length), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, every], -1))
            at = back[at, every]
        ways = np.array(steps[::-1]).T
        taken = ways >= 0
        ids, ends = ways[taken].tolist(), np.cumsum(taken.sum(axis=1)).tolist()
        return [ids[low:high] for low, high in zip([0, *ends], ends)]

    def _cut(self, unit: str) -> list[str]:
        """The parts of a unit, cut wherever no piece holds the two characters next to each other."""
        ends = [i for i in range(1, len(unit)) if unit[i - 1:i + 1] not in self.inner_pairs]
        return [unit[low:high] for low, high in zip([0, *ends], [*ends, len(unit)])]

    def _learn(self, units: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for unit in units:
            by_length.setdefault(len(unit), []).append(unit)
        for group in by_length.values():
            for at in range(0, len(group), 20_000):
                part = group[at:at + 20_000]
                for unit, ids in zip(part, self.segment(part)):
                    self.known[unit] = array("i", self._with_bytes(unit, ids) if self.unknown in ids else ids).tobytes()

    def _with_bytes(self, unit: str, ids: list[int]) -> list[int]:
        out, at = [], 0
        for i in ids:
            size = 1 if i == self.unknown else len(self.pieces[i])
            out += [self.byte_ids[b] for b in unit[at].encode("utf-8", "replace")] if i == self.unknown else [i]
            at += size
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, read with a space in front; NULL and empty texts have none."""
        units = [self.units.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > MOST_CACHED:
            self.known, self.older = {}, self.known
        missing = set().union(*units).difference(self.known)
        seen = missing & self.older.keys()
        self.known.update((unit, self.older[unit]) for unit in seen)
        long = {unit: self._cut(unit) for unit in missing - seen if len(unit) > LONG_UNIT}
        self._learn(list((missing - seen).difference(long).union(*long.values()).difference(self.known)))
        self.known.update((unit, b"".join(map(self.known.__getitem__, parts))) for unit, parts in long.items())
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, found)), dtype=np.int32) for found in units]
        # Long units are seldom met again and would fill the store.
        for unit in long:
            del self.known[unit]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of ids: encoding's space in front goes, and byte pieces join to characters again."""
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@cache
def piece_coder(model_path: str, merges: bool) -> PieceCoder:
    """The coder for a SentencePiece model file with byte pieces, one per process."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    return PieceCoder([model.id_to_piece(i) for i in range(size)], [model.get_score(i) for i in range(size)],
                      [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], special, merges)


def encoded(text: Column, model_path: str, *, merges: bool = True) -> Column:
    """Piece ids of a text column, as array<int>. The model file must be readable by every executor.

    Spark computes the column once, also where several others are derived from it.
    """
    @pandas_udf(ArrayType(IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        coder, out = piece_coder(model_path, merges), []
        for at in range(0, len(texts), 500):
            out += coder.encode(texts.iloc[at:at + 500].tolist())
        return pd.Series(out)
    return encode.asNondeterministic()(text)


def decoded(ids: Column, model_path: str, *, merges: bool = True) -> Column:
    """The texts of a column of piece ids; NULL stays NULL."""
    @pandas_udf(StringType())
    def decode(columns: pd.Series) -> pd.Series:
        coder = piece_coder(model_path, merges)
        return pd.Series([None if found is None else coder.decode(found.tolist()) for found in columns], dtype=object)
    return decode(ids)


def encode_documents(documents: DataFrame, model_path: str, *, merges: bool = True) -> DataFrame:
    """Per row of documents (doc_id, text), repeated rows included: ids, n_pieces, and whether the ids decode to the text.

    NULL counts as an empty text, which has no pieces. One Python process of a task does both directions.
    """
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = piece_coder(model_path, merges)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = coder.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "n_pieces": list(map(len, ids)), "round_trip": [
                    coder.decode(found.tolist()) == (text or "") for found, text in zip(ids, part["text"])]})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(coded, f"doc_id {id_type}, ids array<int>, n_pieces int, round_trip boolean")
