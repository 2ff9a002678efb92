"""Text probabilities from a bigram model by deleted interpolation.

The chance of a word after another one mixes three estimates: how often it followed that word, how often it
occurs at all, and an even chance. The mixture depends on how frequent the word before is, in buckets, and is
learned by expectation-maximisation from counts with the scored occurrence itself deleted.

Every word and every pair of words has its own count. A task reads a slice of documents and asks for each distinct
key of the slice once, and tells how often its training texts hold it. Keys are dealt into ranges; a range adds up
what all slices tell and answers each of them. So a frequent word costs one key for each slice, and no task holds
more than its slice or its range.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.storage import kept
from ledgerline.llm.text import byte_words, mixed, word_hashes

BUCKETS = 48
ADDED = 0.1
#: Keys that a range holds on average.
RANGE_KEYS = 4_000_000
#: Hashed estimates are told apart in half powers of two down to this one.
LEAST = 2.0**-40


def mixture_weights(cells: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and even estimates for each bucket (rows), by expectation-maximisation.

    `cells` counts (n) held-out tokens by bucket and their three estimates (pair, word, even). Bucket 0 is that of
    words never seen before another one. It has no pairs, so it shares as all tokens together do without them.
    """
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))

    def learned(rows: pd.DataFrame, share: np.ndarray) -> np.ndarray:
        chances, n = rows[["pair", "word", "even"]].to_numpy(float), rows["n"].to_numpy(float)
        for _ in range(rounds):
            parts = chances * share
            share = (parts / parts.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 1e-3 * (share > 0)
            share /= share.sum()
        return share

    for bucket, rows in cells.groupby("bucket"):
        weights[bucket] = learned(rows, weights[bucket])
    weights[0] = learned(cells, np.array([0, 0.8, 0.2])) if len(cells) else (0, 0, 1)
    return weights


def buckets(counts: np.ndarray) -> np.ndarray:
    """Buckets of how often words occur: 0 for never, then one for each power of two."""
    return np.where(counts > 0, 1 + np.log2(np.maximum(counts, 1)).astype(np.int64), 0).clip(max=BUCKETS - 1)


def halved_powers(chances: np.ndarray) -> np.ndarray:
    """Chances rounded to half powers of two, as whole numbers; very small ones count as none."""
    return np.rint(2 * np.log2(np.maximum(chances, LEAST))).astype(np.int64)


class Slice:
    """The tokens of some documents, as places in a list of distinct words. Place 0 is the end of a text.

    `words` and `pairs` are the sorted distinct keys of words and of a word with the one before. `word` and `pair`
    tell each token's place among them. A text's first word follows an end.
    """

    def __init__(self, codes: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes)
        self.words = hashes[order]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.word = rank[codes]
        self.before = np.concatenate([rank[:1], self.word[:-1]])
        local, self.pair = np.unique(self.before * len(order) + self.word, return_inverse=True)
        before, word = np.divmod(local, len(order))
        keys = mixed(self.words[before] * np.uint64(0xD6E8FEB86659FD93) + mixed(self.words[word]))
        order = np.argsort(keys)
        self.pairs = keys[order]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.pair = rank[self.pair]


def _slices(batches: Iterator[pd.DataFrame], slice_chars: int) -> Iterator[pd.DataFrame]:
    """Documents dealt into slices, a row for each."""
    number = TaskContext.get().partitionId() << 32
    names, learned, tokens, size = [], [], [], 0
    places: dict[bytes, int] = defaultdict(count(1).__next__)

    def ended() -> pd.DataFrame:
        hashes = np.concatenate([word_hashes([b""]), word_hashes(list(places))])
        sizes = np.array(list(map(len, tokens)))
        return pd.DataFrame({"slice": [number], "names": [names], "learned": [np.array(learned)], "sizes": [sizes], "trained": [int(sizes[np.array(learned)].sum())],
                             "codes": [zlib.compress(np.concatenate(tokens).astype("<u4").tobytes(), 1)], "hashes": [hashes.tobytes()]})

    for batch in batches:
        for name, text, training in zip(batch["doc_id"], batch["text"], batch["learned"]):
            words = byte_words(text)
            names.append(name)
            learned.append(bool(training))
            tokens.append(np.fromiter(map(places.__getitem__, words), dtype=np.uint32, count=len(words)))
            tokens[-1] = np.append(tokens[-1], np.uint32(0))
            size += len(text or "")
            if size >= slice_chars:
                yield ended()
                number, names, learned, tokens, size = number + 1, [], [], [], 0
                places = defaultdict(count(1).__next__)
    if names:
        yield ended()


def _opened(row) -> tuple[Slice, np.ndarray]:
    """A stored slice, and which of its tokens are those of training texts."""
    codes = np.frombuffer(zlib.decompress(row.codes), dtype="<u4").astype(np.int64)
    return Slice(codes, np.frombuffer(row.hashes, dtype=np.uint64)), np.repeat(row.learned, row.sizes)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _asked(batches: Iterator[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    """For each slice and range of keys: the keys, and how often the slice's training texts hold them."""
    for batch in batches:
        for row in batch.itertuples():
            part, training = _opened(row)
            for kind, keys, token in (("word", part.words, part.word), ("pair", part.pairs, part.pair)):
                n = np.bincount(token[training], minlength=len(keys)).astype("<u4")
                found, starts = np.unique(_range_of(keys, ranges), return_index=True)
                ends = [*starts[1:], len(keys)]
                # Neighbouring keys differ in their low bytes only, so bytes of equal rank stand together.
                yield pd.DataFrame({"kind": kind, "range": found, "asker": row.slice, "keys": [
                    np.diff(keys[low:high], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes() for low, high in zip(starts, ends)],
                    "n": [n[low:high].view(np.uint8).reshape(-1, 4).T.tobytes() for low, high in zip(starts, ends)]})


def _bytes_joined(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def _answered(asked: pd.DataFrame) -> pd.DataFrame:
    """The sum over all slices for each key that a slice asked for, and how many keys the training texts hold."""
    keys = [np.cumsum(_bytes_joined(planes, "<u8"), dtype=np.uint64) for planes in asked["keys"]]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate([_bytes_joined(planes, "<u4") for planes in asked["n"]]), minlength=len(every)).astype("<u8")
    parts = np.split(total[place], np.cumsum(list(map(len, keys)))[:-1])
    return pd.DataFrame({"kind": asked["kind"], "range": asked["range"], "asker": asked["asker"], "totals": [
        zlib.compress(part.view(np.uint8).reshape(-1, 8).T.tobytes(), 1) for part in parts], "distinct": [int((total > 0).sum())] + [0] * (len(asked) - 1)})


def _with_counts(row, answers: pd.DataFrame) -> tuple[Slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A slice with its training tokens, and the counts of each token's pair, word before and word."""
    part, training = _opened(row)
    answers = answers.sort_values("range")
    words, pairs = (np.concatenate([_bytes_joined(zlib.decompress(totals), "<u8") for totals in answers.loc[answers["kind"] == kind, "totals"]]).astype(np.int64)
                    for kind in ("word", "pair"))
    return part, training, pairs[part.pair], words[part.before], words[part.word]


def score_texts(documents: DataFrame, learned: Column, *, slice_chars: int = 12_000_000) -> DataFrame:
    """Probabilities of the texts of documents (doc_id, text) under a model of those rows where `learned` is true.

    Tokens are words, split at ASCII white space with A-Z lower-cased, and one end for each text. Returns for every
    row, repeated ones included: doc_id, n_tokens, n_known (tokens that the learned texts hold), train_tokens (all
    tokens of those texts), base_score and score, both log10 probabilities. base_score takes each token alone, with
    0.1 added to its count; score is the interpolated model's. A text that is NULL or blank is just an end. Where
    nothing is learned, both scores are 0. `slice_chars` sets how many characters a task takes at once.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    slices = kept(texts.mapInPandas(lambda batches: _slices(batches, slice_chars), (
        "slice long, names array<string>, learned array<boolean>, sizes array<long>, trained long, codes binary, hashes binary")), "token_slices")
    tokens, every = slices.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
    ranges = 1 + every // RANGE_KEYS
    asked = slices.mapInPandas(lambda batches: _asked(batches, ranges), "kind string, range long, asker long, keys binary, n binary")
    answers = kept(asked.groupBy("kind", "range").applyInPandas(_answered, "kind string, range long, asker long, totals binary, distinct long"), "token_counts")
    distinct = answers.where("kind = 'word'").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    even = 1 / (distinct + 1)
    with_answers = slices.groupBy("slice").cogroup(answers.select("kind", "range", "asker", "totals").groupBy("asker"))

    def held_out(slices: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, training, pair, before, word = _with_counts(next(slices.itertuples()), answers)
        pair, before, word = pair[training], before[training], word[training]
        cells = pd.DataFrame({"bucket": buckets(before), "pair": halved_powers((pair - 1) / np.maximum(before - 1, 1)),
                              "word": halved_powers((word - 1) / max(tokens - 1, 1))})
        return cells.value_counts().rename("n").reset_index()

    cells = (with_answers.applyInPandas(held_out, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = mixture_weights(_estimates(cells, even))

    def scored(slices: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(slices.itertuples())
        _, _, pair, before, word = _with_counts(row, answers)
        share = weights[buckets(before)]
        chance = share[:, 0] * pair / np.maximum(before, 1) + share[:, 1] * word / max(tokens, 1) + share[:, 2] * even
        alone = np.log10(word + ADDED) - np.log10(tokens + ADDED * (distinct + 1))
        starts = np.cumsum(row.sizes) - row.sizes
        return pd.DataFrame({"doc_id": row.names, "n_tokens": row.sizes, "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": tokens,
                             "base_score": np.add.reduceat(alone, starts), "score": np.add.reduceat(np.log10(chance), starts)})

    found = with_answers.applyInPandas(scored, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def _estimates(cells: pd.DataFrame, even: float) -> pd.DataFrame:
    """Cells with half powers of two as chances again."""
    lowest = halved_powers(np.zeros(1))[0]
    chances = {column: np.where(cells[column] <= lowest, 0.0, 2.0 ** (cells[column] / 2)) for column in ("pair", "word")}
    return cells.assign(**chances, even=even)
