"""Packing of documents into training sequences, with related documents side by side.

Documents are packed in shards of bounded size, each within one task, so nothing is shuffled. A shard has an
inverted index with BM25 weights over its token ids. The document that opens a window is the query: unused
documents that share its most telling tokens fill the window greedily. A document cut by the end of a window
continues in the next one, whose query it becomes, so only a shard's last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.storage import tidied

SHARD_TOKENS = 1_000_000
QUERY_TERMS = 12
SATURATION, LENGTH_SHARE = 1.2, 0.75
MOST_CACHED = 900_000


class TokenEncoder:
    """Token ids of texts as little-endian 32-bit numbers, encoding each distinct run of characters once.

    A run ends at a space or line feed, where word tokenizers split in any case, so ids are those of whole texts.
    For a tokenizer whose tokens mark the end of a word, new words are encoded many at a time and told apart by
    that mark.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, runs: set[str]) -> None:
        seen = runs & self.older.keys()
        self.known.update((run, self.older[run]) for run in seen)
        runs = list(runs - seen)
        words = [run for run in runs if run.isalpha()] if self.ends_word.any() else []
        groups = [words[at:at + 256] for at in range(0, len(words), 256)]
        for group, ids in zip(groups, self._ids([" ".join(group) for group in groups])):
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(group):
                encoded = ids.tobytes()
                self.known.update(zip(group, (encoded[low:high] for low, high in zip([0, *ends], ends))))
        runs = [run for run in runs if run not in self.known]
        self.known.update(zip(runs, (ids.tobytes() for ids in self._ids(runs))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        runs = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if len(self.known) > MOST_CACHED:
            self.known, self.older = {}, self.known
        found = [list(map(self.known.get, one)) for one in runs]
        missing = {run for one, ids in zip(runs, found) if None in ids for run, known in zip(one, ids) if known is None}
        if missing:
            stems = {run: run[:-1] for run in missing if run[-1:] in (".", ",") and run[:-1].isalpha()}
            self._learn({*missing.difference(stems), *stems.values(), ".", ","}.difference(self.known))
            self.known.update((run, self.known[stem] + self.known[run[-1]]) for run, stem in stems.items())
        known = self.known
        return [b"".join([known[run] if ids is None else ids for run, ids in zip(one, every)] if None in every else every)
                for one, every in zip(runs, found)]


@cache
def token_encoder(tokenizer_path: str) -> TokenEncoder:
    """One encoder per process, so what it knows serves every task that runs there."""
    return TokenEncoder(tokenizer_path)


class ShardIndex:
    """Inverted index with BM25 weights over the token ids of a shard's documents."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        span = int(ids.max()) + 1
        keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * span + ids, return_counts=True)
        self.document, self.term = keys // span, keys % span
        holders = np.bincount(self.term, minlength=span)
        rarity = np.log(1 + (len(sizes) - holders + 0.5) / (holders + 0.5))
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * sizes / sizes.mean()
        self.weight = rarity[self.term] * counts * (SATURATION + 1) / (counts + SATURATION * length[self.document])
        self.own = np.searchsorted(self.document, np.arange(len(sizes) + 1))
        self.order = np.argsort(self.term, kind="stable")
        self.lists = np.concatenate([[0], np.cumsum(holders)])

    def neighbours(self, document: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share the most telling tokens of a document, best first."""
        own = np.arange(self.own[document], self.own[document + 1])
        if len(own) > QUERY_TERMS:
            own = own[np.argpartition(-self.weight[own], QUERY_TERMS)[:QUERY_TERMS]]
        found = np.concatenate([self.order[self.lists[t]:self.lists[t + 1]] for t in self.term[own]])
        scores = np.bincount(self.document[found], self.weight[found], minlength=len(used))
        scores[used] = 0
        open_ones = np.flatnonzero(scores)
        return open_ones[np.argsort(-scores[open_ones], kind="stable")]


def related_order(ids: np.ndarray, sizes: np.ndarray, window: int) -> list[int]:
    """Order in which a shard's documents are laid end to end and cut into windows."""
    index, used, order = ShardIndex(ids, sizes), np.zeros(len(sizes), dtype=bool), []
    room, query, following = 0, None, 0

    def take(document: int) -> None:
        nonlocal room, query
        used[document], query = True, document
        order.append(document)
        room -= int(sizes[document])

    while len(order) < len(sizes):
        if room <= 0:
            room += window * (1 + -room // window)
        elif order:
            query = None
        if query is None:
            while used[following]:
                following += 1
            take(following)
        for document in index.neighbours(query, used) if room > 0 else ():
            take(document)
            if room <= 0:
                break
    return order


def _pieces(names: pd.Series, encoded: list[bytes], window: int, first_sequence: int) -> pd.DataFrame:
    """A row for each part of a document that lies in one sequence."""
    sizes = np.fromiter((len(one) // 4 for one in encoded), dtype=np.int64, count=len(encoded))
    order = np.array(related_order(np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int64), sizes, window))
    begins = np.cumsum(sizes[order]) - sizes[order]
    ends = begins + sizes[order]
    parts = (ends - 1) // window - begins // window + 1
    place = np.repeat(np.arange(len(order)), parts)
    sequence = np.repeat(begins // window, parts) + np.arange(len(place)) - np.repeat(np.cumsum(parts) - parts, parts)
    low, high = np.maximum(begins[place], sequence * window), np.minimum(ends[place], (sequence + 1) * window)
    start, document = low - begins[place], order[place]
    return pd.DataFrame({
        "doc_id": names.iloc[document].to_numpy(), "start": start, "length": high - low,
        "ids": [encoded[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, high - low)],
        "doc_tokens": sizes[document], "sequence_id": first_sequence + sequence, "offset": low - sequence * window})


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, *, window: int = 4096, keep_words: bool = True) -> DataFrame:
    """Pack every row of documents (doc_id, text) into sequences of at most `window` tokens.

    `tokenizer_path` names a tokenizers JSON file that every executor can read. Each text's ids, without special
    tokens, are followed by `end_id`; NULL and empty texts are just that id. Returns a row for each piece: doc_id, start (ids of its document
    before it), length, ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (its place
    in the sequence). Pieces of a sequence leave no gap. Sequences are full but for the last one of each shard.
    Repeated rows are packed as often as they occur. With `keep_words`, a Python worker keeps the words it has encoded
    for its next tasks, up to about 300 MB; without, it frees them after each task.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = token_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        names, encoded, tokens = [], [], 0

        def shard() -> pd.DataFrame:
            nonlocal names, encoded, tokens, sequence
            pieces = _pieces(pd.concat(names), encoded, window, sequence)
            sequence += -(-tokens // window)
            names, encoded, tokens = [], [], 0
            return pieces

        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                found = [ids + end for ids in encoder.encode(part["text"].tolist())]
                names.append(part["doc_id"])
                encoded += found
                tokens += sum(map(len, found)) // 4
                if tokens >= SHARD_TOKENS:
                    yield shard()
        if tokens:
            yield shard()
        if not keep_words:
            token_encoder.cache_clear()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        packed if keep_words else tidied(packed), f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
