"""Alignment of two tokenizers' tokens, and how often their ids stand for each other in a whole collection.

Both tokenizers cover the same bytes. Wherever a token of each ends at the same byte, a group of tokens ends, and all
tokens of a group are linked. Most groups hold one token of each side. In such a stretch the two lists of ends differ
only by a shift of index, so probes of doubling length compare whole slices at the present shift. Where they differ, a
group with more tokens is resolved end by end, which gives the next shift.

Texts are cut before words, where neither tokenizer joins tokens. Each distinct word of a slice of documents is
encoded and aligned once, and documents add up what their words have. Slices ask for the collection's counts of all
their id pairs once, so a frequent pair costs no more than a row for each slice.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from io import BytesIO
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.storage import kept

MARK = "▁"
#: A single space before a visible character: both tokenizers start a token there.
CUT = re.compile(rf"(?<=[^ ]) (?=[^\s{MARK}])")
UNCUT_SPACE = re.compile(rf" (?:[\s{MARK}]|\Z)")
JOINED_WORDS = 1000
#: Texts that are encoded at once, and words whose pairs are counted at once; both bound a task's memory.
ENCODED_TEXTS = 20
COUNTED_WORDS = 200_000
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B), each with the bytes of all its tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [value for value in range(256) if value not in shown]
        # Byte-level tokens write visible Latin-1 signs as themselves and all other bytes as U+0100 and on.
        letters = {chr(value): value for value in shown} | {chr(256 + i): value for i, value in enumerate(hidden)}
        self.a_bytes = [bytes(map(letters.get, token)) if letters.keys() >= set(token) else token.encode()
                        for token in map(self.a.id_to_token, range(self.a.get_vocab_size()))]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side)), dtype=np.int64) for side in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both sides for each text with a space in front, or None where their bytes aren't those of the text."""
        for at in range(0, len(texts), ENCODED_TEXTS):
            part = texts[at:at + ENCODED_TEXTS]
            found = self.a.encode_batch_fast([" " + text for text in part], add_special_tokens=False)
            for text, a, b in zip(part, (one.ids for one in found), self.b.encode(part, num_threads=1)):
                same = (b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
                        == (" " + text).encode("utf-8", "surrogatepass"))
                yield (np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)) if same else None

    def encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids of both sides for all words one after another, each with a space in front, and the words' order there.

        Words that have no tokens, as their bytes aren't kept, are missing. Most words are encoded many at a time.
        """
        plain = [i for i, word in enumerate(words) if word and not (word[0].isspace() or word[-1].isspace() or MARK in word)]
        groups = [plain[at:at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
        found = list(zip(groups, self.encode([" ".join([words[i] for i in group]) for group in groups])))
        alone = set(range(len(words))).difference(*[group for group, ids in found if ids])
        found += zip([[i] for i in alone], self.encode([words[i] for i in alone]))
        found = [(group, ids) for group, ids in found if ids]
        a, b = (np.concatenate([np.empty(0, dtype=np.int64), *[ids[side] for _, ids in found]]) for side in (0, 1))
        return [i for group, _ in found for i in group], a, b


@cache
def tokenizer_pair(byte_level_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_level_path, piece_path)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at `starts` and have these sizes."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end, as numbers of tokens on each side, for rising byte ends with the same last one."""
    ends_a, ends_b, i, j = a.tolist(), b.tolist(), 0, 0
    starts, shifts, sizes = [], [], []
    while i < len(ends_a):
        first, step, growing = i, 1, True
        while step and i < len(ends_a):
            if ends_a[i:i + step] == ends_b[j:j + step]:
                i, j = i + step, j + step
                step = 2 * step if growing else step // 2
            else:
                step, growing = step // 2, False
        if i > first:
            starts.append(first)
            shifts.append(j - i)
            sizes.append(min(i, len(ends_a)) - first)
        if i < len(ends_a):
            while ends_a[i] != ends_b[j]:
                if ends_a[i] < ends_b[j]:
                    i += 1
                else:
                    j += 1
            starts.append(i)
            shifts.append(j - i)
            sizes.append(1)
            i, j = i + 1, j + 1
    sizes = np.array(sizes, dtype=np.int64)
    through = _spread(np.array(starts, dtype=np.int64), sizes) + 1
    return through, through + np.repeat(np.array(shifts, dtype=np.int64), sizes)


def _links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, id pair and number of occurrences of all links. Ids that a large group repeats are counted first."""
    size_a, size_b = np.diff(group_a, prepend=0), np.diff(group_b, prepend=0)
    start_a, start_b, total = group_a - size_a, group_b - size_b, size_a * size_b
    small = np.flatnonzero(total <= 64)
    place = _spread(np.zeros(len(small), dtype=np.int64), total[small])
    owner = np.repeat(small, total[small])
    groups, times = [owner], [np.ones(len(owner), dtype=np.int64)]
    pairs = [a[start_a[owner] + place // size_b[owner]] << 32 | b[start_b[owner] + place % size_b[owner]]]
    for group in np.flatnonzero(total > 64):
        ids_a, n_a = np.unique(a[start_a[group]:group_a[group]], return_counts=True)
        ids_b, n_b = np.unique(b[start_b[group]:group_b[group]], return_counts=True)
        pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        groups.append(np.full(len(pairs[-1]), group))
    return np.concatenate(groups), np.concatenate(pairs), np.concatenate(times)


class AlignedWords:
    """The tokens, groups and links of distinct words.

    `a` and `b` are all tokens' ids; groups end after `group_a` and `group_b` of them, words after `word_groups` groups
    and `word_links` links. A link has the number of its id pair in `pairs` and how often the word holds it.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, word_groups: np.ndarray):
        self.a, self.b, self.group_a, self.group_b, self.word_groups = a, b, group_a, group_b, word_groups
        group, pair, times = _links(a, b, group_a, group_b)
        self.pairs, number = np.unique(pair, return_inverse=True)
        keys = np.searchsorted(word_groups, group, side="right") * max(len(self.pairs), 1) + number
        keys, own = np.unique(keys, return_inverse=True)
        self.link_times = np.bincount(own, times, minlength=len(keys)).astype(np.int64)
        word, self.link_pairs = np.divmod(keys, max(len(self.pairs), 1))
        self.word_links = np.cumsum(np.bincount(word, minlength=len(word_groups)))

    @classmethod
    def of(cls, tokenizers: TokenizerPair, words: list[str]) -> tuple[AlignedWords, np.ndarray]:
        """The aligned words, and the place of each given word among them, which is -1 for words without tokens."""
        order, a, b = tokenizers.encode_words(words)
        place = np.full(len(words), -1)
        place[order] = np.arange(len(order))
        ends = np.cumsum(tokenizers.a_sizes[a])
        group_a, group_b = common_ends(ends, np.cumsum(tokenizers.b_sizes[b]))
        word_ends = np.cumsum([1 + len(words[i].encode("utf-8", "surrogatepass")) for i in order], dtype=np.int64)
        return cls(a, b, group_a, group_b, np.searchsorted(ends[group_a - 1], word_ends, side="right")), place

    def packed(self) -> bytes:
        """The aligned words in few bytes; `unpacked` gives them back."""
        arrays = {"a": self.a, "b": self.b} | {name: np.diff(getattr(self, name), prepend=0) for name in ("group_a", "group_b", "word_groups")}
        out = BytesIO()
        np.savez_compressed(out, **{name: values.astype(np.min_scalar_type(values.max(initial=0))) for name, values in arrays.items()})
        return out.getvalue()

    @classmethod
    def unpacked(cls, packed: bytes) -> AlignedWords:
        arrays = {name: values.astype(np.int64) for name, values in np.load(BytesIO(packed)).items()}
        return cls(arrays["a"], arrays["b"], *[np.cumsum(arrays[name]) for name in ("group_a", "group_b", "word_groups")])

    def documents_of_pairs(self, documents: list[np.ndarray]) -> np.ndarray:
        """How many of the documents, given as places of words, hold each pair linked."""
        found = np.zeros(len(self.pairs), dtype=np.int64)
        first = np.concatenate([[0], self.word_links])
        words_before = np.cumsum([0, *map(len, documents)]) // COUNTED_WORDS
        for block in np.unique(words_before[:-1]):
            low, high = np.searchsorted(words_before[:-1], [block, block + 1])
            part = documents[low:high]
            words = np.unique(np.repeat(np.arange(len(part)), list(map(len, part))) * len(first) + np.concatenate(part))
            document, word = np.divmod(words, len(first))
            sizes = first[word + 1] - first[word]
            held = np.sort(np.repeat(document, sizes) * len(found) + self.link_pairs[_spread(first[word], sizes)])
            if len(held):
                held = held[np.concatenate([[True], held[1:] != held[:-1]])]
                found += np.bincount(held % len(found), minlength=len(found))
        return found

    def results(self, counts: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """For each word: tokens of A and B, groups, links, links whose pair is `best` and the sum of `counts` over
        links as the columns of a table, and its groups as text."""
        size_a, size_b = np.diff(self.group_a, prepend=0), np.diff(self.group_b, prepend=0)

        def by_word(values: np.ndarray, last: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[last], prepend=0)

        numbers = np.stack([
            by_word(size_a, self.word_groups), by_word(size_b, self.word_groups), np.diff(self.word_groups, prepend=0), by_word(self.link_times, self.word_links),
            by_word(self.link_times * best[self.link_pairs], self.word_links), by_word(self.link_times * counts[self.link_pairs], self.word_links)], axis=1)
        a, b = (list(map(str, side.tolist())) for side in (self.a, self.b))
        groups = [f"{a[i - 1]}|{b[j - 1]}" for i, j in zip(self.group_a.tolist(), self.group_b.tolist())]
        for group in np.flatnonzero((size_a > 1) | (size_b > 1)).tolist():
            i, j = self.group_a[group], self.group_b[group]
            groups[group] = f"{','.join(a[i - size_a[group]:i])}|{','.join(b[j - size_b[group]:j])}"
        last = self.word_groups.tolist()
        return numbers, [";".join(groups[low:high]) for low, high in zip([0, *last], last)]


def cut_words(text: str) -> list[str]:
    """The words of a text, each without the space that parts it from the one before."""
    if not UNCUT_SPACE.search(text) and text[0] != " ":
        return text.split(" ")
    first, *others = CUT.split(" " + text)
    return [first[1:], *others]


def _sliced(texts: Iterator[pd.DataFrame], tokenizers: TokenizerPair, slice_chars: int) -> Iterator[pd.DataFrame]:
    """Documents as places of words. The first one of each slice also has the slice's words and pairs."""
    number = TaskContext.get().partitionId() << 32
    names, documents, size = [], [], 0
    words: dict[str, int] = defaultdict(count().__next__)

    def ended() -> pd.DataFrame:
        aligned, place = AlignedWords.of(tokenizers, list(words))
        placed = [place[document] for document in documents]
        placed = [document if document.min(initial=0) >= 0 else document[:0] for document in placed]
        rest = [None] * (len(names) - 1)
        return pd.DataFrame({"slice": number, "doc_id": names, "words": [zlib.compress(document.astype("<u4").tobytes(), 1) for document in placed],
                             "aligned": [aligned.packed(), *rest], "pairs": [aligned.pairs, *rest],
                             "documents": [aligned.documents_of_pairs(placed), *rest]})

    for batch in texts:
        for name, text in zip(batch["doc_id"], batch["text"]):
            names.append(name)
            documents.append(np.fromiter(map(words.__getitem__, cut_words(text) if text else ()), dtype=np.int32))
            size += len(text or "")
            if size >= slice_chars:
                yield ended()
                number, names, documents, size = number + 1, [], [], 0
                words = defaultdict(count().__next__)
    if names:
        yield ended()


def _summed(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Results of a slice's documents from the words they hold and the collection's counts of the slice's pairs."""
    counts, best = np.zeros((2, len(answers)), dtype=np.int64)
    counts[answers["place"]], best[answers["place"]] = answers["n"], answers["best"]
    numbers, groups = AlignedWords.unpacked(documents["aligned"].dropna().iloc[0]).results(counts, best)
    places = [np.frombuffer(zlib.decompress(words), dtype="<u4") for words in documents["words"]]
    sums = np.array([numbers[words].sum(axis=0) for words in places])
    return pd.DataFrame({"doc_id": documents["doc_id"], **{name: sums[:, i] for i, name in enumerate(NUMBERS)},
                         "groups": [";".join(map(groups.__getitem__, words.tolist())) for words in places]})


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str, *, slice_chars: int = 4_000_000) -> DataFrame:
    """Aligns the tokens of two tokenizers in every row of documents (doc_id, text).

    A is the byte-level tokenizer (a tokenizers JSON file) and reads each text with a space in front; B is the
    SentencePiece model, which adds that space itself. Special tokens' names in texts are plain text. Both files must
    be readable by every executor.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A and a B token of one group), n_best (links
    whose id pair is in as many documents as any pair with its A id), count_sum (documents that hold a link's id
    pair, summed over links) and groups: A's and B's ids of each group, as in "a1,a2|b1;a3|b2,b3". Texts that are
    NULL, empty or not kept byte by byte by both tokenizers have zeros and an empty string. Repeated rows count as
    often as they occur; other columns are ignored. `slice_chars` sets how many characters a task takes at once.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    slices = kept(texts.mapInPandas(lambda batches: _sliced(batches, tokenizer_pair(byte_level_path, piece_path), slice_chars), (
        "slice long, doc_id string, words binary, aligned binary, pairs array<long>, documents array<long>")), "aligned_words")
    asked = slices.where("pairs IS NOT NULL").select("slice", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "found"))
    totals = asked.groupBy(F.col("found.pairs").alias("pair")).agg(F.sum("found.documents").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    totals = totals.withColumn("best", (F.col("n") == F.max("n").over(same_a)).cast("long"))
    answers = asked.select(F.col("slice").alias("asker"), "place", F.col("found.pairs").alias("pair")).join(totals, "pair").select("asker", "place", "n", "best")
    return (slices.select("slice", "doc_id", "words", "aligned").groupBy("slice").cogroup(answers.groupBy("asker"))
            .applyInPandas(_summed, "doc_id string, " + "".join(f"{name} long, " for name in NUMBERS) + "groups string")
            .withColumn("doc_id", F.col("doc_id").cast(id_type)))
