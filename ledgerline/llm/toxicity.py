"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the subsequences of three letters they share, weighted down by the gaps inside them, so
an insult with inserted or dropped characters stays close to its plain spelling. The machine is trained on the
words of labelled sentences, in the space spanned by a few landmark words (the Nystroem method). The learned
function is linear in the subsequences, so it is kept as one table of weights per subsequence, and scoring a
word costs one look-up per subsequence however many landmarks were used. A text's chance of being toxic follows
from the margins of its suspicious words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.storage import give_back_memory, tidied
from ledgerline.llm.text import bounded_sample

LETTERS = 32
DECAY = 0.6
MOST_SPAN = 7
PIECE = 24
SUSPICIOUS = -0.3
SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\S)")
SENTENCE_END = re.compile(r"[.!?]\s|\n")


def _letter_classes() -> np.ndarray:
    """Class of each code point: 1 to 26 for a-z, 27 to 31 shared by other letters, 0 for what is skipped."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    classes[0x80:] = 27 + np.arange(0x80, 0x110000) % 5
    classes[0x80:0xC0] = 0
    classes[0x2000:0x2070] = 0
    classes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return classes


CLASSES = _letter_classes()


def words_of(text: str | None) -> list[str]:
    """Lower-case words; letters written apart, as in "b a d", are put together first."""
    if not text:
        return []
    return SPACED.sub(lambda found: re.sub(r"[ .*_-]", "", found[0]), text.lower()).split()


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row, and where each piece of a word begins and which word it belongs to.

    Words of more than PIECE letters are read in overlapping pieces, so cost stays linear in their length.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
    letters = CLASSES[codes]
    owner, letters = owner[letters > 0], letters[letters > 0]
    sizes = np.bincount(owner, minlength=len(words))
    starts = np.cumsum(sizes) - sizes
    pieces = np.maximum(1, -(-(sizes - PIECE // 2) // (PIECE // 2)))
    word = np.repeat(np.arange(len(words)), pieces)
    step = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[word] + step * (PIECE // 2)
    length = np.minimum(PIECE, starts[word] + sizes[word] - begin)
    return letters, np.stack([begin, length, step == 0]), word


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of equal length: their words, the subsequence in each place, and the weight of each place."""
    letters, (begin, length, first), word = _spelled(words)
    for size in np.unique(length[length > 0]):
        places = np.array([p for p in combinations(range(size + 1), 3) if p[2] - p[0] < MOST_SPAN] or [(0, 1, 1)])
        weights = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
        rows = np.flatnonzero(length == size)
        for block in np.array_split(rows, max(1, len(rows) * len(places) // 4_000_000)):
            spelled = np.zeros((len(block), size + 1), dtype=np.int32)
            spelled[:, 1:] = letters[begin[block][:, None] + np.arange(size)]
            spelled[first[block] == 0, 0] = LETTERS - 1
            keys = (spelled[:, places[:, 0]] * LETTERS + spelled[:, places[:, 1]]) * LETTERS + spelled[:, places[:, 2]]
            yield word[block], keys, (weights / np.sqrt((weights**2).sum())).astype(np.float32)


def kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Similarity of each word's first piece to each landmark, whose subsequence weights are the columns given."""
    out = np.zeros((len(words), landmarks.shape[1]), dtype=np.float32)
    for word, keys, weights in subsequences(words):
        for place in range(keys.shape[1]):
            out[word] += weights[place] * landmarks[keys[:, place]]
    return out


def subsequence_table(words: list[str]) -> np.ndarray:
    """One column of subsequence weights per word."""
    table = np.zeros((LETTERS**3, len(words)), dtype=np.float32)
    for word, keys, weights in subsequences(words):
        np.add.at(table, (keys, word[:, None]), weights)
    return table


def fit_machine(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int, cost: float) -> np.ndarray:
    """Weight per subsequence, and last the offset, of a squared-hinge machine over landmark features.

    `toxic` and `clean` count the labelled sentences that hold each word; each count is a weighted example.
    """
    chance = (toxic + 0.1) / (toxic + clean + 1.0)
    half = min(landmarks // 2, len(words))
    chosen = np.unique(np.concatenate([np.argsort(-chance, kind="stable")[:half],
                                       np.argsort(-(toxic + clean), kind="stable")[:half]]))
    table = subsequence_table([words[i] for i in chosen])
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    kept = values > max(values.max(initial=0.0) * 1e-5, 1e-9)
    whiten = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    features = np.ones((len(words), whiten.shape[1] + 1), dtype=np.float32)
    blocks = [slice(at, at + 2000) for at in range(0, len(words), 2000)]
    for block in blocks:
        features[block, :-1] = kernel(words[block], table) @ whiten
    solution, ridge = np.zeros(features.shape[1]), np.eye(features.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        margins = features @ solution.astype(np.float32)
        gains, losses = cost * toxic * (margins < 1), cost * clean * (margins > -1)
        curve = ridge.copy()
        for block in blocks:
            curve += features[block].T @ (features[block] * (gains + losses)[block, None].astype(np.float32))
        following = np.linalg.solve(curve, features.T @ (gains - losses).astype(np.float32))
        if np.allclose(following, solution, atol=1e-6):
            break
        solution = following
    return np.append(table @ (whiten @ solution[:-1].astype(np.float32)), solution[-1]).astype(np.float32)


def word_margins(words: list[str], machine: np.ndarray) -> np.ndarray:
    """Signed distance of each word from the machine's boundary; of a long word, that of its worst piece."""
    out = np.full(len(words), -2.0, dtype=np.float32)
    for word, keys, weights in subsequences(words):
        np.maximum.at(out, word, machine[keys] @ weights + machine[-1])
    return out


def text_evidence(texts: pd.Series, machine: np.ndarray) -> np.ndarray:
    """Per text: the margins of its suspicious words, summed and per hundred words, both as logarithms."""
    if len(texts) > 1000:
        return np.concatenate([text_evidence(texts.iloc[at:at + 1000], machine) for at in range(0, len(texts), 1000)])
    words = [words_of(text) for text in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    out = np.zeros((len(words), 3))
    out[:, 2] = 1
    if sizes.sum():
        flat = np.empty(sizes.sum(), dtype=object)
        flat[:] = [word for found in words for word in found]
        codes, distinct = pd.factorize(flat)
        excess = np.maximum(word_margins(list(distinct), machine) - SUSPICIOUS, 0)[codes]
        filled = sizes > 0
        total = np.add.reduceat(excess, (np.cumsum(sizes) - sizes)[filled])
        out[filled, 0], out[filled, 1] = np.log1p(total), np.log1p(100 * total / sizes[filled])
    return out


def fit_chance(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic model from a text's evidence to the chance of a toxic label."""
    solution = np.zeros(evidence.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ solution, -30, 30)))
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 1e-2 * np.eye(len(solution))
        solution = solution - np.linalg.solve(curve, evidence.T @ (chance - toxic) + 1e-2 * solution)
    return solution


@dataclass(frozen=True)
class ToxicityModel:
    """A trained machine (subsequence weights, the offset last) and the weights of its evidence."""

    machine: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Chance, from 0 to 1, that a text is toxic; NULL and empty texts hold no evidence."""
        machine, weights = self.machine, self.weights

        @pandas_udf("double")
        def chance(texts: pd.Series) -> pd.Series:
            chances = pd.Series(1 / (1 + np.exp(-np.clip(text_evidence(texts, machine) @ weights, -30, 30))))
            give_back_memory()
            return chances

        return chance(text)


def _sentence_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (whole.iloc[at:at + 500] for whole in batches for at in range(0, len(whole), 500)):
        found = [(word, toxic) for text, toxic in zip(batch["text"], batch["toxic"])
                 for sentence in SENTENCE_END.split(text or "") for word in set(words_of(sentence))]
        frame = pd.DataFrame(found, columns=["word", "toxic"])
        counts = frame.groupby("word")["toxic"].agg(["sum", "size"]).reset_index()
        yield pd.DataFrame({"word": counts["word"].str.slice(0, 200), "toxic": counts["sum"].astype("int64"),
                            "clean": (counts["size"] - counts["sum"]).astype("int64")})


def fit(documents: DataFrame, labels: DataFrame, *, most_documents: int = 20_000, most_words: int = 30_000,
        landmarks: int = 1000, cost: float = 10.0) -> ToxicityModel:
    """Train on documents (doc_id, text) with labels (doc_id, toxic 0 or 1); other rows and columns are ignored.

    At most about `most_documents` labelled documents are read, chosen by id hash, and the `most_words` words
    found in most of their sentences are learned from. A fifth of the documents is kept apart to learn what chance
    the evidence stands for. Without any toxic or any clean label, every text gets
    the same chance.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(labelled, "doc_id", most_documents)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) == 0).alias("apart")))
    counts = (rows.where("NOT apart").mapInPandas(tidied(_sentence_words), "word string, toxic long, clean long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .orderBy((F.col("toxic") + F.col("clean")).desc(), "word").limit(most_words).toPandas())
    if not counts["toxic"].sum() or not counts["clean"].sum():
        return ToxicityModel(np.zeros(LETTERS**3 + 1, dtype=np.float32), np.zeros(3))
    machine = fit_machine(list(counts["word"]), counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float),
                          landmarks, cost)

    @pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_evidence(texts, machine)))

    seen = rows.where("apart").select(evidence("text").alias("evidence"), "toxic").toPandas()
    if seen["toxic"].nunique() < 2:
        seen = rows.select(evidence("text").alias("evidence"), "toxic").toPandas()
    return ToxicityModel(machine, fit_chance(np.stack(seen["evidence"].to_list()), seen["toxic"].to_numpy(float)))
