"""Removal of passages that repeat across documents, wherever in a sentence they start and end.

Texts are cut into sentences, and long sentences further at places that their own words choose, so two copies of a
passage are cut alike whatever is around them. Every run of several consecutive units is hashed, from each unit to
the first unit end that makes it long enough. Equal runs are found over the whole collection, and each stretch of
them grows at both ends as long as its words equal those of the first copy. The first copy stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerline.llm.storage import give_back_memory, kept, tidied
from ledgerline.llm.text import MIX, mixed, run_hashes

WORD = re.compile(r"\S+")
SENTENCE_ENDS = (".", "!", "?")
LEAST_SENTENCES = 2
LEAST_WORDS = 20
#: So few equal words beyond the end of a sentence are taken for chance.
CHANCE_WORDS = 4
#: An odd number and its inverse modulo 2**64, whose powers weigh the words of a run by their place.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 2**64)


def run_length(least_words: int) -> int:
    """So many words make a run long enough; with units of `unit_length`, passages of 2 * least_words hold a whole run."""
    return max(2, least_words * 3 // 4)


def unit_length(least_words: int) -> int:
    """Longer sentences are cut into parts of about so many words at most."""
    return max(2, least_words * 2 // 5)


def unit_starts(hashes: np.ndarray, opens: np.ndarray, unit: int) -> np.ndarray:
    """Places of the words that start a unit: a sentence, or a part of one with at most about `unit` words.

    Of any `unit` neighbouring word pairs within a sentence, the one with the smallest hash starts a part.
    """
    starts, pairs = opens.copy(), run_hashes(hashes, 2)
    if len(pairs) >= unit:
        near = np.lib.stride_tricks.sliding_window_view(pairs, unit)
        before = np.cumsum(opens)
        whole = before[unit:] == before[:-unit]
        smallest = np.arange(len(near)) + unit - 1 - near[:, ::-1].argmin(axis=1)
        starts[smallest[whole]] = True
    return np.flatnonzero(starts)


def unit_runs(hashes: np.ndarray, opens: np.ndarray, length: int, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every run of two or more units that has just enough of them for `length` words.

    `opens` marks words that start a sentence. Where a few words repeat at once within a sentence, each round gets a
    hash of its own, so it is no copy of the round before it.
    """
    places = unit_starts(hashes, opens, unit)
    bounds = np.append(places, len(hashes))
    last = np.maximum(np.searchsorted(bounds, places + length), np.arange(len(places)) + 2)
    places, last = places[last < len(bounds)], last[last < len(bounds)]
    if not len(places):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32)
    sizes = bounds[last] - places
    powers, inverses = (np.cumprod(np.full(len(hashes), base, dtype=np.uint64)) for base in (BASE, INVERSE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)])
    found = mixed((sums[places + sizes] - sums[places]) * inverses[places] + sizes.astype(np.uint64) * MIX)
    order = np.argsort(found, kind="stable")
    again = np.concatenate([[False], (np.diff(places[order]) <= length) & (found[order][1:] == found[order][:-1])])
    count = np.arange(len(order))
    turn = np.empty(len(order), dtype=np.uint64)
    turn[order] = count - np.maximum.accumulate(np.where(again, 0, count))
    turn[opens[places]] = 0
    return (found + turn * MIX).view(np.int64), places.astype(np.int32)


def text_runs(texts: list[str], length: int, unit: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The runs of units of each text, compared without case and white space."""
    lines = [[line.split() for line in text.lower().split("\n")] for text in texts]
    words = np.array([word for one in lines for line in one for word in line] or [""], dtype=object)
    codes, kinds = pd.factorize(words)
    hashes = pd.util.hash_array(kinds, categorize=False)[codes]
    ends = np.array([word.endswith(SENTENCE_ENDS) for word in kinds])[codes]
    found, at = [], 0
    for one in lines:
        starts = np.cumsum([0, *map(len, one)])
        size = int(starts[-1])
        opens = np.concatenate([[True], ends[at:at + size]])
        opens[starts] = True
        found.append(unit_runs(hashes[at:at + size], opens[:size], length, unit))
        at += size
    return found


def passages(text: str, edges: list[dict], least_sentences: int, least_words: int) -> list[tuple[int, int]]:
    """Start and end in the text of each stretch of repeated runs, grown to its real edges, if it is a passage."""
    spans, words = [found.span() for found in WORD.finditer(text)], text.lower().split()
    opens = [i for i in range(1, len(words)) if words[i - 1].endswith(SENTENCE_ENDS) or "\n" in text[spans[i - 1][1]:spans[i][0]]]
    opens = np.array([0, *opens, len(words)])
    found, low = [], 0
    for edge in edges:
        if edge["opens"]:
            low = edge["place"]
            for word in reversed(edge["before"].split()):
                if not low or words[low - 1] != word:
                    break
                low -= 1
        if edge["closes"]:
            high = edge["place"] + run_length(least_words)
            for word in edge["after"].split():
                if high == len(words) or words[high] != word:
                    break
                high += 1
            inside = opens[(opens >= low) & (opens <= high)]
            if len(inside):
                low = int(inside[0]) if inside[0] - low <= CHANCE_WORDS else low
                high = int(inside[-1]) if high - inside[-1] <= CHANCE_WORDS else high
            if high - low >= (least_words if len(inside) > least_sentences else 2 * least_words):
                found.append((spans[low][0], spans[high][0] if high < len(words) else len(text)))
    return found


def _without(least_sentences: int, least_words: int):
    @pandas_udf(StringType())
    def without(texts: pd.Series, edges: pd.Series) -> pd.Series:
        def cut(text: str | None, found: np.ndarray | None) -> str | None:
            if text is None or found is None:
                return text
            pieces, at = [], 0
            for start, end in passages(text, found, least_sentences, least_words):
                pieces.append(text[at:max(at, start)])
                at = max(at, end)
            return "".join(pieces) + text[at:]
        found = pd.Series([cut(*pair) for pair in zip(texts, edges)], dtype=object)
        give_back_memory()
        return found
    return without


def repeated_edges(documents: DataFrame, length: int, unit: int) -> DataFrame:
    """Per document (doc_id, text) with repeated runs of units: edges, where stretches of them open and close.

    Each edge has the place of its run, counted in words, and the words before or after the first copy of the run.
    """
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                found = text_runs(part["text"].tolist(), length, unit)
                yield pd.DataFrame({"doc_id": part["doc_id"], "runs": [one[0] for one in found], "places": [one[1] for one in found]})

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(low, first, " ".join(words[max(first - 2 * length, 0):first]), " ".join(words[first + length:first + 4 * length]))
                    for low, text, firsts in zip(batch["low"], batch["text"], batch["firsts"]) for words in [text.lower().split()] for first in firsts]
            yield pd.DataFrame(rows, columns=["low", "first", "before", "after"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    found = kept(texts.mapInPandas(tidied(runs), f"doc_id {id_type}, runs array<long>, places array<int>"), "runs")
    single = found.select("doc_id", F.explode(F.arrays_zip("runs", "places")).alias("run")).select(
        F.col("run.runs").alias("run"), "doc_id", F.col("run.places").alias("place"))
    repeated = kept(single.groupBy("run").agg(F.min("doc_id").alias("low"), F.min_by("place", F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("run", "low", "first"), "repeated")
    in_text = Window.partitionBy("doc_id").orderBy("place")
    edges = kept(single.join(repeated, "run").where("doc_id != low OR place != first")
                 .select("doc_id", "place", "low", "first",
                         (F.col("place") - F.coalesce(F.lag("place").over(in_text), F.lit(-length - 1)) > length).alias("opens"),
                         (F.coalesce(F.lead("place").over(in_text) - F.col("place"), F.lit(length + 1)) > length).alias("closes"))
                 .where("opens OR closes"), "edges")
    asked = edges.groupBy("low").agg(F.collect_set("first").alias("firsts"))
    around = kept(asked.join(texts.withColumnRenamed("doc_id", "low"), "low").select("low", "text", "firsts")
                  .mapInPandas(tidied(surroundings), f"low {id_type}, first int, before string, after string").dropDuplicates(["low", "first"]), "around")
    edge = F.struct("place", "opens", "closes", F.when(F.col("opens"), F.col("before")).alias("before"), F.when(F.col("closes"), F.col("after")).alias("after"))
    return edges.join(around, ["low", "first"]).groupBy("doc_id").agg(F.array_sort(F.collect_list(edge)).alias("edges"))


def without_repeated_passages(documents: DataFrame, *, least_sentences: int = LEAST_SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents (doc_id, text) with every repeated passage but its first removed from text; all other columns stay.

    A passage has at least `least_words` words and `least_sentences` whole sentences, or twice as many words in
    any part of sentences, compared without case and white space. The first one by doc_id, then by place, stays.
    Texts that are NULL, blank or shorter than a passage are unchanged. Rows without doc_id take no part, and
    rows that repeat another one count once.
    """
    edges = repeated_edges(documents, run_length(least_words), unit_length(least_words)).select(F.col("doc_id").alias("_repeated_in"), F.col("edges").alias("_repeated_edges"))
    joined = documents.join(edges, documents["doc_id"] == edges["_repeated_in"], "left")
    return joined.withColumn("text", _without(least_sentences, least_words)("text", "_repeated_edges")).select(*documents.columns)
