"""Licence notices in texts, found by ordered signature rules.

A text becomes its lower-case words with one space between them, so line breaks and punctuation don't matter. Only
rules whose keyword is among the words are tried. Where detections overlap, one that lies inside a detection of an
earlier rule is dropped. Given phrases are reported at all their places, whatever the rules find there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.llm.license_rules import SECTIONS

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


@cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules, first the ones that win."""
    lines = [(confidence, line.split(None, 2)) for confidence, section in SECTIONS for line in section.strip().splitlines()]
    return tuple(Rule(label, keyword.encode(), re.compile(f"(?<= )(?:{pattern.strip()})(?= )".encode()), confidence)
                 for confidence, (label, keyword, pattern) in lines)


@cache
def _rules_by_keyword() -> dict[bytes, list[int]]:
    found: dict[bytes, list[int]] = {}
    for number, rule in enumerate(signature_rules()):
        found.setdefault(rule.keyword, []).append(number)
    return found


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split() if text else []


def _uncovered(detections: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Detections (rule, start, end) that lie in none of an earlier rule, nor in a longer one of their own rule."""
    kept: list[tuple[int, int, int]] = []
    starts, reach = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for rule in sorted({found[0] for found in detections}):
        own = [found for found in detections if found[0] == rule]
        place = np.searchsorted(starts, [start for _, start, _ in own], side="right") - 1
        own = [found for found, at in zip(own, place) if at < 0 or reach[at] < found[2]]
        kept += own
        by_start = sorted((start, end) for _, start, end in kept)
        starts = np.array([start for start, _ in by_start], dtype=np.int64)
        reach = np.maximum.accumulate(np.array([end for _, end in by_start], dtype=np.int64))
    return sorted(kept, key=lambda found: (found[1], found[2], found[0]))


def _notices(words: list[bytes], phrases: Mapping[bytes, tuple[str, re.Pattern]]) -> tuple[list, list]:
    """Places of the phrases, and what the rules detect, as dictionaries of the result's fields."""
    present = set(words)
    tried = sorted(number for keyword in present & _rules_by_keyword().keys() for number in _rules_by_keyword()[keyword])
    sought = [phrase for keyword, phrase in phrases.items() if keyword.split()[0] in present]
    if not tried and not sought:
        return [], []
    joined = b" " + b" ".join(words) + b" "
    exact = [(label, found.start(), found.end()) for label, pattern in sought for found in pattern.finditer(joined)]
    rules = signature_rules()
    detected = _uncovered([(number, found.start(), found.end()) for number in tried for found in rules[number].pattern.finditer(joined)])
    if not exact and not detected:
        return [], []
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)

    def word_at(offset: int) -> int:
        return int(np.searchsorted(spaces, offset))

    places = [{"label": label, "start": word_at(start) - 1, "end": word_at(end)} for label, start, end in sorted(exact, key=lambda x: x[1])]
    return places, [{"label": rules[number].label, "start": word_at(start) - 1, "end": word_at(end), "confidence": rules[number].confidence}
                    for number, start, end in detected]


def find_licenses(documents: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Licence notices of every row of documents (doc_id, text).

    `phrases` maps phrases of lower-case words to labels. Returns doc_id, n_words, phrases (every place where a
    phrase stands) and detections (what the rules found and no earlier rule covers), both arrays in order of their
    start. Places are word numbers from 0, ends exclusive; detections carry a confidence up to 1. A NULL, empty or
    wordless text has no words and empty arrays. Repeated rows give repeated results; other columns are ignored.
    """
    sought = {phrase.encode(): (label, re.compile(f"(?<= ){re.escape(phrase)}(?= )".encode())) for phrase, label in phrases.items()}

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for text in part["text"]:
                    words = plain_words(text)
                    rows.append((len(words), *_notices(words, sought)))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), **dict(zip(("n_words", "phrases", "detections"), map(list, zip(*rows))))})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(found, (
        f"doc_id {id_type}, n_words long, phrases array<struct<label: string, start: long, end: long>>, "
        "detections array<struct<label: string, start: long, end: long, confidence: double>>"))
