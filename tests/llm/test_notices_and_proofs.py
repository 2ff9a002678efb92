"""Licence notices, Merkle proofs and token alignment against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import alignment, licenses, manifest, queries

NOTICES = ["This work is licensed under the GNU General\nPublic License, version 3.", "CC BY-NC 4.0 and CC BY", "apache license apache license",
           "Released under the MIT License.", "No notice here.", None, "", "...", "über MIT license " * 3000]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, slot string, size string"


def _documents(spark, texts, sources=None, ids=None):
    """Documents with columns whose names the operators also use for their own."""
    return spark.createDataFrame([(ids[i] if ids else i, text, sources[i] if sources else "s", None, len(text or ""), "x", None)
                                  for i, text in enumerate(texts)], SCHEMA)


def test_phrases_and_rules_find_notices(spark):
    found = licenses.find_licenses(_documents(spark, NOTICES), queries.LICENSE_PHRASES).orderBy("doc_id").collect()
    for text, row in zip(NOTICES, found):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
        places = sorted((i, label) for phrase, label in queries.LICENSE_PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert row["n_words"] == len(words)
        assert [(place["start"], place["label"]) for place in row["phrases"]] == places
    labels = [{found["label"] for found in row["detections"]} for row in found]
    assert labels[:8] == [{"gpl-3.0"}, {"cc-by-nc-4.0", "cc-by"}, {"apache"}, {"mit"}, set(), set(), set(), set()]
    assert len(found[8]["detections"]) == 3000


def test_earlier_rules_cover_later_ones():
    assert licenses._uncovered([(5, 10, 20), (1, 8, 20), (7, 15, 30), (7, 40, 41)]) == [(1, 8, 20), (7, 15, 30), (7, 40, 41)]
    rules = licenses.signature_rules()
    assert len(rules) > 200 and all(rule.keyword.isalnum() for rule in rules)


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _proofs(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree and every leaf's siblings, level by level, by plain recursion."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + 3] for i in range(0, len(digests), 3)]
    root, above = _proofs([_hash(*run) for run in runs])
    return root, [[d for j, d in enumerate(runs[i // 3]) if j != i % 3] + above[i // 3] for i in range(len(digests))]


@pytest.mark.parametrize("levels", [2, 6])
def test_proofs_equal_plain_recursion(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "DIRECTORY_BITS", 9 if levels == 2 else 12)
    draw = random.Random(1)
    ids = [*draw.sample(range(-300, 3000), 200), None, None, 2**62, -2**63, 7, 7, 7, *range(9000, 9010)]
    sources = [None if i % 41 == 0 else "" if i % 37 == 0 else draw.choice(["big", "big", "big", "é", "z", "Z"]) for i in range(len(ids))]
    sources[-10:] = ["big"] * 10
    rows = _documents(spark, [f"text {i % 150}\n" for i in range(len(ids))], sources, ids)
    leaves = rows.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("text")))
    found = manifest.manifest(leaves, group="source", order="doc_id", leaf="leaf", keep=["doc_id", "source", "size"], levels=levels)
    found = found.select("*", manifest.siblings(F.col("proof")).alias("siblings"), manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    def part(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = defaultdict(list)
    for i, (name, source) in enumerate(zip(ids, sources)):
        trees[source].append(((name is not None, name or 0), _hash(part(name), part(source), "-", part(f"text {i % 150}\n")), name))
    order = sorted(trees, key=lambda source: (source is not None, (source or "").encode()))
    below = {source: _proofs([leaf for _, leaf, _ in sorted(trees[source], key=lambda row: row[:2])]) for source in order}
    root, above = _proofs([below[source][0] for source in order])
    expected = Counter((name, source, leaf, below[source][0], root, "".join(path + above[i])) for i, source in enumerate(order)
                       for (_, leaf, name), path in zip(sorted(trees[source], key=lambda row: row[:2]), below[source][1]))
    assert Counter((row["doc_id"], row["source"], row["leaf"], row["subroot"], row["root"], row["siblings"]) for row in found) == expected
    assert all(row["folded"] == root for row in found)


def test_manifests_of_one_record_and_of_none(spark):
    leaves = _documents(spark, ["a"]).withColumn("leaf", manifest.record_digest(F.col("text")))
    row = manifest.manifest(leaves, group="source", order="doc_id", leaf="leaf").first()
    assert row["leaf"] == row["subroot"] == row["root"] == _hash("1:a") and row["proof"] == ""
    assert manifest.manifest(leaves.limit(0), group="source", order="doc_id", leaf="leaf").count() == 0


TEXTS = [None, "", " ", "  two  spaces ", "plain words here, and more.\nNew line", "naïve café 東京 😀 ok", "the<|endoftext|><s> <0x41> </s>", "mark ▁ inside",
         "x" * 4001, " " * 999 + "y", "\n\n a\tb  c", "don't stop 1234567 3.14", "plain words here, and more.", "a \x1c b", "é ﬁ ①"]


@pytest.fixture(scope="module")
def tokenizer_files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _aligned(texts, files) -> list[tuple]:
    """Groups and link sums from whole texts, end by end."""
    pair, results, holders = alignment.tokenizer_pair(*files), [], Counter()
    for text in texts:
        ids = next(pair.encode([text])) if text else None
        a, b = (side.tolist() for side in ids) if ids else ([], [])
        ends = [np.cumsum([len(names[i]) for i in side], dtype=int).tolist() for names, side in ((pair.a_bytes, a), (pair.b_bytes, b))]
        groups, low = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, at in zip(side, own) if low < at <= end] for side, own in zip((a, b), ends)))
            low = end
        links = Counter()
        for left, right in groups:
            for x, n in Counter(left).items():
                links.update({(x, y): n * m for y, m in Counter(right).items()})
        holders.update(links.keys())
        results.append((len(a), len(b), groups, links))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    return [(n_a, n_b, len(groups), sum(links.values()), sum(n for (x, y), n in links.items() if holders[x, y] == best[x]),
             sum(n * holders[key] for key, n in links.items()),
             ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)) for n_a, n_b, groups, links in results]


@pytest.mark.parametrize("chars", [200, 10**7])
def test_alignment_equals_whole_texts_end_by_end(spark, tokenizer_files, chars, small_dir):
    stored = [row["text"] for row in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = [*TEXTS, *TEXTS, *stored[:60 if chars > 200 else 10]]
    found = alignment.align_tokens(_documents(spark, texts).repartition(3), *tokenizer_files, slice_chars=chars).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == _aligned(texts, tokenizer_files)
    assert found[7]["n_a"] == 0 and found[4]["n_a"] > 0


def test_common_ends_of_random_tokens():
    draw = np.random.default_rng(3)
    for _ in range(300):
        size = draw.integers(1, 60)
        a, b = (np.append(np.flatnonzero(draw.random(size) < share), size) for share in draw.random(2))
        ends = np.intersect1d(a, b)
        left, right = alignment.common_ends(a, b)
        assert (a[left - 1] == ends).all() and (b[right - 1] == ends).all() and len(left) == len(ends) == len(right)
