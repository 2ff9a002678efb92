"""Document operators against brute force, round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (
    interpolated_lm, language_id, near_duplicates, packing, personal_data, pieces, repeated_spans, storage, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, words_key string, spans string"
SYLLABLES = "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to".split()


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)]


def _prose(seed: int, sentences: int = 6) -> str:
    return " ".join(" ".join(_words(seed * 100 + i, 12)).capitalize() + "." for i in range(sentences))


def _table(spark, texts, langs=None):
    """Documents with columns whose names the operators also use for their own."""
    return spark.createDataFrame([(i, text, langs[i] if langs else None, "x", None) for i, text in enumerate(texts)], SCHEMA)


ODD = [None, "", "   \n", "one", "A. B.", "é 😀 ß", "x" * 5000, "1 " * 4000]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def _linked(texts: list[str | None], percent: int) -> dict[int, int]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((label[i], label[j]))
                label = [low if at == high else at for at in label]
    return dict(enumerate(label))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    base, draw, texts = _words(1, 150), random.Random(2), [*ODD, _prose(3), _prose(3).upper(), _prose(4)]
    for _ in range(70):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(150)] = draw.choice(SYLLABLES)
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_groups(_table(spark, texts)).toPandas().set_index("doc_id")
    assert found["component_id"].to_dict() == _linked(texts, 85)
    assert (found["kept"] == (found.index == found["component_id"])).all()
    assert found.loc[0, "n_shingles"] == 0 and found.loc[3, "n_shingles"] == 1


def test_pipeline_drops_documents_that_overlap_by_four_fifths(spark):
    words = [f"w{i}" for i in range(109)]
    texts = [" ".join(words[:100]), " ".join(words[:91] + words[100:]), " ".join(words[:50] + words[:49:-1])]
    assert _linked(texts, 82) == {0: 0, 1: 0, 2: 2} and _linked(texts, 83)[1] == 1
    left = corpus_pipeline.drop_near_duplicates(spark, _table(spark, texts), "")
    assert sorted(row["doc_id"] for row in left.collect()) == [0, 2]


def test_compressed_registers_estimate_similarity():
    values = np.random.default_rng(5).integers(0, 2**63, 3000).astype(np.uint64)
    one, other = (near_duplicates.registers(part)[None, :] for part in (values[:2700], values[300:]))
    size = np.array([2700.0])
    assert abs(near_duplicates.estimated_similarity(one, other, size, size)[0] - 0.8) < 0.15


def test_only_first_repeated_passage_stays(spark):
    passage = " " + _prose(50, 5) + " "
    texts = [_prose(1) + passage + _prose(2), _prose(3) + passage + _prose(4), passage.upper(), _prose(5), *ODD]
    cleaned = repeated_spans.without_repeated_passages(_table(spark, texts))
    assert cleaned.columns == ["doc_id", "text", "lang", "words_key", "spans"]
    text = dict(cleaned.select("doc_id", "text").collect())
    assert text[0] == texts[0] and text[2].strip() == ""
    assert text[1].split() == (_prose(3) + " " + _prose(4)).split()
    assert [text[i] for i in range(3, len(texts))] == texts[3:]


def test_passages_pasted_into_sentences_go_whole(spark):
    long, mixed = " ".join(_words(60, 55)), " ".join([*_words(61, 15), "end.", *_words(62, 14), "end.", *_words(63, 15)])
    texts = [f"One {passage} two." for passage in (long, mixed)]
    texts += [f"{_prose(5 + i)} Here {passage} there. {_prose(9 + i)}" for i, passage in enumerate((long, mixed))]
    text = dict(repeated_spans.without_repeated_passages(_table(spark, texts)).select("doc_id", "text").collect())
    assert [text[i] for i in range(2)] == texts[:2]
    assert [text[2 + i] for i in range(2)] == [f"{_prose(5 + i)} Here there. {_prose(9 + i)}" for i in range(2)]


def test_short_sentences_at_the_end_of_a_passage_go_too(spark):
    passage = _prose(70, 3) + " Ka ne. To ri. Mu."
    texts = [f"{_prose(1)} {passage} {_prose(2)}", f"{_prose(3)} {passage} {_prose(4)}"]
    text = dict(repeated_spans.without_repeated_passages(_table(spark, texts)).select("doc_id", "text").collect())
    assert text == {0: texts[0], 1: f"{_prose(3)} {_prose(4)}"}


def test_repeated_passages_equal_a_search_of_all_word_runs(spark):
    draw, least = random.Random(8), 40
    shared = [_words(900 + i, draw.randint(least, 90)) for i in range(12)]
    texts = []
    for i in range(60):
        own = [[f"{word}{i}" for word in _words(2000 + 10 * i + j, draw.randint(5, 60))] for j in range(3)]
        texts.append(" ".join([*own[0], *draw.choice(shared), *own[1], *draw.choice(shared), *own[2]]))
    seen, expected = set(), []
    for text in texts:
        words, repeated = text.split(), set()
        for at in range(len(words) - least + 1):
            run = tuple(words[at:at + least])
            if run in seen:
                repeated.update(range(at, at + least))
            seen.add(run)
        expected.append([word for i, word in enumerate(words) if i not in repeated])
    cleaned = dict(repeated_spans.without_repeated_passages(_table(spark, texts)).select("doc_id", "text").collect())
    assert [cleaned[i].split() for i in range(len(texts))] == expected


def test_personal_data_keeps_exact_forms(spark):
    texts = ["mail ann@example.test now", "ip 10.0.0.1, not 999.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +44 20 7946 0000.", "a@b.cd_e@f.gh", *ODD]
    documents = _table(spark, texts)
    model = personal_data.fit(documents)
    found = personal_data.find_personal_data(documents, model).collect()
    exact = {(kind, row["doc_id"], texts[row["doc_id"]][span["start"]:span["end"]]) for row in found for kind in personal_data.KINDS
             for span in row[kind] if span["exact"]}
    assert exact == {("email", 0, "ann@example.test"), ("ip", 1, "10.0.0.1"), ("card", 2, "4111 1111 1111 1111"),
                     ("phone", 3, "+44 20 7946 0000"), ("email", 4, "a@b.cd"), ("email", 4, "_e@f.gh")}
    masked = dict(personal_data.mask_personal_data(documents, model).select("doc_id", "text").collect())
    assert masked[0] == "mail [EMAIL] now" and masked[4] == "[EMAIL][EMAIL]" and masked[5] is None


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (2 if i % 2 else 1), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN_FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: max(map(int, value.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda value: 16 <= len(_digits(value)) <= 19 and _luhn(_digits(value))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 8 <= len(_digits(value)) <= 15),
}


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def test_exact_forms_equal_plain_regular_expressions(spark):
    """Texts are random pieces of addresses and numbers, made up for the test; the last one has thousands of them."""
    draw = random.Random(4)
    parts = ["a", "é", "@", "@b.cd", ".", "-", " ", "  ", "\n", "+", "+1", "(", ")", "7", "12", "255", "300", "10.0.0.1", "4111 1111 1111 1111", "4111-1111", "555 0100", ", "]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(1500)] + ["".join(draw.choices(parts, k=20_000))]
    rows = personal_data.find_personal_data(_table(spark, texts)).collect()
    for kind, (form, allowed) in PLAIN_FORMS.items():
        expected = {i: [found.span() for found in re.finditer(form, text) if allowed(found.group())] for i, text in enumerate(texts)}
        assert {row["doc_id"]: [(span["start"], span["end"]) for span in row[kind] if span["exact"]] for row in rows} == expected, kind


def test_labelers_that_agree_are_trusted():
    share, right, wrong = personal_data.reliabilities({(1, 1, 1): 90, (1, 1, 0): 10, (0, 0, 0): 90, (0, 1, 0): 10})
    assert 0.4 < share < 0.6 and right[0] > 0.9 and wrong[0] < 0.1


def test_packing_is_gapless_and_gives_all_ids_back(spark, tokenizer_dir):
    path, texts = f"{tokenizer_dir}/word_bpe_49k.json", [*ODD, *[_prose(i, 40) for i in range(20)], "It's <|endoftext|> ok"]
    found = packing.pack_documents(_table(spark, texts).coalesce(1), path, 2, window=256).toPandas()
    tokenizer = packing.TokenEncoder(path).tokenizer
    for doc_id, rows in found.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(one, dtype="<u4") for one in rows["ids"]]).tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    rows = found.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert len(set(found["doc_id"])) == len(texts) and (ends - rows["length"] == rows["offset"]).all()
    assert sorted(rows.groupby("sequence_id")["length"].sum())[1:] == [256] * (rows["sequence_id"].nunique() - 1)


def test_related_documents_are_neighbours():
    draw = np.random.default_rng(1)
    ids = np.concatenate([draw.integers(100 * (i % 2), 100 * (i % 2) + 60, 50) for i in range(20)])
    order = packing.related_order(ids, np.full(20, 50), 500)
    assert {i % 2 for i in order[:10]} == {order[0] % 2}


def test_toxicity_tolerates_inserted_characters(spark):
    clean = [" ".join(random.Random(i).choices(_words(8, 200), k=30)) + "." for i in range(250)]
    texts = [text + (" zxqvik" if i % 4 == 0 else "") for i, text in enumerate(clean[:240])]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    model = toxicity.fit(_table(spark, texts), labels)
    asked = [*texts[160:], clean[241] + " zx-qvik", clean[242] + " z x q v i k", clean[243] + " zxqovik", None, ""]
    score = [row[0] for row in _table(spark, asked).orderBy("doc_id").select(model.score(F.col("text"))).collect()]
    right = [(value > 0.5) == (i % 4 == 0) for i, value in enumerate(score[:80])]
    assert sum(right) >= 0.95 * len(right)
    assert [value > 0.5 for value in (*score[80:82], *score[83:])] == [True] * 2 + [False] * 2
    # A foreign letter inside weakens the evidence, but still sets the text apart from clean ones.
    assert sum(score[82] > value for i, value in enumerate(score[:80]) if i % 4) >= 0.95 * 60


def test_toxicity_without_labels_is_the_same_for_all(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    documents = _table(spark, ODD)
    assert documents.select(toxicity.fit(documents, labels).score(F.col("text"))).distinct().count() == 1


def test_language_of_held_out_texts(spark):
    letters = {"aa": "bdkl", "bb": "mnrs", "cc": "tvwz"}
    texts = [" ".join("".join(random.Random(i * 50 + j).choices(letters[lang] + "aeiou", k=6)) for j in range(20))
             for i in range(90) for lang in [list(letters)[i % 3]]]
    langs = [list(letters)[i % 3] for i in range(90)]
    documents = _table(spark, [*texts, *ODD], [*langs, *[None] * len(ODD)])
    model = language_id.fit(documents.where("doc_id < 60"))
    found = dict(documents.select("doc_id", model.predict(F.col("text")).alias("p")).select("doc_id", "p.lang").collect())
    assert [found[i] for i in range(60, 90)] == langs[60:]
    assert [found[90 + i] for i in (0, 1, 2, 7)] == ["und"] * 4
    assert language_id.fit(documents.where("doc_id > 90")).languages == []


@pytest.mark.parametrize("count", [1, 2, 200])
def test_any_number_of_languages(spark, count):
    syllables = ["".join(pair) for pair in itertools.product("bdfgklmnprstvz", "aeiou")]
    known = [random.Random(lang).sample(syllables, 8) for lang in range(count)]
    texts = [" ".join("".join(random.Random(i * 99 + j).choices(known[i % count], k=3)) for j in range(40)) for i in range(12 * count)]
    documents = _table(spark, texts, [f"l{i % count:03}" for i in range(len(texts))])
    model = language_id.fit(documents.where(f"doc_id < {9 * count}"))
    code = language_id.codewords(count)
    assert all((code[i] != code[j]).sum() >= 5 for i in range(count) for j in range(i))
    found = documents.where(f"doc_id >= {9 * count}").select("lang", model.predict(F.col("text"))["lang"].alias("found")).collect()
    assert sum(row["lang"] == row["found"] for row in found) >= 0.9 * len(found) > 0


def test_rare_language_is_learned_from_a_large_table(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "IF(id < 3, 'zuzu wywy', 'bada kala') AS text", "IF(id < 3, 'rare', 'common') AS lang")
    model = language_id.fit(rows, most_documents=200)
    assert model.languages == ["common", "rare"]
    sample = dict(language_id.language_sample(rows, 200).groupBy("lang").count().collect())
    assert sample["rare"] == 3 and 120 < sample["common"] < 300


@pytest.mark.parametrize("chars", [2000, 10**7])
def test_language_model_equals_plain_counts(spark, monkeypatch, chars):
    monkeypatch.setattr(interpolated_lm, "RANGE_KEYS", 500)
    cycle = _words(7, 40)
    texts = [" ".join(cycle[(i + j) % 40] for j in range(60)) for i in range(30)] + ODD + ["never seen words"]
    found = interpolated_lm.score_texts(_table(spark, texts), F.col("doc_id") % 3 != 0, slice_chars=chars).toPandas().set_index("doc_id").sort_index()
    words = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["\0"] for text in texts]
    learned = [pair for i, one in enumerate(words) if i % 3 for pair in zip(["\0", *one], one)]
    counts, pairs = Counter(word for _, word in learned), Counter(learned)
    total, even = len(learned), 1 / (len(counts) + 1)
    cells = Counter((int(interpolated_lm.buckets(np.array(counts[before]))), *interpolated_lm.halved_powers(np.array(
        [(pairs[before, word] - 1) / max(counts[before] - 1, 1), (counts[word] - 1) / (total - 1)])).tolist()) for before, word in learned)
    cells = pd.DataFrame([(*cell, n) for cell, n in cells.items()], columns=["bucket", "pair", "word", "n"])
    weights = interpolated_lm.mixture_weights(interpolated_lm._estimates(cells, even))
    assert weights.sum(axis=1) == pytest.approx(1) and weights[0, 0] == 0
    for i, one in enumerate(words):
        assert found.loc[i, "n_tokens"] == len(one) and found.loc[i, "n_known"] == sum(word in counts for word in one)
        assert found.loc[i, "base_score"] == pytest.approx(sum(log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in one))
        share = [weights[int(interpolated_lm.buckets(np.array(counts[before])))] for before in ["\0", *one[:-1]]]
        assert found.loc[i, "score"] == pytest.approx(sum(
            log10(a * pairs[before, word] / max(counts[before], 1) + b * counts[word] / total + c * even)
            for (a, b, c), before, word in zip(share, ["\0", *one], one)))
    assert (found["train_tokens"] == total).all() and (found["score"][:30] > found["base_score"][:30] + 10).all()


def test_language_model_that_learned_nothing_is_finite(spark):
    found = interpolated_lm.score_texts(_table(spark, ["a b", None]), F.lit(False)).collect()
    assert [(row["n_known"], row["base_score"], row["score"]) for row in found] == [(0, 0, 0)] * 2


def test_piece_ids_equal_the_library_and_decode(spark, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = [*ODD, _prose(1), "The cat's  hat\n\n\tcost 1,299.50!", "aaaaaaaaaaaaaaa", "日本語 テスト",
             "漢字仮名交じり文の長い行を" * 40, "".join(random.Random(4).choices("abcXYZ0189+/", k=3000))]
    found = pieces.encode_documents(_table(spark, texts), path)
    library = SentencePieceProcessor(model_file=path)
    rows = found.select("doc_id", "ids", pieces.decoded(F.col("ids"), path).alias("text")).collect()
    assert {row["doc_id"]: row["ids"] for row in rows} == {i: library.encode(text or "") for i, text in enumerate(texts)}
    assert {row["doc_id"]: row["text"] for row in rows} == {i: text or "" for i, text in enumerate(texts)}


def test_highest_total_score_wins_without_merges():
    coder = pieces.PieceCoder(["<unk>", "▁", "a", "b", "ab", "▁a", "bb"], [0, -1, -1, -1, -1.5, -2.5, -0.5], [], {0}, merges=False)
    assert coder.segment(["▁abb"]) == [[1, 2, 6]]


def test_empty_table(spark, tokenizer_dir):
    empty = _table(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.near_duplicate_groups(empty), repeated_spans.without_repeated_passages(empty),
        personal_data.find_personal_data(empty), packing.pack_documents(empty, f"{tokenizer_dir}/word_bpe_49k.json", 2),
        empty.select(toxicity.fit(empty, labels).score(F.col("text"))), empty.select(language_id.fit(empty).predict(F.col("text"))),
        interpolated_lm.score_texts(empty, F.lit(True)), pieces.encode_documents(empty, f"{tokenizer_dir}/piece_bpe_32k.model"),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_workers_give_back_freed_memory():
    def held() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * 4096

    def work(batches):
        for batch in batches:
            blocks = [np.ones(8000) for _ in range(3000)]
            pins.append(blocks[-1])
            yield batch

    pins, before = [], held()
    rest = storage.tidied(work)(iter([pd.DataFrame({"doc_id": [1]})]))
    assert next(rest)["doc_id"].tolist() == [1] and held() - before > 150_000_000
    assert list(rest) == [] and held() - before < 50_000_000
