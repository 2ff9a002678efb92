"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one linear classifier per bit reads a text's letter n-grams. The
language whose codeword costs the bits' classifiers least wins, each bit weighted by how well it was learned.
A few wrong bits leave the right codeword nearest; two codewords nearly as near make the text ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

FEATURES = 2048
BITS = 15
UNKNOWN = "und"
CLOSE = 0.2
LEAST_OF_LANGUAGE = 100


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letter_features(text: str | None) -> np.ndarray:
    """Hashed counts of runs of one to three letters over the whole text, as a unit vector; zero without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint32)
    padded = np.concatenate([[0], codes, [0, 0]]).astype(np.uint32)
    counts = np.zeros(FEATURES)
    key, inside = np.zeros(len(codes), dtype=np.uint32), codes > 0
    for size, part in enumerate((padded[1:-2], padded[2:-1], padded[:-3])):
        key = (key ^ part) * np.uint32(2654435761) + np.uint32(size)
        counts += np.bincount((key[inside] >> np.uint32(21)).astype(np.int64), minlength=FEATURES)
    counts = np.sqrt(counts)
    length = np.linalg.norm(counts)
    return counts / length if length else counts


def codewords(languages: int) -> np.ndarray:
    """Codewords of +1 and -1, the most distant set among many drawn; each bit tells some languages from others.

    There are BITS bits, and more from six languages on, so that codewords stay several bits apart.
    """
    bits = max(BITS, 6 * int(np.ceil(np.log2(max(languages, 1)))))
    draw = np.random.default_rng(7)
    best, distance = np.ones((languages, bits)), -1
    for _ in range(500 if languages > 1 else 0):
        code = draw.choice([-1.0, 1.0], size=(languages, bits))
        while (same := np.abs(code.sum(axis=0)) == languages).any():
            code[:, same] = draw.choice([-1.0, 1.0], size=(languages, int(same.sum())))
        apart = (bits - (code @ code.T)) / 2 + np.eye(languages) * bits * 2
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


def fit_bits(features: np.ndarray, targets: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Logistic weights of all bits at once (one column each, offset last), by accelerated gradient steps."""
    rows = np.hstack([features, np.ones((len(features), 1), dtype=np.float32)])
    targets = targets.astype(np.float32)
    weights = ahead = np.zeros((rows.shape[1], targets.shape[1]), dtype=np.float32)
    for step in range(steps):
        slope = rows.T @ (-targets / (1 + np.exp(np.clip(targets * (rows @ ahead), -30, 30)))) / len(rows) + ridge * ahead
        following = ahead - 2.0 * slope
        ahead, weights = following + step / (step + 3) * (following - weights), following
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the bits' classifiers, and how much each bit counts for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each row and the share of belief in it and in the runner-up."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        losses = np.stack([(np.log1p(np.exp(-np.clip(word * margins, -30, 30))) * trust).sum(axis=1)
                           for word, trust in zip(self.code, self.trust)], axis=1)
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        belief /= belief.sum(axis=1, keepdims=True)
        return belief.argmax(axis=1), np.sort(belief, axis=1)[:, ::-1]

    def predict(self, text: Column) -> Column:
        """A struct of lang, score (0 to 1) and ambiguous; lang is `und` with score 0 for texts without letters."""
        @pandas_udf("lang string, score double, ambiguous boolean")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            features = np.stack([letter_features(text) for text in texts])
            known = features.any(axis=1) & bool(self.languages)
            out = pd.DataFrame({"lang": np.full(len(texts), UNKNOWN, dtype=object), "score": 0.0, "ambiguous": ~known})
            if known.any():
                best, belief = self.decode(features[known])
                second = belief[:, 1] if belief.shape[1] > 1 else 0.0
                out.loc[known, "lang"] = np.array(self.languages, dtype=object)[best]
                out.loc[known, "score"] = belief[:, 0]
                out.loc[known, "ambiguous"] = belief[:, 0] - second < CLOSE
            return out
        return predicted(text)


def language_sample(known: DataFrame, most: int) -> DataFrame:
    """About `most` rows, chosen by id hash, and more where a language would have fewer than LEAST_OF_LANGUAGE.

    A language with no more rows than that keeps them all.
    """
    sizes = known.groupBy("lang").count().toPandas()
    share = np.maximum(most / max(sizes["count"].sum(), 1), LEAST_OF_LANGUAGE / sizes["count"])
    if (share >= 1).all():
        return known
    shares = known.sparkSession.createDataFrame(list(zip(sizes["lang"].tolist(), share.tolist())), "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**40)) / 2**40
    return known.join(F.broadcast(shares), "lang").where(drawn < F.col("share")).select(*known.columns)


def fit(documents: DataFrame, *, most_documents: int = 6_000) -> LanguageModel:
    """Learn from documents (doc_id, text, lang) with a language and letters.

    About `most_documents` of them are read, chosen by id hash, and more of rare languages, so that none is lost.
    Without any, every text is `und`.
    """
    @pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_features(text).astype(np.float16).tobytes() for text in texts])

    known = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", "lang")
    rows = language_sample(known, most_documents).select("lang", features("text").alias("features")).toPandas()
    found = np.frombuffer(b"".join(rows.pop("features")), dtype=np.float16).reshape(-1, FEATURES)
    lettered = found.any(axis=1)
    index, languages = pd.factorize(rows["lang"][lettered], sort=True)
    found = found[lettered].astype(np.float32)
    code = codewords(len(languages))
    if not len(languages):
        return LanguageModel([], code, np.zeros((FEATURES + 1, BITS)), code)
    weights = fit_bits(found, code[index])
    right = np.sign(found @ weights[:-1] + weights[-1]) == code[index]
    trust = np.stack([right[index == i].mean(axis=0) for i in range(len(languages))])
    return LanguageModel(list(languages), code, weights, trust / trust.sum(axis=1, keepdims=True) * code.shape[1])
