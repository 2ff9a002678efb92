"""Personal data found by labelers that vote, with learned reliabilities, using Spark expressions only.

Candidates are strings shaped like an e-mail address, an IP address, a card number or a phone number. Three
labelers judge each: its exact form (pattern and checksum), a list of known parts (domain endings, first digits
of cards and of phone numbers), and the words before it. Expectation-maximisation over how often they vote alike
estimates how reliable each one is. Its verdicts then train the final classifier, which also sees the
candidate's length and the characters around it. Only counts per combination of votes reach the driver, and
their number is fixed. Strings of exact form are always reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
#: How each kind may look. Possessive repeats keep long runs of one character class linear.
SHAPES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-]{2}))++",
    "phone": r"\+[0-9][\x20().0-9-]++",
}
#: Phone numbers without a country code are candidates too; they never have the exact form.
SHAPES["phone"] += r"|(?<![0-9+().-])\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}(?![0-9.-])"
#: What every candidate of a kind holds; texts without it aren't searched.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": "[0-9]"}
#: Well-known endings of domains, and first digits of card networks and of country calling codes.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$",
    "ip": r"^(?:[1-9][0-9]?|1[0-9]{2}|2[0-2][0-9])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|7|8[126]|9[0-8])|\(?[2-9])",
}
#: Words that announce each kind.
CONTEXT = {
    "email": r"(?i)(?:mail|contact|write|from|address)\W{0,3}\w{0,8}\W{0,3}$",
    "ip": r"(?i)(?:ip|host|server|address|login|from)\W{0,3}\w{0,8}\W{0,3}$",
    "card": r"(?i)(?:card|visa|credit|payment|pay|account)\W{0,3}\w{0,8}\W{0,3}$",
    "phone": r"(?i)(?:phone|call|tel|mobile|fax|contact|number)\W{0,3}\w{0,8}\W{0,3}$",
}
BEFORE = 30
BLOCK = 128
LENGTHS = 40
SETTINGS = 4
SURE = 0.9
Votes = tuple[int, int, int]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _exact(kind: str, value: Column) -> Column:
    """Whether a candidate has the kind's exact form, its checksum and limits included."""
    length = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"),
        "card": length.between(16, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": value.startswith("+") & length.between(8, 15),
    }[kind]


def _setting(before: Column) -> Column:
    """What stands right before a candidate: nothing or white space, a letter, a mark that introduces, or others."""
    last = F.substring(before, -1, 1)
    return (F.when(last.rlike(r"^\s?$"), 0).when(last.rlike(r"\p{L}"), 1).when(last.rlike("[:=\"'(<]"), 2).otherwise(3))


def candidates(text: Column, kind: str) -> Column:
    """All leftmost, non-overlapping strings of the kind's shape, as an array of structs in order.

    start and end count code points; exact, known and context are the votes; length and setting describe it.
    """
    shape = F.lit(SHAPES[kind])
    found = F.regexp_extract_all(text, shape, F.lit(0))
    between = F.slice(F.split(text, SHAPES[kind], -1), F.lit(1), F.size(found))
    pairs = F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def judged(at: Column, gap: Column, raw: Column) -> Column:
        value = F.regexp_replace(raw, "[^0-9]+$", "") if kind in ("card", "phone") else raw
        start = at + F.length(gap)
        before = F.substring(gap, -BEFORE, BEFORE)
        return F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), _exact(kind, value).cast("int").alias("exact"),
            value.rlike(KNOWN[kind]).cast("int").alias("known"), before.rlike(CONTEXT[kind]).cast("int").alias("context"),
            F.least(F.length(value), F.lit(LENGTHS - 1)).alias("length"), _setting(before).alias("setting"))

    none = F.expr("CAST(array() AS array<struct<start:int,end:int,exact:int,known:int,context:int,length:int,setting:int>>)")
    def listed(at: Column, some: Column) -> Column:
        return F.aggregate(
            some, F.struct(at.alias("at"), none.alias("found")),
            lambda seen, pair: F.struct(
                (seen["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("at"),
                F.array_append(seen["found"], judged(seen["at"], pair["gap"], pair["value"])).alias("found")))

    def in_blocks(every: Column) -> Column:
        """Adding to an array copies it, so the spans are listed in blocks, whose arrays stay short."""
        firsts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(
            firsts, F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")),
            lambda seen, first: F.element_at(F.transform(F.array(listed(seen["at"], F.slice(every, first, BLOCK))), lambda block: F.struct(
                block["at"].alias("at"), F.array_append(seen["blocks"], block["found"]).alias("blocks"))), 1),
            lambda seen: F.flatten(seen["blocks"]))

    # A transform over an array of one binds its element, so the text is searched once and not for each block.
    listed_once = F.element_at(F.transform(F.array(pairs), in_blocks), 1)
    return F.when(text.rlike(SIGNS[kind]), listed_once).otherwise(none)


def _named(spans: Column, kind: str) -> Column:
    """The spans with their kind as a last field, so they still sort by where they start."""
    return F.transform(spans, lambda span: F.struct(
        *[span[field].alias(field) for field in ("start", "end", "exact", "known", "context", "length", "setting")], F.lit(kind).alias("kind")))


def reliabilities(counts: dict[Votes, float], rounds: int = 100) -> tuple[float, list[float], list[float]]:
    """Share of true candidates, and how often each labeler says yes to true and to false ones.

    Expectation-maximisation over the number of candidates with each combination of votes, treating labelers as
    independent given the truth.
    """
    share, right, wrong = 0.5, [0.9, 0.8, 0.6], [0.1, 0.4, 0.1]
    for _ in range(rounds):
        belief = {votes: _belief(votes, share, right, wrong) for votes in counts}
        yes = sum(n * belief[votes] for votes, n in counts.items())
        no = sum(counts.values()) - yes
        share = (yes + 1) / (yes + no + 2)
        right = [(sum(n * belief[v] for v, n in counts.items() if v[i]) + 0.9) / (yes + 1) for i in range(3)]
        wrong = [(sum(n * (1 - belief[v]) for v, n in counts.items() if v[i]) + 0.1) / (no + 1) for i in range(3)]
    return share, right, wrong


def _belief(votes: Votes, share: float, right: list[float], wrong: list[float]) -> float:
    odds = log(share / (1 - share))
    for vote, hit, slip in zip(votes, right, wrong):
        hit, slip = (min(max(x, 1e-4), 1 - 1e-4) for x in (hit, slip))
        odds += log(hit / slip) if vote else log((1 - hit) / (1 - slip))
    return 1 / (1 + exp(-max(min(odds, 50), -50)))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal data, by kind: for its votes, its length and its setting."""

    votes: dict[str, list[float]]
    lengths: dict[str, list[float]]
    settings: dict[str, list[float]]

    def spans(self, text: Column, kind: str) -> Column:
        """Accepted candidates of a kind: those of exact form, and others the classifier is sure about."""
        def accepted(found: Column) -> Column:
            votes = found["exact"] * 4 + found["known"] * 2 + found["context"]
            odds = (F.get(_numbers(self.votes[kind]), votes) + F.get(_numbers(self.lengths[kind]), found["length"])
                    + F.get(_numbers(self.settings[kind]), found["setting"]))
            return (found["exact"] == 1) | (odds > log(SURE / (1 - SURE)))
        return F.filter(candidates(F.coalesce(text, F.lit("")), kind), accepted)


def _numbers(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def fit(documents: DataFrame) -> SpanClassifier:
    """Learn from all documents (text); NULL texts hold nothing. Kinds without candidates keep neutral weights."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    listed = texts.select(F.explode(F.concat(*[
        _named(candidates(F.col("text"), kind), kind) for kind in KINDS])).alias("one")).select("one.*")
    counted = listed.groupBy("kind", "exact", "known", "context", "length", "setting").count().collect()
    votes, lengths, settings = {}, {}, {}
    for kind in KINDS:
        rows = [row for row in counted if row["kind"] == kind]
        counts: dict[Votes, float] = {}
        for row in rows:
            key = (row["exact"], row["known"], row["context"])
            counts[key] = counts.get(key, 0) + row["count"]
        share, right, wrong = reliabilities(counts) if counts else (0.5, [0.5] * 3, [0.5] * 3)
        belief = [_belief((v >> 2 & 1, v >> 1 & 1, v & 1), share, right, wrong) for v in range(8)]
        votes[kind] = [log(max(b, 1e-9) / max(1 - b, 1e-9)) for b in belief]
        for column, size, weights in (("length", LENGTHS, lengths), ("setting", SETTINGS, settings)):
            yes, no = [1.0] * size, [1.0] * size
            for row in rows:
                true = belief[row["exact"] * 4 + row["known"] * 2 + row["context"]]
                yes[row[column]] += row["count"] * true
                no[row[column]] += row["count"] * (1 - true)
            weights[kind] = [log(y / sum(yes)) - log(n / sum(no)) for y, n in zip(yes, no)]
    return SpanClassifier(votes, lengths, settings)


def find_personal_data(documents: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Per document (doc_id, text), repeated rows included: one array of spans (start, end, exact) for each kind.

    Positions count code points from 0, ends exclusive. Spans of one kind never overlap; those of different
    kinds may. NULL and empty texts have none.
    """
    classifier = classifier or fit(documents)
    return documents.select("doc_id", *[classifier.spans(F.col("text"), kind).alias(kind) for kind in KINDS])


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """The documents with each span in text replaced by its kind in brackets; all other columns stay.

    Where spans of different kinds overlap, the one that starts first is replaced, together with the rest of the
    others. NULL texts stay NULL.
    """
    classifier = classifier or fit(documents)
    text = F.col("text")
    spans = F.array_sort(F.concat(*[
        _named(classifier.spans(text, kind), kind) for kind in KINDS]))
    masked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda seen, span: F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(span["start"] < seen["at"], seen["done"]).otherwise(F.concat(
                seen["done"], F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).alias("done")),
        lambda seen: F.concat(seen["done"], F.substring(text, seen["at"] + 1, F.length(text))))
    return documents.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text))
