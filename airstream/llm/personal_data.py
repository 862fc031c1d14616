"""Personal data in texts: fixed patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
patterns with checks. Other numbers and codes (candidates) are long codes, codes
grouped by spaces, and whatever follows a word that announces a private value. They
are judged without hand-made labels: a pattern, a word list and the context each vote; expectation
maximisation over the counts of all vote combinations in the corpus estimates how
far each voter can be trusted; the resulting probabilities train a logistic
regression over the votes and the look of the span, which decides.

Everything on the documents is column expressions. What reaches the driver is one
row for each combination of votes and features (at most 3^3 * 2^5).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.session import table_path

# The patterns find what a plain leftmost scan finds, but start only where a match
# can start and never give characters back, so long runs cost linear time.
# \G lets a match start right after the one before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
BASE = ("email", "ip", "card", "phone")

# Candidates for the trained part: long codes with a digit; SHORT has the others.
CODE = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
CONTEXT_CHARS = 24
# Words that announce a private number or code.
PRIVATE_WORDS = ("password passwd pwd passcode pin secret token apikey api_key key credential login account iban passport "
                 "ssn social-security licence-number insurance tax-id kennwort passwort contraseña clave mot-de-passe")
# Such a word with what may stand between it and the value, as in "passport number: ".
ANNOUNCED = (r"(?i:(?<![\p{L}\p{N}])(?:" + "|".join(PRIVATE_WORDS.replace("-", r"[\x20-]").split())
             + r")(?![\p{L}\p{N}])(?:\x20(?:number|code|no|nr|is|was|ist|est|es)\b\.?)*+[\s:=\"'#]*+)")
GROUPED = r"(?<![A-Za-z0-9_/+.,-])(?=[A-Z]*+[0-9])[A-Z0-9]{2,}+(?:\x20[A-Z0-9]++(?![A-Za-z0-9_]))++"
# After a colon or equals sign any word is a candidate, elsewhere it needs a digit.
VALUE = r"(?:(?<=[:=][\x20\"']{0,2})|(?=[^\s0-9\"'<>,;]*+[0-9]))[^\s\"'<>,;]*[^\s\"'<>,;.:!?)]"
SHORT = f"{ANNOUNCED}(?:{GROUPED}|{VALUE})|{GROUPED}"
VOTERS = 3
FEATURES = ("letters_and_digits", "hexadecimal", "long", "quoted", "assigned")
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def spans(text: str, pattern: str) -> Column:
    """All matches with their places in characters and the text just before them."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def add(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value"),
                        F.right(item["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    items = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.col(text).rlike(pattern), F.aggregate(items, start, add, lambda state: state["out"])).otherwise(F.array().cast(SPANS))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def candidates(text: str) -> Column:
    """Spans for the votes and the classifier: long codes, then shorter and grouped ones beside them."""
    def value_only(span: Column) -> Column:
        value = F.regexp_replace(span["value"], f"^{ANNOUNCED}", "")
        start = span["end"] - F.length(value)
        before = F.concat(span["before"], F.substring(span["value"], F.lit(1), start - span["start"]))
        return F.struct(start.alias("start"), span["end"].alias("end"), value.alias("value"), F.right(before, F.lit(CONTEXT_CHARS)).alias("before"))

    def joined(found: Column) -> Column:
        return F.concat(found["long"], F.filter(found["short"], lambda s: ~overlaps(s, found["long"])))

    both = F.struct(spans(text, CODE).alias("long"), F.transform(spans(text, SHORT), value_only).alias("short"))
    return F.transform(F.array(both), joined)[0]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits have a valid check digit."""
    doubled = F.transform(F.split(F.reverse(digits(value)), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def base_spans(text: str) -> dict[str, Column]:
    """Spans of the fixed kinds; matches that fail their check are dropped."""
    has = lambda mark, found: F.when(F.contains(F.col(text), F.lit(mark)), found).otherwise(F.array().cast(SPANS))
    return {"email": has("@", spans(text, EMAIL)),
            "ip": F.filter(spans(text, IP), lambda s: s["value"].rlike(OCTETS)),
            "card": F.filter(spans(text, CARD), lambda s: passes_luhn(s["value"])),
            "phone": has("+", F.filter(spans(text, PHONE), lambda s: F.length(digits(s["value"])).between(9, 15)))}


def votes_and_features(span: Column) -> list[Column]:
    """Votes (1 private, -1 not, 0 no opinion) of pattern, word list and context; then yes-or-no features."""
    value, before = span["value"], F.lower(span["before"])
    word = F.regexp_extract(before, r"([\p{L}_-]+)[^\p{L}]*$", 1)
    mixed = (F.length(digits(value)) >= 3) & (F.length(F.regexp_replace(value, "[^A-Za-z]", "")) >= 2)
    assigned, quoted = before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[\"']$")
    shaped = value.rlike(r"^[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}$|^[A-Z][0-9]{6,8}$")
    pattern = F.when(mixed & ~value.rlike("[/+]") | shaped, 1).when(value.rlike(r"^[0-9]{1,3}$|^[0-9]{12,}$|^[0-9]+(?:\x20[0-9]+)+$|^[A-Za-z]+[-_/][0-9]+$"), -1).otherwise(0)
    listed = F.when(word.isin(PRIVATE_WORDS.split()) | before.rlike(f"{ANNOUNCED}$"), 1).when(word == "", 0).otherwise(-1)
    context = F.when(assigned, 1).when(before.rlike(r"[\p{L},.] ?$"), -1).otherwise(0)
    yes = (mixed, value.rlike("^[0-9a-f]+$"), F.length(value) >= 24, quoted, assigned)
    return [pattern, listed, context, *(F.when(x, 1).otherwise(0) for x in yes)]


class SpanClassifier(NamedTuple):
    """Weights of the votes and features, and the bias."""

    weights: tuple[float, ...]
    bias: float


def aggregate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote combination is private, by expectation maximisation.

    Voters are independent given the truth; each has its own rates of 1, 0 and -1
    for private and other spans. The start is the majority.
    """
    private = np.clip(0.5 + votes.sum(axis=1) / (2 * VOTERS + 1), 0.05, 0.95)
    for _ in range(rounds):
        logs = np.zeros((len(votes), 2))
        for side, weight in enumerate((counts * private, counts * (1 - private))):
            logs[:, side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for voter in range(VOTERS):
                # Smoothed so that a voter is taken to be right more often than wrong.
                prior = {1: (2.0, 0.5), 0: (1.0, 1.0), -1: (0.5, 2.0)}
                rates = {vote: weight[votes[:, voter] == vote].sum() + prior[vote][side] for vote in (1, 0, -1)}
                logs[:, side] += np.log([rates[vote] / sum(rates.values()) for vote in votes[:, voter]])
        private = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -35, 35)))
    return private


def train(docs: DataFrame) -> SpanClassifier:
    """Learn from the candidates of all documents; without any, nothing is private."""
    names = [f"x{i}" for i in range(VOTERS + len(FEATURES))]
    found = docs.select(F.explode(candidates("text")).alias("span"))
    rows = (found.select(*(x.alias(name) for x, name in zip(votes_and_features(F.col("span")), names)))
            .groupBy(*names).count().orderBy(*names).collect())
    if not rows:
        return SpanClassifier((0.0,) * len(names), -1.0)
    table = np.array([list(row) for row in rows], dtype=float)
    inputs, counts = table[:, :-1], table[:, -1]
    truth = aggregate_votes(inputs[:, :VOTERS].astype(int), counts)
    design, weights = np.hstack([inputs, np.ones((len(inputs), 1))]), np.zeros(len(names) + 1)
    share = counts / counts.sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-design @ weights))
        weights += 1.0 * (design.T @ (share * (truth - guess)) - 1e-4 * weights)
    return SpanClassifier(tuple(map(float, weights[:-1])), float(weights[-1]))


def private_codes(text: str, model: SpanClassifier) -> Column:
    """Candidate spans that the classifier takes for private."""
    margin = lambda span: sum((x * w for x, w in zip(votes_and_features(span), model.weights)), F.lit(model.bias))
    return F.array_sort(F.filter(candidates(text), lambda span: margin(span) > 0))


def find_spans(docs: DataFrame, model: SpanClassifier, keep: list[str]) -> DataFrame:
    """`keep` columns and one array column of spans for each kind (email, ip, card, phone, secret).

    A secret that overlaps a span of a fixed kind is dropped.
    """
    texts = docs.select(*keep, F.explode(F.array(F.coalesce("text", F.lit("")))).alias("text_"))
    kinds = {**base_spans("text_"), "secret": private_codes("text_", model)}
    found = texts.select(*keep, F.explode(F.array(F.struct(*(column.alias(kind) for kind, column in kinds.items())))).alias("found_"))
    fixed = F.concat(*(F.col(f"found_.{kind}") for kind in BASE))
    return found.select(*keep, *(F.col(f"found_.{kind}").alias(f"{kind}_spans") for kind in BASE),
                        F.filter("found_.secret", lambda s: ~overlaps(s, fixed)).alias("secret_spans"))


def described(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans by kind, then start, joined by commas."""
    def named(kind: str) -> Column:
        return F.transform(f"{kind}_spans", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every text of `docs` (doc_id, text).

    Returns doc_id, the number of spans of each fixed kind, base_sha256 (a digest of
    these spans) and spans, all of them as kind:start:end in characters, end
    exclusive. Null texts count as empty; other columns are ignored and repeated rows
    repeat.
    """
    found = find_spans(docs, train(docs), ["doc_id"])
    return found.select("doc_id", *(F.size(f"{kind}_spans").cast("long").alias(f"n_{kind}") for kind in BASE),
                        F.sha2(described(BASE), 256).alias("base_sha256"), described((*BASE, "secret")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind, as in `<EMAIL>`.

    Overlapping spans are replaced together by the first one's kind. A null text stays
    null; n_chars, if there is one, follows the new text.
    """
    found = find_spans(docs, train(docs), docs.columns)

    def named(kind: str) -> Column:
        mark = F.lit(f"<{kind.upper()}>").alias("mark")
        return F.transform(f"{kind}_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark))

    marked = F.concat(*map(named, (*BASE, "secret")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, span["mark"])).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    text = F.when(F.size(marked) > 0, F.aggregate(F.array_sort(marked), start, replace, rest)).otherwise(F.col("text"))
    clean = found.withColumn("text", text).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all `documents`."""
    return personal_spans(spark.read.parquet(table_path(data_dir, "documents")))
