"""Judge text quality without hand labels.

Several overlapping heuristics vote on each document: keep, reject or abstain. Expectation
maximisation over the counts of vote patterns estimates how reliable each heuristic is, and so how
likely a document with a given pattern is good. There are at most ``3 ** len(LABELLERS)`` patterns,
so the estimate covers every document and still fits the driver.

These posteriors label a bounded sample that trains a hashed linear scorer on the texts' byte
trigrams and binned statistics. The scorer then judges every document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

BUCKETS = 1 << 12
_PART = 1 << 20
_SYMBOLS = b"#$%&*|=<>{}[]\\^~_@+/"

#: Statistic, at most this for a vote to keep, at least this for a vote to reject.
LABELLERS = (
    ("symbols", 0.05, 0.3),     # symbol characters a word
    ("shouting", 0.15, 0.4),    # capitals among ASCII letters
    ("bars", 0.02, 0.2),        # table bars a word
    ("repeats", 0.03, 0.2),     # words equal to the one before
    ("exclaims", 0.02, 0.15),   # doubled exclamation marks a word
    ("long_words", 14.0, 25.0),  # mean length of a word
    ("same_lines", 0.2, 0.6),   # lines that repeat an earlier one
)


def statistics(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's statistics in the order of ``LABELLERS``, and its counts of hashed byte trigrams."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts, trigrams = np.zeros(256, np.int64), np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), _PART):  # in parts, so that a very long text needs little memory
        part = data[at:at + _PART + 2].astype(np.uint32)
        counts += np.bincount(part[:_PART], minlength=256)
        hashed = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA6B) + part[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        trigrams += np.bincount(hashed, minlength=BUCKETS)
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n = max(1, len(words))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    return np.array([
        counts[list(_SYMBOLS)].sum() / n, upper / max(1, upper + lower), counts[124] / n,
        sum(map(str.__eq__, words, words[1:])) / n, text.count("!!") / n, sum(map(len, words)) / n,
        1 - len(set(lines)) / max(1, len(lines))]), trigrams


def votes(found: np.ndarray) -> int:
    """The labellers' votes as digits of base 3: 0 reject, 1 keep, 2 abstain."""
    return sum((1 if x <= good else 0 if x >= bad else 2) * 3 ** i
               for i, (x, (_, good, bad)) in enumerate(zip(found, LABELLERS, strict=True)))


def _digits(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """For each vote pattern, the probability that a document showing it is good.

    Documents are good, or bad in one of as many ways as there are labellers, each of which looks for
    one kind of fault. Within a class the labellers err independently, at rates that expectation
    maximisation estimates along with the classes' shares.
    """
    seen = np.eye(3)[_digits(patterns)]
    rejects = seen[:, :, 0]
    kinds = len(LABELLERS) + 1
    clean = rejects.sum(1, keepdims=True) == 0
    belongs = np.concatenate([clean, rejects / np.maximum(1, rejects.sum(1, keepdims=True))], axis=1).T
    # Before any document is seen, the good class is hardly rejected, and each bad one by its own labeller.
    belief = np.tile([0.1, 8.0, 1.0], (kinds, len(LABELLERS), 1))
    belief[np.arange(1, kinds), np.arange(kinds - 1)] = [8.0, 0.5, 1.0]
    for _ in range(steps):
        weight = belongs * counts
        rates = np.einsum("cp,plv->clv", weight, seen) + belief
        rates /= rates.sum(-1, keepdims=True)
        share = (weight.sum(1) + 0.5) / (counts.sum() + 0.5 * kinds)
        log = np.log(share)[:, None] + np.einsum("plv,clv->cp", seen, np.log(rates))
        belongs = np.exp(log - log.max(0))
        belongs /= belongs.sum(0)
    return belongs[0]


def features(found: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
    """The scorer's input: roots of trigram shares, and hashed names of the statistics' bins."""
    x = np.sqrt(trigrams / max(1, trigrams.sum())).astype(np.float32)
    for value, (name, good, bad) in zip(found, LABELLERS, strict=True):
        step = int(np.clip(4 * (value - good) / (bad - good), -1, 5))
        x[zlib.crc32(f"{name}:{step}".encode()) % BUCKETS] += 0.5
    return x


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float

    def __call__(self, text: str | None) -> float:
        """The probability that a text is good; 0 for one without words."""
        if not text or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(*statistics(text)) @ self.weights + self.bias, -30, 30))))


def fit_scorer(x: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 2.0, decay: float = 1e-4) -> Scorer:
    """Logistic regression on soft labels by gradient descent with momentum; both classes weigh the same."""
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    weight = (good / share + (1 - good) / (1 - share)) / 2 / max(1, len(good))
    w, b, dw, db = np.zeros(x.shape[1], np.float32), 0.0, 0.0, 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - good) * weight
        dw, db = 0.9 * dw + x.T @ error.astype(np.float32) + decay * w, 0.9 * db + error.sum()
        w, b = w - rate * dw, b - rate * db
    return Scorer(w.astype(np.float32), float(b))


def train(docs: DataFrame, sample: int = 4_000) -> Scorer:
    """Fit the label model to all of ``docs`` and the scorer to about ``sample`` of them.

    A hash of ``doc_id`` and text chooses the sample, so copies are drawn one by one.
    """
    @F.pandas_udf("int")
    def voted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(statistics(t)[0]))

    @F.pandas_udf("struct<votes int, x binary>")
    def described(texts: pd.Series) -> pd.DataFrame:
        found = [statistics(t) for t in texts]
        return pd.DataFrame({"votes": [votes(s) for s, _ in found],
                             "x": [features(*f).astype(np.float16).tobytes() for f in found]})

    texts = docs.select("doc_id", "text").where(F.trim("text") != "")
    patterns = texts.groupBy(voted("text").alias("votes")).count().toPandas()
    if patterns.empty:
        return Scorer(np.zeros(BUCKETS, np.float32), 0.0)
    good = label_model(patterns["votes"].to_numpy(), patterns["count"].to_numpy())
    known = dict(zip(patterns["votes"], good, strict=True))
    share = min(1.0, sample / patterns["count"].sum())
    chosen = texts.where(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) < F.lit(int(share * (1 << 53))))
    rows = chosen.select(described("text").alias("d")).select("d.*").toPandas()
    if rows.empty:
        return Scorer(np.zeros(BUCKETS, np.float32), 4.0)
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    return fit_scorer(x, rows["votes"].map(known).to_numpy())


def score(scorer: Scorer, text: Column) -> Column:
    """``text``'s probability of being good."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(scorer).astype("float64")

    return scored(text)


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, score, keep`` for each row of ``docs``.

    A null text or one without words scores 0 and is rejected. Repeated rows score the same; an empty
    table gives an empty one; columns other than ``doc_id`` and ``text`` are not looked at.
    """
    return (docs.select("doc_id", score(train(docs), F.col("text")).alias("score"))
            .withColumn("keep", F.col("score") >= least))


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with all their columns."""
    return docs.where(score(train(docs), F.col("text")) >= least)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder."""
    return judge(read(spark, folder, "documents"))
