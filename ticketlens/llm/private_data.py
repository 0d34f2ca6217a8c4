"""Find personal data: known formats, and identifiers that stand in the same contexts.

Email and IP addresses, card and phone numbers and long secrets are found by their format. They are
the seeds of a bootstrapped search. A pattern is the word and punctuation in front of an identifier
(``customer no: ``); an instance is the identifier itself. Spark scores the graph of patterns and
instances in turns: a pattern is as good as the instances it introduces, an instance as good as the
patterns around it, and seeds are certain. Patterns that stay reliable over many instances then mark
identifiers of any other format behind them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read, stored

KINDS = ("email", "ip", "card", "phone", "secret", "other")
BASE = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{32,}")
#: Anything that could be an identifier: a run of letters, digits and joining marks with a digit in it.
_CANDIDATE = re.compile(r"(?<![\w@.+-])[\w@.+-]*[0-9][\w@.+-]*")
_CONTEXT = re.compile(r"(\w{1,30})([^\w\n]{1,6})$")

#: Up to this many learnt patterns are sent to every task; more are joined with the texts.
SENT = 50_000

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Matches of the four base formats, leftmost and non-overlapping per kind, by start and kind."""
    found = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _free(spans: list[Span], more: Iterator[Span]) -> list[Span]:
    """Those of ``more`` that touch none of ``spans``; both in ascending order of start."""
    taken = sorted((a, b) for _, a, b in spans)
    out, i, reach = [], 0, -1
    for kind, start, end in more:
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= start:
            out.append((kind, start, end))
    return out


def seed_spans(text: str) -> list[Span]:
    base = base_spans(text)
    return sorted(base + _free(base, (("secret", *m.span()) for m in _SECRET.finditer(text))), key=_order)


def context(text: str, start: int) -> str | None:
    """The word and the marks in front of ``start``, in lower case; null without marks other than white space."""
    m = _CONTEXT.search(text, max(0, start - 40), start)
    return f"{m[1].lower()}{' '.join(m[2].split())}" if m and m[2].strip() else None


def find_spans(text: str | None, patterns: frozenset[str]) -> tuple[list[Span], list[Span]]:
    """The base spans, and all spans: also secrets and whatever stands behind one of ``patterns``."""
    text = text or ""
    base, seeds = base_spans(text), seed_spans(text)
    more = ((("other", *m.span()) for m in _CANDIDATE.finditer(text) if context(text, m.start()) in patterns)) if patterns else iter(())
    return base, sorted(seeds + _free(seeds, more), key=_order)


def learn_patterns(docs: DataFrame, turns: int = 3, least: float = 0.8, support: int = 10) -> DataFrame:
    """Each ``pattern`` that reliably introduces identifiers, learnt from all of ``docs``.

    A pattern needs ``support`` different instances and a score of ``least``.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py()
                seeds = seed_spans(text)
                others = _free(seeds, (("other", *m.span()) for m in _CANDIDATE.finditer(text)))
                rows += [(c, hashlib.blake2b(text[a:b].encode("utf-8", "replace"), digest_size=8).hexdigest(), float(kind != "other"))
                         for kind, a, b in seeds + others if (c := context(text, a))]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("pattern", pa.string()), ("instance", pa.string()), ("seed", pa.float64())])
    graph = stored(docs.select("text").where(F.regexp_like("text", F.lit("[0-9]")))
                   .mapInArrow(links, "pattern string, instance string, seed double")
                   .groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "pii-graph")
    trust = graph.select("pattern", "instance", F.col("seed").alias("trust"))
    for turn in range(turns):
        patterns = trust.groupBy("pattern").agg((F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("score"), F.count(F.lit(1)).alias("n"))
        if turn < turns - 1:
            instances = (graph.join(patterns, "pattern").groupBy("instance")
                         .agg(F.greatest(F.max("seed"), F.avg("score")).alias("trust")))
            trust = graph.select("pattern", "instance").join(instances, "instance")
    return stored(patterns.where((F.col("n") >= support) & (F.col("score") >= least)).select("pattern"), "pii-patterns")


def with_patterns(docs: DataFrame) -> tuple[DataFrame, frozenset[str]]:
    """``docs`` with the learnt patterns that occur in each text as ``_patterns``, and those to look for in every text.

    Few patterns are looked for everywhere, and ``_patterns`` is null. Many stay a table that Spark joins
    with the contexts in the texts.
    """
    learnt = learn_patterns(docs)
    few = learnt.limit(SENT + 1).collect()
    if len(few) <= SENT:
        return docs.withColumn("_patterns", F.lit(None).cast("array<string>")), frozenset(r[0] for r in few)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                found = sorted({c for m in _CANDIDATE.finditer(text) if (c := context(text, m.start()))})
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(found), pa.string()), pa.array(found, pa.string())], names=["_key", "pattern"])

    seen = (docs.where(F.regexp_like("text", F.lit("[0-9]"))).select(F.md5("text").alias("_key"), "text")
            .mapInArrow(contexts, "_key string, pattern string"))
    known = (seen.join(learnt, "pattern").groupBy("_key").agg(F.collect_set("pattern").alias("_patterns"))  # of one text, so bounded by its length
             .hint("rebalance"))  # lets the join split a text with very many copies
    return docs.join(known, F.md5(docs["text"]) == known["_key"], "left").drop("_key"), frozenset()


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text: ``doc_id``, counts per base kind, the base spans' digest and all ``spans``.

    Spans read ``kind:start:end`` in code points, by start and then kind. A null text counts as empty and
    has none; repeated rows each keep a row; an empty table gives an empty one; columns other than
    ``doc_id`` and ``text`` are not looked at.
    """
    rows, everywhere = with_patterns(docs.select("doc_id", "text"))

    @F.pandas_udf("struct<n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string>")
    def found(texts: pd.Series, patterns: pd.Series) -> pd.DataFrame:
        rows = []
        for base, spans in (find_spans(t, everywhere if p is None else frozenset(p)) for t, p in zip(texts, patterns, strict=True)):
            rows.append((*[sum(k == kind for k, _, _ in base) for kind in BASE], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return rows.select("doc_id", found("text", "_patterns").alias("found")).select("doc_id", "found.*")


def without_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; ``n_chars``, if there, follows."""
    rows, everywhere = with_patterns(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series, patterns: pd.Series) -> pd.Series:
        def mask(text: str | None, known: Sequence[str] | None) -> str | None:
            out, last = [], 0
            for kind, start, end in find_spans(text, everywhere if known is None else frozenset(known))[1]:
                if start >= last:
                    out += [text[last:start], f"[{kind}]"]
                last = max(last, end)
            return "".join(out) + text[last:] if out else text

        return pd.Series([mask(t, p) for t, p in zip(texts, patterns, strict=True)], dtype=object)

    out = rows.withColumn("text", masked("text", "_patterns")).drop("_patterns")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data of every document of the folder."""
    return find_private_data(read(spark, folder, "documents"))
