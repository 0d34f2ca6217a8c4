"""Find secrets in texts: known formats, and tokens that a linear-chain conditional random field takes for secrets.

Passwords and keys behind a telling name, cloud access keys and long hexadecimal strings are found by their format.
The field tags tokens as beginning a secret, going on with it or lying outside, by the token's shape, the words and
marks around it and the kind of file; Viterbi's algorithm finds the best tags. Words and numbers are outside by
definition, so a text falls apart into short chains of tokens that mix letters and digits, and even a very long text
is decoded whole at little cost.

No table has labelled secrets. The field learns from lines made up by rule, in which random secrets and look-alikes
(versions, file names, identifiers) stand behind names. It then learns again with a bounded sample of the texts, in
which known formats are secrets and what it took for outside is outside; the rest is left out, as nobody knows.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

KINDS = ("assign", "access", "hex", "other")
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 14

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: What may be a secret: eight or more characters with a letter and a digit among them.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])[A-Za-z0-9+/_.-]{8,}={0,2}")
_BEFORE = re.compile(r"(?:([A-Za-z]+)[^A-Za-z\n]{1,3})?([A-Za-z]+)([^A-Za-z]*)$")
_CLASSES = str.maketrans(string.ascii_uppercase + string.ascii_lowercase + string.digits, "A" * 26 + "a" * 26 + "9" * 10)

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Matches of the known formats, leftmost and non-overlapping per kind, by start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """The places of tokens that may be secrets; those with nothing but a few marks between them form a chain."""
    chain: list[tuple[int, int]] = []
    for m in _TOKEN.finditer(text):
        if chain and (m.start() - chain[-1][1] > 8 or any(map(str.isalnum, text[chain[-1][1]:m.start()]))):
            yield chain
            chain = []
        chain.append(m.span())
    if chain:
        yield chain


def describe(text: str, start: int, end: int, file: int) -> list[int]:
    """The hashed features of one token."""
    token = text[start:end]
    classes = token.translate(_CLASSES)
    turns = sum(a != b for a, b in pairwise(classes))
    shape = "".join(c for i, c in enumerate(classes) if not i or c != classes[i - 1])
    near = _BEFORE.search(text, max(0, start - 40), start)
    word, other, marks = (near[2].lower(), (near[1] or "").lower(), "".join(near[3].split())) if near else ("", "", "")
    size = min(len(token) // 4, 12)
    named = [f"size {size}", f"shape {shape[:5]}", f"turns {min(10, 20 * turns // len(token))} {min(size, 6)}", f"kinds {''.join(sorted(set(classes)))}",
             f"digits {10 * classes.count('9') // len(token)}", f"first {token[:3].lower()}", f"word {word}", f"end {word[-3:]}", f"other {other}",
             f"marks {marks[-3:]}", f"next {text[end:end + 1]}", f"file {file}", f"file {file} {marks[-1:]}", "any"]
    return [zlib.crc32(name.encode("utf-8", "replace")) % FEATURES for name in named]


def file_kind(text: str) -> int:
    """How much a text looks like settings or code, by its marks: 0 to 3."""
    marks = sum(map(text.count, "={};"))
    return min(3, 200 * marks // max(1, len(text)))


@dataclass(frozen=True)
class Field:
    """Weights of features per tag, and of tags that follow one another."""
    weights: np.ndarray
    turns: np.ndarray

    def tags(self, rows: list[list[int]]) -> list[int]:
        """The most likely tags of a chain, by Viterbi's algorithm; outside before and after it."""
        best, back = self.turns[OUTSIDE], []
        for row in rows:
            now = best + self.weights[row].sum(0)
            steps = now[:, None] + self.turns
            back.append(steps.argmax(0))
            best = steps.max(0)
        tag, out = OUTSIDE, []
        for step in reversed(back):
            tag = int(step[tag])
            out.append(tag)
        return out[::-1]


def fit(examples: list[tuple[list[list[int]], list[int]]], steps: int = 200, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """The field under which the tags of ``examples`` are most likely, by gradient steps scaled per weight."""
    length = max(len(tags) for _, tags in examples)
    there = np.array([[i < len(tags) for i in range(length)] for _, tags in examples])
    rows = np.array([row for chain, _ in examples for row in chain])
    truth = np.zeros((*there.shape, 3))
    truth[there] = np.eye(3)[[t for _, tags in examples for t in tags]]
    weights, turns = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    turns[OUTSIDE, INSIDE] = -1e9  # a secret has a beginning
    seen, steps_seen = np.full_like(weights, 1e-6), np.full_like(turns, 1e-6)
    last = there & ~np.pad(there[:, 1:], ((0, 0), (0, 1)))
    known = sum((truth[:, i - 1].T @ truth[:, i] for i in range(1, length)), np.zeros((3, 3)))
    known[OUTSIDE] += truth[:, 0].sum(0)
    known[:, OUTSIDE] += truth[last].sum(0)
    for _ in range(steps):
        score = np.zeros(truth.shape)
        score[there] = weights[rows].sum(1)
        ahead = [turns[OUTSIDE] + score[:, 0]]
        for i in range(1, length):
            step = score[:, i] + np.logaddexp.reduce(ahead[-1][:, :, None] + turns, axis=1)
            ahead.append(np.where(there[:, i, None], step, ahead[-1]))
        total = np.logaddexp.reduce(ahead[-1] + turns[:, OUTSIDE], axis=1)
        behind, likely, guess = np.tile(turns[:, OUTSIDE], (len(there), 1)), np.zeros(truth.shape), np.zeros((3, 3))
        for i in reversed(range(length)):
            here = there[:, i, None]
            likely[:, i] = np.exp(ahead[i] + behind - total[:, None]) * here
            step = score[:, i] + behind
            if i:
                pair = np.exp(ahead[i - 1][:, :, None] + turns + (step - total[:, None])[:, None]) * here[:, :, None]
                guess += pair.sum(0)
                behind = np.where(here, np.logaddexp.reduce(turns + step[:, None], axis=2), behind)
        guess[OUTSIDE] += likely[:, 0].sum(0)
        guess[:, OUTSIDE] += likely[last].sum(0)
        error = (likely - truth)[there] / len(there)
        slope = np.stack([np.bincount(rows.ravel(), np.repeat(error[:, t], rows.shape[1]), FEATURES) for t in range(3)], axis=1) + decay * weights / len(there)
        change = (guess - known) / len(there)
        change[OUTSIDE, INSIDE] = 0
        seen, steps_seen = seen + slope ** 2, steps_seen + change ** 2
        weights, turns = weights - rate * slope / np.sqrt(seen), turns - rate * change / np.sqrt(steps_seen)
    return Field(weights.astype(np.float32), turns)


_KEYS = ("password", "passwd", "pwd", "secret", "client secret", "token", "access token", "api key", "apikey", "private key", "auth", "credentials", "passphrase",
         "signing key", "session key", "bearer", "db password", "webhook secret")
_PLAIN = ("version", "file", "id", "build", "release", "name", "path", "room", "order", "ticket", "model", "host", "image", "see", "the", "at", "and", "from", "part",
          "invoice", "case", "flight", "commit to", "size", "color", "date")
_WORDS = ("report", "summer", "invoice", "photo", "module", "server", "chapter", "draft", "north", "update", "client", "table")


def made_up_lines(count: int, seed: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Texts made up for training, and where the secrets stand in them: random strings behind telling names, and look-alikes."""
    draw = random.Random(seed)

    def chars(of: str, low: int, high: int) -> str:
        return "".join(draw.choices(of, k=draw.randint(low, high)))

    letters = string.ascii_letters + string.digits
    secrets = (lambda: chars(letters, 10, 44), lambda: chars(letters + "+/", 20, 60) + draw.choice(["", "=", "=="]), lambda: chars("0123456789abcdef", 12, 40),
               lambda: draw.choice(["ghp_", "sk-", "xoxb-", "pk_live_", "glpat-", "key-"]) + chars(letters, 16, 40),
               lambda: ".".join(chars(letters + "_-", 14, 40) for _ in range(3)), lambda: chars(string.ascii_uppercase + string.digits, 14, 24))
    alike = (lambda: f"v{draw.randint(0, 20)}.{draw.randint(0, 40)}.{draw.randint(0, 9)}-{draw.choice(['beta', 'rc', 'final'])}{draw.randint(1, 9)}",
             lambda: f"{draw.choice(_WORDS)}{draw.choice('_-/.')}{draw.choice(_WORDS)}{draw.randint(1, 2030)}",
             lambda: f"{draw.choice(_WORDS)}-{draw.randint(1, 2030)}.{draw.choice(['pdf', 'txt', 'csv', 'png', 'html'])}",
             lambda: f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}T{draw.randint(10, 23)}", lambda: f"{draw.choice(_WORDS).upper()}-{draw.randint(1000, 9999999)}",
             lambda: f"/{draw.choice(_WORDS)}/{draw.choice(_WORDS)}/{draw.randint(1, 999)}", lambda: f"{draw.randint(1, 999)}{draw.choice(['kilometres', 'pixels', 'percent', 'degrees'])}")
    for _ in range(count):
        secret = draw.random() < 0.5
        name, make = (draw.choice(_KEYS), draw.choice(secrets)) if secret else (draw.choice(_PLAIN), draw.choice(alike))
        if not secret and draw.random() < 0.15:
            name = draw.choice(_KEYS)  # a telling name alone makes no secret
        name = draw.choice([str.lower, str.upper, str.title])(name).replace(" ", draw.choice(" _-"))
        quote = draw.choice(["", "", '"', "'"])
        text = " ".join(draw.choices(_WORDS, k=3)) + draw.choice([" ", "\n", ", "]) + name + draw.choice([" = ", "=", ": ", ":", " ", " is "]) + quote
        places = []
        for part in range(draw.choice([1, 1, 1, 1, 3]) if secret else 1):
            text += "\n" * (part > 0)
            places.append((len(text), len(text := text + make())))
        yield text + quote + draw.choice(["", " ", "\n", ";", ","]) + " ".join(draw.choices(_WORDS, k=2)), places if secret else []


def labelled(text: str, places: list[tuple[int, int]]) -> list[tuple[list[list[int]], list[int]]]:
    """The chains of a text as features and tags, given where its secrets stand."""
    kind, out = file_kind(text), []
    for chain in chains(text):
        tags: list[int] = []
        for a, b in chain:
            hit = any(x < b and a < y for x, y in places)
            tags.append(OUTSIDE if not hit else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
        out.append(([describe(text, a, b, kind) for a, b in chain], tags))
    return out


def train(docs: DataFrame, sample: int = 2_000, each: int = 4, made: int = 4_000) -> Field:
    """Fit the field to ``made`` made-up lines and to up to ``each`` chains of each of about ``sample`` rows of ``docs``.

    A chain taken from a text has at most eight tokens.
    """
    examples = [example for text, places in made_up_lines(made, seed=1) for example in labelled(text, places)]
    first = fit(examples)

    def sure(rows: list[list[int]], tags: list[int]) -> bool:
        return all(known or not guess for known, guess in zip(tags, first.tags(rows), strict=True))

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                places = [(a, b) for kind, a, b in base_spans(text) if kind != "hex" or not text[a:b].isdigit()]
                own = sorted(labelled(text, places), key=lambda x: zlib.crc32(repr(x).encode()))
                found += [{"rows": rows[:8], "tags": tags[:8]} for rows, tags in islice((x for x in own if sure(*x)), each)]
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("rows", pa.list_(pa.list_(pa.int32()))), ("tags", pa.list_(pa.int32()))])
    texts = docs.select("doc_id", "text").where(F.regexp_like("text", F.lit("[0-9]")))
    share = min(1.0, sample / max(1, texts.count()))
    chosen = texts.where(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) < F.lit(int(share * (1 << 53)))).select("text")
    rows = sorted((r.rows, r.tags) for r in chosen.mapInArrow(taken, "rows array<array<int>>, tags array<int>").collect())
    return fit(examples + rows)


def secret_spans(text: str | None, field: Field) -> list[Span]:
    """All secrets of a text by start and kind: the known formats, and what the field finds beyond them."""
    text = text or ""
    found = base_spans(text)
    kind, more = None, []
    for chain in chains(text):
        kind = file_kind(text) if kind is None else kind
        for (a, b), tag in zip(chain, field.tags([describe(text, a, b, kind) for a, b in chain]), strict=True):
            if tag == BEGIN:
                more.append(("other", a, b))
            elif tag == INSIDE:
                more[-1] = ("other", more[-1][1], b)
    known = sorted((a, b) for _, a, b in found)
    at = reach = 0
    for span in more:  # those within a known span say nothing new
        while at < len(known) and known[at][0] <= span[1]:
            reach = max(reach, known[at][1])
            at += 1
        if reach < span[2]:
            found.append(span)
    return sorted(found, key=_order)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text: ``doc_id, spans``, an array of ``kind, start, end`` in code points, by start and then kind.

    A null text counts as empty and has none; repeated rows each keep a row; an empty table gives an empty one; columns
    other than ``doc_id`` and ``text`` are not looked at.
    """
    field = train(docs)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text, field)])

    scan = F.pandas_udf(found, "array<struct<kind string, start long, end long>>")
    return docs.select("doc_id", scan("text").alias("spans"))


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets of every document of the folder: counts per known format, a digest of their spans, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
