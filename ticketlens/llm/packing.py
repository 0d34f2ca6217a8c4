"""Pack tokenised documents into sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces are placed longest first into the open sequence that has room in every capacity and
is left with the smallest weighted residual norm; a new sequence is opened when none has room.

Pieces are dealt into groups of a fixed number of tokens by a hash, and each group is packed on its
own. A group fills thousands of sequences, so the few that end half full hardly count, and memory
stays the same at any corpus size.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read, stored

#: Appended to every document.
END = 0
GROUP_TOKENS = 2_000_000


#: The letter that stands for each byte in byte-level vocabularies: itself if it can be seen, else the next free one above 255.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_SEEN)))}


class WordEncoder:
    """Token ids of texts, looking each distinct word up once.

    The vocabulary lower-cases, drops white space and merges only inside the parts its split pattern
    finds. So a text's ids are its words' ids in a row, and words seen before come from a table. Two
    generations of about ``most`` words bound it; those in use move to the young one.
    """

    def __init__(self, vocabulary: str, most: int = 250_000):
        from tokenizers import Tokenizer

        definition = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.marks = [token["content"].lower() for token in definition["added_tokens"]]
        self.parts = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.most = most
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.young) > self.most:
            self.young, self.old = {}, self.young
        for word in words:
            if (ids := self.old.get(word)) is None:
                parts = self.parts.findall(word)
                if not (word.isascii() and word.isprintable()):
                    parts = [part.encode().decode("latin-1").translate(BYTE_LETTERS) for part in parts]
                ids = array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()
            self.young[word] = ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        lower = text.lower()
        if _BEYOND_LATIN.search(text) or any(mark in lower for mark in self.marks):
            # Lower case and white space may differ between libraries there; and a special token is one id, not text.
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = (lower if text.isascii() else unicodedata.normalize("NFC", text).lower()).split()
        while True:
            try:
                return b"".join(map(self.young.__getitem__, words))
            except KeyError:
                self._learn([x for x in dict.fromkeys(words) if x not in self.young])


_BEYOND_LATIN = re.compile(r"[^\x00-\x1B\x20-\u012F\u0132-\u017E\u2010-\u2027]")


def process_encoder(vocabulary: str) -> WordEncoder:
    """This process's encoder, kept from task to task for as long as the worker lives.

    This module's code travels with each job, so its own variables don't last; a module of the worker's own holds them.
    """
    kept = vars(sys.modules.setdefault("word_encoders", ModuleType("word_encoders")))
    if kept.get("vocabulary") != vocabulary:
        kept.update(vocabulary=vocabulary, encoder=WordEncoder(vocabulary))
    return kept["encoder"]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the end mark, cut into pieces of at most ``capacity``.

    ``vocabulary`` is the tokenizer's definition as text, so executors need no file. Returns ``doc_id,
    piece, start, length, ids_crc32`` and, if asked for, the ``ids`` themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(vocabulary)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):  # few ids at a time in memory
            rows: dict[str, list] = {name: [] for name in schema.names}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + END.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    for name, value in zip(schema.names, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part), strict=False):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), *([("ids", pa.binary())] if with_ids else [])])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int, most_documents: int, most_cost: int,
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece. Every piece must fit an empty bin."""
    full = np.array([capacity, most_documents, most_cost], dtype=np.float64)
    scale = np.array(weights) / full
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, used = np.empty((64, 3)), 0
    ids = np.empty(64, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        rest = left[:used] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            at = fits[np.square(rest[fits] * scale).sum(axis=1).argmin()]
        else:
            if used == len(left):
                left, ids = np.concatenate([left, np.empty_like(left)]), np.concatenate([ids, np.empty_like(ids)])
            at, left[used], ids[used] = used, full, opened
            used, opened = used + 1, opened + 1
        bins[i], offsets[i] = ids[at], capacity - left[at, 0]
        left[at] -= need
        if (left[at] < 1).any():  # nothing more fits: close it
            used -= 1
            left[at], ids[at] = left[used], ids[used]
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, most_documents: int | None = None, most_cost: int | None = None,
         group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` of 1 to ``capacity``, any more) plus ``sequence_id`` and ``offset``.

    By default only tokens bind: no number of pieces and no cost is too much. ``pieces`` is read twice.
    """
    most_documents, most_cost = most_documents or capacity, most_cost or capacity ** 2
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, -(-total // group_tokens))

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity, most_documents, most_cost)
        return rows.drop(columns="_group").assign(sequence_id=bins + (key[0] << 32), offset=offsets)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("_group").applyInPandas(fill, f"{names}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its sequence and place.

    A null or empty text is the end mark alone. Repeated rows are packed each; an empty table gives an
    empty one; columns other than ``doc_id`` and ``text`` are not looked at.
    """
    return pack(stored(token_pieces(docs, vocabulary, capacity, with_ids), "pieces"), capacity)


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), read_vocabulary())
