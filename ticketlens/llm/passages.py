"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if a string of ``length`` bytes around it also starts somewhere else. Sorting the suffix
at every byte would multiply the corpus, so only sampled suffixes are sorted. Of all strings a quarter as
long within a window of ``length`` bytes, the one with the smallest hash is its anchor. Equal windows have
equal anchors at the same place, so only windows with the same anchor are compared.

An anchor's stretch is the text of all windows anchored there. Where stretches are equal, as in copies,
all their windows are repeated. Stretches that share an anchor and differ, as at the edges of a shared
passage, are fetched once each and sorted by their suffixes from the anchor, in ranges that Spark sets by
sampling. Windows that neighbours in this order share are repeated. A window that reaches further into the
suffix than what a neighbour shares occurs once. The others, with one for each run of equal neighbours, are
counted by their hashes, which finds equal windows that lie apart or in two ranges. No anchor has to fit
one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read, stored
from ticketlens.llm.near_duplicates import _BACK, _BASE, _mixed, _powers

_PART = 1 << 16
_PLACE = np.uint64((1 << 17) - 1)
_BYTES = np.random.default_rng(6).integers(0, 1 << 64, 256, dtype=np.uint64)
_UP, _DOWN = _powers(_BASE, _PART + 4096), _powers(_BACK, _PART + 4096)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any part of ``data`` follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[:len(data)], out=sums[1:])
    return sums


def stretches(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each anchor of a text: its hash, its stretch's hash, its place, and the first and last window start."""
    size = max(1, length // 4)
    reach = length - size + 1
    for at in range(0, len(data) - length + 1, _PART):  # in parts, so that a very long text needs little memory
        part = data[at:at + _PART + length - 1]
        sums = _sums(part)
        lead = _mixed((sums[size:] - sums[:-size]) * _DOWN[:len(sums) - size])
        low = (lead & ~_PLACE) | np.arange(len(lead), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < reach:
            low = np.minimum(low[:width - reach], low[reach - width:])
        place = (low & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        whole = _mixed((sums[last + length] - sums[first]) * _DOWN[first]) + (place[first] - first).astype(np.uint64)
        yield lead[place[first]], _mixed(whole + ((last - first).astype(np.uint64) << np.uint64(32))), place[first] + at, first + at, last + at


def window_hashes(text: bytes, length: int) -> np.ndarray:
    """The hash of each window of a stretch."""
    sums = _sums(np.frombuffer(text, np.uint8))
    return _mixed((sums[length:] - sums[:-length]) * _DOWN[:len(sums) - length])


def shared_start(one: bytes, other: bytes) -> int:
    """How many leading bytes are the same."""
    n = min(len(one), len(other))
    if one[:n] == other[:n]:
        return n
    return int(np.argmax(np.frombuffer(one, np.uint8, n) != np.frombuffer(other, np.uint8, n)))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row, from, to``: bytes of the texts (``row``, ``text``) that lie in repeated windows; spans may overlap."""
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [(row, *map(np.ravel, s)) for row, text in zip(batch.column(0)[at:at + 500].to_pylist(), batch.column(1)[at:at + 500], strict=True)
                         for s in stretches(np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8), length)]
                if found:
                    rows = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                    lead, whole, place, first, last = (np.concatenate([f[i] for f in found]) for i in range(1, 6))
                    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(lead.view(np.int64)), pa.array(whole.view(np.int64)),
                                                      *(pa.array(x, pa.int32()) for x in (place, first, last))],
                                                     names=["row", "lead", "whole", "place", "first", "last"])

    anchors = texts.where(F.octet_length("text") >= length).mapInArrow(anchored, "row long, lead long, whole long, place int, first int, last int")
    leads = (anchors.groupBy("lead").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
             .where("n > 1").select(F.col("lead").alias("_lead"), (F.col("low") == F.col("high")).alias("alike"))
             .hint("rebalance"))  # lets the join split a lead that very many texts share
    shared = stored(anchors.join(leads, anchors["lead"] == leads["_lead"]).drop("_lead"), "shared-anchors")
    whole = shared.where("alike").select("row", F.col("first").alias("from"), (F.col("last") + length).alias("to"))

    # Stretches that differ from others at their anchor: each distinct one is fetched from one of its texts.
    mixed = shared.where("not alike")
    kinds = stored(mixed.groupBy("lead", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place", "first", "last")).alias("at")), "stretches")
    wanted = kinds.select(F.col("at.row").alias("_row"), "lead", "whole", "at.place", "at.first", "at.last").groupBy("_row").agg(
        F.collect_list(F.struct("lead", "whole", "place", "first", "last")).alias("wanted"))  # of one text, so bounded by its length
    one_each = texts.join(wanted, texts["row"] == wanted["_row"]).select(F.encode("text", "UTF-8").alias("data"), "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, parts in zip(batch.column(0), batch.column(1), strict=True):
                data, parts = data.as_py(), parts.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["lead"] for p in parts], pa.int64()), pa.array([p["whole"] for p in parts], pa.int64()),
                    pa.array([data[p["first"]:p["place"]][::-1] for p in parts], pa.binary()),
                    pa.array([data[p["place"]:p["last"] + length] for p in parts], pa.binary())], names=["lead", "whole", "before", "suffix"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For stretches in order of ``suffix``: the span shared with a neighbour, and the hashes of windows still to be counted."""
        unseen = (-2 * length, 2 * length)  # beyond a range's ends: nothing is known to be shared, nor to differ

        def settled(rows: list[tuple[int, int, bytes, bytes]], shared: list[tuple[int, int]]) -> pa.RecordBatch:
            out, hashes, known = [], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for (lead, whole, before, suffix), *pair in zip(rows, shared, shared[1:], strict=False):
                at = len(before)
                text = (before[::-1] + suffix)[:at + max(right for _, right in pair)]
                if len(text) < length:
                    continue
                spans = [(at - left, at + right) if left + right >= length else None for left, right in pair]
                hashes.append(window_hashes(text, length))
                known.append(np.zeros(len(hashes[-1]), bool))
                if spans[0]:  # the stretch before stands for these
                    known[-1][spans[0][0]:spans[0][1] - length + 1] = True
                found = [s for s in spans if s]
                out.append((lead, whole, min((a for a, _ in found), default=None), max((b for _, b in found), default=None)))
            ends = pa.array(np.cumsum([len(h) for h in hashes]), pa.int32())
            return pa.RecordBatch.from_arrays(
                [*(pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(hashes).view(np.int64), mask=np.concatenate(known)))],
                names=["lead", "whole", "a", "b", "windows"])

        held, last = [], unseen
        for batch in batches:
            rows = held + list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            if rows:
                shared = [last, *((shared_start(x[2], y[2]), shared_start(x[3], y[3])) for x, y in zip(rows, rows[1:], strict=False))]
                yield settled(rows[:-1], shared)
                held, last = rows[-1:], shared[-1]
        yield settled(held, [last, unseen])

    pieces = stored(one_each.mapInArrow(cut, "lead long, whole long, before binary, suffix binary"), "stretch-texts")
    order = ["suffix", "before"]  # the second, read backwards from the anchor, splits a suffix that very many texts share
    sorted_ = stored(pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(compared, "lead long, whole long, a int, b int, windows array<long>"), "compared-stretches")
    each = sorted_.select("lead", "whole", F.posexplode("windows").alias("a", "window")).where("window is not null")
    twice = each.groupBy("lead", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").hint("rebalance")  # lets the join split a common window
    counted = each.join(twice, ["lead", "window"], "left_semi").select("lead", "whole", "a", (F.col("a") + length).alias("b"))
    # Windows of one stretch start less than ``length`` apart, so the repeated ones cover a single span.
    runs = (sorted_.where("a is not null").select("lead", "whole", "a", "b").unionByName(counted)
            .groupBy("lead", "whole").agg(F.min("a").alias("a"), F.max("b").alias("b")))
    spans = (kinds.select("lead", "whole", "n", (F.col("at.last") - F.col("at.first") + length).alias("size"))
             .join(runs, ["lead", "whole"], "left").where("n > 1 or a is not null")
             .select("lead", "whole", F.expr("if(n > 1, 0, a)").alias("a"), F.expr("if(n > 1, size, b)").alias("b"))
             .hint("rebalance"))  # lets the join split a stretch that very many texts share
    partly = (mixed.select("row", "lead", "whole", "first").join(spans, ["lead", "whole"])
              .select("row", (F.col("first") + F.col("a")).alias("from"), (F.col("first") + F.col("b")).alias("to")))
    return stored(whole.unionByName(partly), "repeated-spans")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and the ``kept`` bytes, for each row of ``docs``.

    Texts are taken as UTF-8. Matches are judged on the input and never cross documents; both places of
    a match are removed. A null text counts as empty. Repeated rows are each other's match; texts
    shorter than ``length`` stay whole; an empty table gives an empty one; other columns are not looked at.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(texts.select("row", "text"), length).distinct().groupBy("row")
             .agg(F.collect_list(F.struct("from", "to")).alias("spans")).withColumnRenamed("row", "_row"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns, strict=True):
                data = text.as_py().encode("utf-8", "surrogatepass")
                kept, last, gone, n = [], 0, 0, 0
                for a, b in sorted((s["from"], s["to"]) for s in found.as_py() or []):
                    if a > last or not n:
                        kept.append(data[last:a])
                        n += 1
                        last = a
                    gone += max(0, b - last)
                    last = max(last, b)
                left = b"".join(kept) + data[last:]
                rows.append((doc_id.as_py(), len(data), gone, n, hashlib.sha256(left).hexdigest(), left))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.binary())])
    return (texts.join(spans, texts["row"] == spans["_row"], "left").select(F.col("doc_id").cast("long"), "text", "spans")
            .mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the folder's documents without passages of 200 bytes that occur twice."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")
