"""Join near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one. The others are blocked: documents that agree on a band
of minimum hashes are put in one block, and so are those connected through others. At a similarity of
0.85 a pair shares none of the bands with a chance of about 1 in 10**10, whatever the size of the corpus.

Inside a block a T-occurrence search finds each document's partners. A partner must occur in at least T
of the inverted lists of the document's shingles. Following DivideSkip, the long lists are set apart,
the short ones merged, and what occurs there often enough is looked up in the long lists by binary search.
Documents known to be connected are not compared again, so a large group of copies costs little more than one
comparison each. Blocks beyond a size are compared part against part by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import connected_components, read, stored

BANDS, ROWS = 48, 6
#: Shingles in a part of a block; a task holds two parts.
PART_SHINGLES = 3_000_000
#: Bits of the filter that tells which documents are in a block.
FILTER_BITS = 1 << 26

_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z as a-z
_MINIMA = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_PART = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PART), _powers(_BACK, _PART)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of ``text`` without regard to the case of A-Z, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    gaps = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    kept = starts < ends
    starts, ends = starts[kept], ends[kept]
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in parts, so that a very long text needs little memory
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _PART, side="right")))
        size = int(ends[last - 1] - at)
        if size > _PART:  # one very long word: fold its parts
            total = np.uint64(size)
            for i in range(int(at), int(at) + size, _PART):
                part = data[i:min(i + _PART, int(at) + size)]
                total = _mixed(np.array([total + np.add.reduce(_BYTES[part] * _UP[:len(part)])]))[0]
            out[first] = total
        else:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTES[data[at:at + size]] * _UP[:size], out=sums[1:])
            a, b = starts[first:last] - at, ends[first:last] - at
            out[first:last] = (sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(np.uint64)
        first = last
    return _mixed(out)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    found = word_hashes(text or "")
    if not len(found):
        return found
    n = min(words, len(found))
    runs = np.full(len(found) - n + 1, np.uint64(n))
    for i in range(n):
        runs = _mixed(runs + found[i:len(found) - n + 1 + i])
    return np.unique(runs)


def bands(found: np.ndarray) -> np.ndarray:
    """One key per band of minimum hashes of a non-empty set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    small = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 256):  # small enough for the processor's cache
        np.minimum(low, (small[at:at + 256, None] * _MINIMA).min(axis=0), out=low)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(ROWS, BANDS):
        keys = _mixed(keys + row)
    return keys.view(np.int64)


def search(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of ``sets``, the id that stands for all sets connected with it."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    m = len(order)
    known, column = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(m), sizes)
    lists = np.sort(column * m + owner)  # the inverted lists one after the other, each in order of size
    heads = np.searchsorted(lists, np.arange(len(known) + 1) * m)
    ends = np.cumsum(sizes)
    group = np.arange(m)
    members, hub = np.zeros(m, np.int64), 0  # a document of the largest group so far

    def probe(asked: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """In how many of the lists ``columns`` each document occurs, by binary search."""
        keys = (columns[:, None] * m + asked).ravel()
        return (lists[np.minimum(np.searchsorted(lists, keys), len(lists) - 1)] == keys).reshape(len(columns), -1).sum(0)

    def join(i: int, asked: np.ndarray, shared: np.ndarray) -> None:
        for g in np.unique(group[asked[100 * shared >= percent * (sizes[i] + sizes[asked] - shared)]]):
            group[group == g] = group[i]

    def counted(columns: np.ndarray, first: int, last: int) -> np.ndarray:
        """In how many of the lists ``columns`` each document from ``first`` up to ``last`` occurs, by merging them."""
        if not len(columns):
            return np.zeros(last - first, np.int64)
        merged = np.concatenate([lists[heads[c]:heads[c + 1]] - c * m for c in columns])
        return np.bincount(merged[(merged >= first) & (merged < last)] - first, minlength=last - first)

    def merge(i: int, first: int, mine: np.ndarray, least: int) -> None:
        mine = mine[np.argsort(heads[mine + 1] - heads[mine], kind="stable")]
        apart = max(0, least - 1 - least // 20)
        short, long = mine[:len(mine) - apart], mine[len(mine) - apart:]
        counts = counted(short, first, i)
        left = np.flatnonzero((counts >= least - apart) & (group[first:i] != group[i]))
        if 8 * len(left) * len(long) < (heads[long + 1] - heads[long]).sum():
            join(i, left + first, counts[left] + probe(left + first, long))
        elif len(left):  # so many candidates that merging the long lists too is cheaper than looking each up
            join(i, left + first, counts[left] + counted(long, first, i)[left])

    for i in range(m):
        mine = column[ends[i] - sizes[i]:ends[i]]
        least = -(-percent * int(sizes[i]) // 100)  # T: no partner up to this size shares less
        first = int(np.searchsorted(sizes, least))
        if first < i:
            if hub >= first:
                join(i, np.array([hub]), probe(np.array([hub]), mine))
            others = first + np.flatnonzero(group[first:i] != group[i])
            if 0 < len(others) <= 32:
                join(i, others, probe(others, mine))
            elif len(others):
                merge(i, first, mine, least)
        if members[group[i]] + 1 > members[group[hub]]:
            hub = i
        members[group[i]] += 1
    out = np.empty(m, ids.dtype)
    lowest = np.full(m, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, ids[order])
    out[order] = lowest[group]
    return out


def probably_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` (a long) is not among the ``key`` values of ``keys``.

    Hashes of ``keys`` are bits of a fixed number of bitmaps, which are sent to every task: 8 MB at any input size. So a join
    that follows needn't shuffle long texts that find no partner. The more keys there are, the more other rows stay.
    """
    def place(column: str) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        return F.floor(at / 32_768).cast("int"), at % 32_768

    bucket, bit = place(key)
    maps = keys.select(bucket.alias("_bucket"), bit.alias("_bit")).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), bucket == F.col("_bucket")).where(F.getbit(byte, bit % 8) == 1).drop("_bucket", "_map")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two texts link when their sets of ``words``-word shingles share ``percent`` of their union or more.
    The blocks are laid out for 80 and more; less is an error. ``component_id`` is the smallest ``doc_id`` that links reach. A null text or one without words has an
    empty set and links with nothing. Rows that repeat a ``doc_id`` are one node; a null ``doc_id`` links
    with nothing; an empty table gives an empty one; other columns are not looked at.
    """
    if percent < 80:
        raise ValueError("documents that share less than 80 % may meet in no block")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingles(text.as_py(), words)
                same = _mixed(np.arange(1, 3, dtype=np.uint64) * np.uint64(len(found)) + np.array([_mixed(found).sum(), (_mixed(found + np.uint64(1))).sum()]))
                rows.append((doc_id, len(found), same.tobytes() if len(found) else None, bands(found) if len(found) else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64()))])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(described, "doc_id long, n_shingles long, same binary, bands array<long>"), "shingle-sets")
    classes = stored(sets.where("same is not null and doc_id is not null").groupBy("same")
                     .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "shingle-classes")

    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select(F.col("key").alias("k"), "low")
    blocks = connected_components(keys.join(shared, keys["key"] == shared["k"]).select(F.col("id").alias("a"), F.col("low").alias("b")), "blocks")
    members = stored(classes.select("id", "n").join(blocks, classes["id"] == blocks["node"]).select("id", "n", F.col("component").alias("block")), "block-members")
    parts = members.groupBy("block").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
    placed = members.join(parts, "block").select("id", "block", "parts", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")).distinct()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                yield some.drop_columns(["text"]).append_column("found", pa.array([shingles(t.as_py(), words).tobytes() for t in some.column("text")], pa.binary()))

    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.struct(F.least("part", o).alias("i"), F.greatest("part", o).alias("j")))
    pairs = F.when(F.col("parts") == 1, others).otherwise(F.filter(others, lambda p: p["i"] != p["j"]))
    blocked = probably_in(texts, "doc_id", placed.select(F.col("id").alias("doc_id")))
    gathered = (blocked.join(placed, F.col("doc_id") == placed["id"]).select("id", "block", "parts", "part", "text")
                .mapInArrow(as_sets, "id long, block long, parts int, part int, found binary")
                .select("id", "block", "found", F.explode(pairs).alias("pair")).select("id", "block", "found", "pair.*"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "found"])
        found = search(rows["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["found"]], percent)
        return pd.DataFrame({"a": rows["id"].to_numpy(), "b": found})

    links = gathered.groupBy("block", "i", "j").applyInPandas(linked, "a long, b long")
    components = connected_components(links, "near-duplicates")
    named = (classes.select("same", "id").join(components, classes["id"] == components["node"], "left")
             .select("same", F.coalesce("component", "id").alias("component")).hint("rebalance"))  # lets the join split a text with very many copies
    return sets.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` of each group of near duplicates, with all columns.

    Of rows that repeat a ``doc_id`` one stays; rows without a ``doc_id`` all stay.
    """
    first = (near_duplicates(docs, words, percent).where(F.col("doc_id") == F.col("component_id"))
             .select(F.col("doc_id").alias("_first")).distinct())
    kept = docs.join(first, docs["doc_id"] == first["_first"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the folder's documents that share 85 % of their four-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), words=4, percent=85)
