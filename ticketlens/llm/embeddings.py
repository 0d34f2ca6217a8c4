"""Link near-duplicate embeddings through product quantisation and an exact rerank.

Equal vectors are merged first, so a group of copies costs one. Vectors fall into inverted lists by
their nearest coarse centroid, and are stored there as residual codes: the residual is cut into
subspaces, each replaced by its nearest codeword. A query visits every list that can hold a
neighbour, adds up distances to the codes from one small table per subspace, and keeps the entries
that may be close enough given how far each code lies from its vector. Those are compared exactly.

Centroids and codewords are fitted on a bounded sample; every vector is indexed and every vector is
a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import connected_components, read, stored

#: Most entries of a list, and most queries against it, that one task compares.
ENTRIES, QUERIES = 4_000, 16_000


def _means(x: np.ndarray, k: int, turns: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres of the rows of ``x``; at most as many as there are rows."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].astype(np.float64)
    for _ in range(turns):
        near = (x @ centres.T - np.square(centres).sum(1) / 2).argmax(1)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(1, n)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Unit ``centroids`` of the lists, and ``codewords[subspace]`` of the residuals."""

    centroids: np.ndarray
    codewords: list[np.ndarray]
    angle: float  # sine over cosine of the widest angle between linked vectors
    spread: float

    def lists(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each unit row's own list, and the lists that can hold its neighbours.

        A neighbour lies off the row by at most ``angle`` in some direction. It falls into another
        list only if that direction carries it over the plane between the two centroids. A direction's
        part across a given plane stays within ``spread`` for all but about one in 10,000.
        """
        near = x @ self.centroids.T
        own = near.argmax(1)
        gaps = np.sqrt(np.maximum(0, 2 - 2 * self.centroids @ self.centroids.T))[own]
        return own, [np.flatnonzero(r) for r in near - near.max(1, keepdims=True) >= -self.angle * self.spread * gaps]

    def encode(self, x: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes of rows in list ``at``, and how far each code lies from its row."""
        parts = np.array_split(x - self.centroids[at], len(self.codewords), axis=1)
        codes = np.stack([(p @ w.T - np.square(w).sum(1) / 2).argmax(1) for p, w in zip(parts, self.codewords, strict=True)], axis=1)
        off = sum(np.square(p - w[c]).sum(1) for p, w, c in zip(parts, self.codewords, codes.T, strict=True))
        return codes, np.sqrt(off)

    def distances(self, queries: np.ndarray, codes: np.ndarray, at: int) -> np.ndarray:
        """Asymmetric distances: exact queries against coded entries, summed from a table per subspace."""
        total = np.zeros((len(queries), len(codes)))
        for p, w, c in zip(np.array_split(queries - self.centroids[at], len(self.codewords), axis=1), self.codewords, codes.T, strict=True):
            total += (np.square(p).sum(1)[:, None] + np.square(w).sum(1) - 2 * p @ w.T)[:, c]
        return np.sqrt(np.maximum(0, total))


def fit(sample: np.ndarray, lists: int, least: float, subspaces: int = 8, words: int = 64) -> Quantiser:
    rng = np.random.default_rng(11)
    centres = _means(sample, lists, 8, rng)
    centres /= np.maximum(1e-9, np.linalg.norm(centres, axis=1, keepdims=True))
    residuals = sample - centres[(sample @ centres.T).argmax(1)]
    parts = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
    angle = float(np.sqrt(1 - least ** 2) / least)
    return Quantiser(centres, [_means(p, words, 8, rng) for p in parts], angle, min(1.0, 4 / np.sqrt(sample.shape[1])))


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(entries: pd.DataFrame, queries: pd.DataFrame, quantiser: Quantiser, least: float) -> pd.DataFrame:
    """Links of ``queries`` with the ``entries`` of one list: per row ``id, links, root``.

    ``links`` counts the vectors linked with a query. Rows with the same ``root`` are connected.
    """
    at = int(entries["list"].iloc[0])
    x, q = _unit(entries["vector"]), _unit(queries["vector"])
    codes, off = quantiser.encode(x, at)
    ids, copies, asked = entries["id"].to_numpy(), entries["copies"].to_numpy(), queries["id"].to_numpy()
    group, links, found = np.arange(len(x)), np.zeros(len(q), np.int64), np.full(len(q), -1)
    reach = np.sqrt(2 - 2 * least) + off + 1e-6
    for start in range(0, len(q), 512):
        rows, cols = np.nonzero(quantiser.distances(q[start:start + 512], codes, at) <= reach)
        rows += start
        exact = np.concatenate([np.einsum("ij,ij->i", q[rows[i:i + 65536]], x[cols[i:i + 65536]]) for i in range(0, len(rows), 65536)] or [[]])
        near = (exact >= least) & (asked[rows] != ids[cols])
        rows, cols = rows[near], cols[near]
        links += np.bincount(rows, copies[cols], minlength=len(q)).astype(np.int64)
        for row, linked in zip(*_runs(rows, cols), strict=True):
            groups = np.unique(group[linked])
            if len(groups) > 1:
                group[np.isin(group, groups[1:])] = groups[0]
            found[row] = linked[0]
    hit = found >= 0
    linked = np.isin(group, group[found[hit]])
    return pd.DataFrame({"id": np.concatenate([asked[hit], ids[linked]]), "links": np.concatenate([links[hit], np.zeros(linked.sum(), np.int64)]),
                         "root": np.concatenate([ids[group[found[hit]]], ids[group[linked]]])})


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Values of each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    return keys[starts], np.split(values, starts[1:]) if len(keys) else []


def link_embeddings(vectors: DataFrame, least: float = 0.95, sample: int = 20_000, list_size: int = 1_000,
                    most_lists: int = 4_096) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors link when their cosine is ``least`` or more. A null or zero vector and one with a null
    or non-finite component links with nothing, as do vectors of different lengths. Repeated rows each
    keep a row and link with each other; an empty table gives an empty one; other columns are not
    looked at.
    """
    size = F.col("embedding").cast("array<double>")
    sound = F.forall(size, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(size, lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding").where(sound & F.col("vec_id").isNotNull())
    classes = stored(usable.groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
                     "vectors")
    found = [_link_equal_length(classes.where(F.size("vector") == r[0]), r[1], least, sample, list_size, most_lists)
             for r in classes.groupBy(F.size("vector")).count().collect()]
    links = found[0] if found else classes.select("id", F.col("copies").alias("links"), F.col("id").alias("root")).limit(0)
    for more in found[1:]:
        links = links.unionByName(more)
    links = stored(links, "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
    per_class = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(components.withColumnRenamed("node", "id"), "id", "left")
                 .select(F.col("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    joined = vectors.select("vec_id", F.when(sound & F.col("vec_id").isNotNull(), F.col("embedding")).alias("vector")).join(per_class, "vector", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _link_equal_length(classes: DataFrame, n: int, least: float, sample: int, list_size: int, most_lists: int) -> DataFrame:
    share = int(min(1.0, sample / n) * (1 << 53))
    chosen = classes.where(F.shiftrightunsigned(F.xxhash64("id"), 11) < F.lit(share)).select("vector").toPandas()["vector"]
    quantiser = fit(_unit(chosen if len(chosen) else classes.select("vector").limit(1).toPandas()["vector"]),
                    max(1, min(most_lists, n // list_size)), least)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, probes = quantiser.lists(_unit(batch.column("vector").to_pandas()))
            yield batch.append_column("list", pa.array(own, pa.int32())).append_column("probes", pa.array(probes, pa.list_(pa.int32())))

    kind = classes.schema["vector"].dataType.simpleString()
    rows = stored(classes.select("id", "copies", "vector").mapInArrow(placed, f"id long, copies long, vector {kind}, list int, probes array<int>"), "lists")
    # A list with many entries or queries is compared in blocks, each by a task of its own.
    sizes = (rows.groupBy("list").agg(F.count(F.lit(1)).alias("entries"))
             .join(rows.select(F.explode("probes").alias("list")).groupBy("list").agg(F.count(F.lit(1)).alias("asked")), "list")
             .select("list", F.ceil(F.col("entries") / ENTRIES).cast("int").alias("parts"), F.ceil(F.col("asked") / QUERIES).cast("int").alias("turns")))
    sizes = F.broadcast(stored(sizes, "list-sizes"))  # at most ``most_lists`` rows
    block = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    entries = rows.join(sizes, "list").select("id", "copies", "vector", "list", block(F.col("parts")).alias("part"), every(F.col("turns")).alias("turn"))
    queries = (rows.select("id", "vector", F.explode("probes").alias("list")).join(sizes, "list")
               .select("id", "vector", "list", every(F.col("parts")).alias("part"), block(F.col("turns")).alias("turn")))
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # columns apart from those of the entries
    keys = ["list", "part", "turn"]

    def linked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return compare(left, right, quantiser, least) if len(left) and len(right) else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")

    return entries.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(linked, "id long, links long, root long")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors of the folder's embeddings and name each one's group."""
    return link_embeddings(read(spark, folder, "embeddings"))
