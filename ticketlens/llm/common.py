"""Helpers shared by the corpus operators: readers, stored intermediates and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.session import new_work_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Every later use then sees the same rows at the cost of a scan, also after an executor is lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges`` (longs ``a``, ``b``): the smallest node reachable.

    Alternates the large-star and small-star steps: each links a node's neighbours to the smallest
    one around, until every node points straight at its component's smallest node. A step needs only
    the minimum of a node's neighbours, a partial aggregate, so a node with very many links loads no
    single task, and the number of steps grows with the logarithm of the longest chain.
    """
    def star(e: DataFrame, large: bool) -> DataFrame:
        if large:
            around = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("n", "m").alias("m"))
        linked = around.join(low, around["a"] == low["n"])
        if large:
            moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = linked.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                                    F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        return moved.where("a <> b").distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 label)
    before = state(now)
    while before[0]:
        now = stored(star(star(now, large=True), large=False), label)
        after = state(now)
        if after == before:
            break
        before = after
    tops = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
