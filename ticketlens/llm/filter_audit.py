"""Show how text filters act together: what each removes, and what it would remove in any other order.

A document that fails several filters is removed by whichever comes first. So one pass finds every filter that a
document fails. Documents are then counted per combination of failures, of which there are few, and the counts of
every order of the filters follow from these.

The filters: A, too few words; B, too many repeated words; C, too many capitals; D, markup or table characters;
E, a copy of a document with a smaller id.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each from the lowest."""
    words = F.array_remove(F.split(text, _SPACE), "")
    fails = [F.size(words) < 100,
             100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
             F.rlike(text, F.lit("[#$%&*|]"))]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id, hash, text`` and more) for which a smaller ``doc_id`` has exactly the same text.

    Of all holders of a text only the smallest id can matter, so the other side is one row per text that stands more than
    once, combined before the shuffle. The rebalanced side lets the join split a text that very many rows share.
    """
    first = (docs.groupBy(F.col("hash").alias("_hash"), F.col("text").alias("_text"))
             .agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows").hint("rebalance"))
    return docs.join(first, (docs["hash"] == F.col("_hash")) & (docs["text"] == F.col("_text")) & (F.col("_first") < docs["doc_id"]),
                     "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per value of ``part`` and combination of failed filters: ``part, fails, documents, good, toxic``.

    ``fails`` is an array of filter letters. ``good`` and ``toxic`` count the documents that ``labels`` marks so.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    own = rows.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("bits"), F.lit(1).alias("n"))
    copied = copies(rows).select("doc_id", "part", "hash", F.lit(COPY).alias("bits"), F.lit(0).alias("n"))
    found = own.unionByName(copied).groupBy("doc_id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    fails = F.filter(F.lit(list(FILTERS)), lambda f: F.getbit(F.col("bits"), F.ascii(f) - ord(FILTERS[0])) == 1)
    return (found.join(marks, "doc_id", "left").groupBy("part", "bits")
            .agg(F.sum("n").alias("documents"), *[F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).alias(c) for c in ("good", "toxic")])
            .select("part", fails.alias("fails"), "documents", "good", "toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does at each step of every order of the filters, per value of ``part``.

    Counts documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but were removed before),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost`` (removed by it and labelled so) and ``shapley``
    (removed by its filter, summed over all orders). A null text counts as empty, a null ``part`` as an empty one. Repeated
    rows each count, and none is a copy of another with the same id; a row without id is never a copy. Documents without a
    label are neither good nor toxic. An empty table gives an empty result; other columns are not looked at.
    """
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = (failure_counts(docs, labels, part).withColumn("filter_order", F.explode(orders))
             .select("*", F.posexplode(F.split("filter_order", "")).alias("at", "filter")))
    fails = F.array_contains("fails", F.col("filter"))
    before = F.arrays_overlap("fails", F.slice(F.split("filter_order", ""), F.lit(1), F.col("at")))
    orders_led = F.lit(len(list(permutations(FILTERS)))) / F.size("fails")  # orders in which this filter is the first to remove

    def count(what: Column, when: Column) -> Column:
        return F.sum(F.when(when, what).otherwise(0)).cast("long")

    n = F.col("documents")
    return steps.groupBy("part", "filter_order", (F.col("at") + 1).cast("int").alias("step")).agg(
        count(n, ~fails & ~before).alias("kept"), count(n, fails & ~before).alias("removed"), count(n, fails & before).alias("redundant"),
        count(n, fails & (F.size("fails") == 1)).alias("unique_fails"), count(F.col("good"), fails & ~before).alias("good_lost"),
        count(F.col("toxic"), fails & ~before).alias("toxic_lost"), count(n * orders_led, fails).alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over every document of the folder, by language."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
