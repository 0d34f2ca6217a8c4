"""Mix sources to target weights by capped water-filling.

Every source asks for words in proportion to its weight. A source that would be repeated more than
``max_epochs`` times is clamped there, and what it cannot give is shared by the others in proportion
to their weights, until no source is above its clamp. With sources sorted by clamp per unit of
weight, the common level is the highest one over all splits into clamped and open sources, so one
ordered pass over the per-source totals replaces the repeated redistribution.

Each document is then taken as often as its source has whole repetitions. The remaining fraction is
drawn by a seeded hash: documents below a cut hash are taken once more, and the one at the cut gives
only its first words, so a source's total meets its target to within a word per repeated row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import WORD, read, stored

_BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    """Words of ``text`` as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column, seed: int) -> Column:
    """The seeded position of a document in its source's order of being taken: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source (``source, source_size``): its ``target`` words.

    Sources are ordered by code point, null last, and take ``weights`` in turn, repeating. The
    windows run over one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sizes.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (rank % len(weights) + 1).cast("int")))
               .withColumn("clamp", F.col("source_size") * F.lit(float(max_epochs))))
    by_clamp = Window.orderBy(F.col("clamp") / F.col("w"), F.col("source").asc_nulls_last())
    before, rest = by_clamp.rowsBetween(Window.unboundedPreceding, -1), by_clamp.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("clamp").over(before), F.lit(0.0)))
             / F.sum("w").over(rest))
    return (weighed.withColumn("level", level)
            .select("source", "source_size",
                    F.least("clamp", F.col("w") * F.max("level").over(everything)).alias("target")))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """One row per source: size, target, whole repetitions, and the cut of the fractional one.

    ``sized`` holds ``source, size, drawn`` per document. A source's rows are summed by the leading
    bits of ``drawn`` first; only the part in which the cut falls is looked at row by row, so a source
    with most of the corpus loads no single task.
    """
    part = F.shiftright("drawn", 63 - _BUCKET_BITS).alias("part")
    parts = stored(sized.groupBy("source", part).agg(F.sum("size").alias("part_size")), "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    targets = targets.withColumn("whole", whole).withColumn("left", left)
    full = F.col("left") >= F.col("source_size")
    targets = stored(targets.select("source", "source_size", "target",
                                    F.when(full, F.col("whole") + 1).otherwise(F.col("whole")).alias("whole"),
                                    F.when(full, 0).otherwise(F.col("left")).alias("left")), "mix-targets")

    def holding(rows: DataFrame, order: str, size: str, wanted: str) -> DataFrame:
        """Of each source, the row in which the running total of ``size`` passes ``wanted``; ``before`` is the total up to it."""
        running = Window.partitionBy("source").orderBy(order)
        return (rows.withColumn("before", F.sum(size).over(running) - F.col(size))
                .where((F.col("before") <= F.col(wanted)) & (F.col(wanted) < F.col("before") + F.col(size))))

    def of_source(rows: DataFrame, more: DataFrame, how: str = "inner") -> DataFrame:
        more = more.withColumnRenamed("source", "_source")
        return rows.join(more, rows["source"].eqNullSafe(more["_source"]), how).drop("_source")

    cut_part = stored(holding(of_source(parts, targets.select("source", "left")), "part", "part_size", "left")
                      .select("source", F.col("part").alias("cut_part"), (F.col("left") - F.col("before")).alias("wanted")),
                      "mix-cuts")
    near_cut = (of_source(sized.withColumn("part", part), cut_part).where("part = cut_part")
                .groupBy("source", "drawn", "wanted").agg(F.sum("size").alias("size")))
    cuts = holding(near_cut, "drawn", "size", "wanted").select(
        "source", F.col("drawn").alias("cut"), ((F.col("wanted") - F.col("before")) / F.col("size")).alias("fraction"))
    return stored(of_source(targets.drop("left"), cuts, "left"), "mix-plan")


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source, size, drawn``) plus ``source_size, target, taken``."""
    plan = plan.withColumnRenamed("source", "_source")
    more = (F.when(F.col("drawn") < F.col("cut"), F.col("size"))
            .when(F.col("drawn") == F.col("cut"), F.floor(F.col("size") * F.col("fraction"))).otherwise(0))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["_source"]))
            .withColumn("taken", (F.col("whole") * F.col("size") + more).cast("long"))
            .drop("_source", "whole", "cut", "fraction"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """How many words of each document a mix of ``share`` times the corpus takes.

    Returns ``doc_id, source, size, source_size, target, taken`` per row of ``docs``. A null source is a
    source of its own; a null or blank text has size 0 and gives nothing; repeated rows count each;
    an empty table gives an empty one. Other columns of ``docs`` are not looked at.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               draw(F.col("doc_id"), F.col("text"), seed).alias("drawn")), "mix-sizes")
    return take(sized, mixing_plan(sized, weights, share, max_epochs)).drop("drawn")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as planned, all columns kept.

    The last repetition of a document at its source's cut holds only its leading words, with the white
    space between them as it was, so that the mix meets its targets. Documents without words are in the
    mix once for every whole repetition of their source.
    """
    text = F.col("row.text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row", F.col("row.source").alias("source"), word_count(text).alias("size"), draw(F.col("row.doc_id"), text, seed).alias("drawn"))
    sized = stored(rows.select("source", "size", "drawn"), "mix-sizes")
    taken = take(rows, mixing_plan(sized, weights, share, max_epochs))
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)).cast("int")
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0)
    leading = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), rest.cast("int")), "")
    copies = F.concat(F.array_repeat(text, whole), F.when(rest > 0, F.array(leading)).otherwise(F.array().cast("array<string>")))
    out = taken.select("row", F.explode(copies).alias("copy"))
    return out.select(*[(F.col("copy") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Mix every document of the folder: ``doc_id, size, source_size, target, taken``."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
