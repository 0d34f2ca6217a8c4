"""Number rows 1..n in a global sort order without a single-partition window.

Rows are range-partitioned on the sort key (equal keys land in one
partition), sorted within partitions and tagged with
``monotonically_increasing_id``, whose low 33 bits are the position inside
the partition. The frame is checkpointed so that both passes see the same
partitioning, each partition's row count becomes an offset (a table of one
row per partition, so broadcasting it is safe), and the global number is
offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], alias: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """``df`` plus ``alias`` = 1..n following ``order`` (ties keep an arbitrary but fixed order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND(_LOW_BITS))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(alias, F.col("_offset") + F.col("_pos") + 1)
            .drop("_mid", "_pid", "_pos", "_offset"))
