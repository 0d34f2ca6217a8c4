"""Neighbours and positions within ordered groups, without putting a whole group in one task.

``Window.partitionBy(key)`` sends every row of a key to one task; one key
holding a large share of the rows (a ticket whose events were delivered
millions of times) then serialises the job. Here the rows are
range-partitioned on (key, order), which cuts a hot key into consecutive
segments of bounded size. Each segment computes positions and neighbours
locally; rows at a segment edge take their neighbour from the adjacent
segment of the same key, and positions add the row counts of the key's
earlier segments. Both come from a table with one row per (segment, key).

The costs are a range shuffle, a checkpoint (so that every use sees one
fixed range partitioning, even when a stage is recomputed) and a join on
(segment, key), in exchange for no task ever holding more than one range
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranged(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    return df.repartitionByRange(n, *sort).checkpoint().withColumn("_seg", F.spark_partition_id())


def _sorted(order: list[str]):
    return [F.col(c).asc_nulls_first() for c in order]


def _join_segments(rows: DataFrame, segments: DataFrame, keys: list[str]) -> DataFrame:
    seg = segments.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(["_seg", *keys])],
                          *[c for c in segments.columns if c not in ["_seg", *keys]])
    cond = None
    for i, c in enumerate(["_seg", *keys]):
        part = rows[c].eqNullSafe(seg[f"_k{i}"])
        cond = part if cond is None else cond & part
    return rows.join(seg, cond).drop(*[f"_k{i}" for i in range(len(keys) + 1)])


def with_next(df: DataFrame, key: str, order: list[str], value: str, alias: str = "_next",
              partitions: int | None = None) -> DataFrame:
    """``df`` plus ``alias`` (``value`` of the next row of the same key) and ``<alias>_exists``.

    Rows are ordered by ``order`` ascending with nulls first; rows equal in
    key and order are interchangeable. ``<alias>_exists`` is false for the
    last row of each key.
    """
    ranged = _ranged(df, [key], order, partitions)
    local = Window.partitionBy("_seg", key).orderBy(*_sorted(order))
    rows = (ranged.withColumn("_local_next", F.lead(value).over(local))
            .withColumn("_segment_end", F.lead(F.lit(True)).over(local).isNull()))
    # Struct comparison is ascending with nulls first, as the sort above.
    first = F.min_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    segments = ranged.groupBy("_seg", key).agg(first.alias("_first"))
    by_key = Window.partitionBy(key).orderBy("_seg")
    segments = (segments.withColumn("_next_first", F.lead("_first").over(by_key))
                .withColumn("_next_exists", F.lead(F.lit(True)).over(by_key).isNotNull())
                .select("_seg", key, "_next_first", "_next_exists"))
    joined = _join_segments(rows, segments, [key])
    return joined.select(
        *df.columns,
        F.when(F.col("_segment_end"), F.col("_next_first")).otherwise(F.col("_local_next")).alias(alias),
        (~F.col("_segment_end") | F.col("_next_exists")).alias(f"{alias}_exists"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], previous: list[str],
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus, per row in (keys, order): ``_pos`` (1-based position within the key) and
    ``_prev_<c>`` for each column of ``previous`` (null on the first row of the key).

    Rows are ordered by ``order`` ascending with nulls first; rows equal in
    keys and order are interchangeable.
    """
    ranged = _ranged(df, keys, order, partitions)
    local = Window.partitionBy("_seg", *keys).orderBy(*_sorted(order))
    rows = ranged.withColumn("_local_pos", F.row_number().over(local))
    rows = rows.withColumns({f"_local_prev_{c}": F.lag(c).over(local) for c in previous})
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in previous]), F.struct(*[F.col(c) for c in order]))
    segments = ranged.groupBy("_seg", *keys).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_seg")
    segments = segments.select(
        "_seg", *keys,
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_key).alias("_prev_last"))
    joined = _join_segments(rows, segments, keys)
    at_edge = F.col("_local_pos") == 1
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local_pos")).alias("_pos"),
        *[F.when(at_edge, F.col("_prev_last")[c]).otherwise(F.col(f"_local_prev_{c}")).alias(f"_prev_{c}")
          for c in previous])


def with_max_before(df: DataFrame, keys: list[str], order: list[str], value: str, alias: str = "_max_before",
                    partitions: int | None = None) -> DataFrame:
    """``df`` plus ``alias``: the greatest ``value`` over the earlier rows of the same key (null for the first).

    Rows are ordered by ``order`` ascending with nulls first; rows equal in
    keys and order must not be relied on to see each other.
    """
    ranged = _ranged(df, keys, order, partitions)
    local = (Window.partitionBy("_seg", *keys).orderBy(*_sorted(order))
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = ranged.withColumn("_local_max", F.max(value).over(local))
    segments = ranged.groupBy("_seg", *keys).agg(F.max(value).alias("_seg_max"))
    by_key = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select("_seg", *keys, F.max("_seg_max").over(by_key).alias("_earlier_max"))
    joined = _join_segments(rows, segments, keys)
    return joined.select(*df.columns, F.greatest("_earlier_max", "_local_max").alias(alias))
