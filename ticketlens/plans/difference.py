"""Say which records of a dataset differ from those of a copy.

Comparing every record would shuffle both datasets although most copies are nearly equal. So the keys of a table are
cut into ranges, and each side is reduced to a count and an order-independent digest per range, which takes one scan
and next to no shuffle. Only the ranges that differ are read again and compared record by record; the ranges are
filters on the key that Parquet files sorted by it can skip by.

The summary of a dataset can be stored and compared with later copies without reading the original's equal ranges again.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.canonical_json import row_digest
from ticketlens.schemas import EXTRACT_TABLES, PRIMARY_KEYS, SCHEMAS
from ticketlens.session import run_concurrently
from ticketlens.sources.tables import read_extract

#: Ranges are the leaves of a tree with this many branches at each of its two levels.
BRANCHES = 16
_SLICES, _HEX = 4, 15


def key_ranges(rows: DataFrame, key: str, branches: int = BRANCHES) -> list[list[str]]:
    """Lower ends of about ``branches ** 2`` ranges of ``key``, in groups of ``branches``, from a sample of some twenty keys a range."""
    wanted = branches ** 2
    share = min(1.0, 20 * wanted / max(1, rows.count()))
    chosen = F.shiftrightunsigned(F.xxhash64(key), 11) < F.lit(int(share * (1 << 53)))
    keys = sorted({r[0] for r in rows.where(F.col(key).isNotNull() & chosen).select(key).collect()}, key=str.encode)
    ends = ["", *sorted(set(keys[::max(1, len(keys) // wanted)]) - {""}, key=str.encode)]
    return [ends[i:i + branches] for i in range(0, len(ends), branches)]


def _range_of(key: Column, ranges: list[list[str]]) -> Column:
    """The number of the range that ``key`` falls in: first its group, then its place there; null for a null key."""
    def reached(ends: Column) -> Column:
        return F.size(F.filter(ends, lambda end: end <= key))

    groups = F.array(*[F.lit(group) for group in ranges])
    group = reached(F.lit([group[0] for group in ranges]))
    return F.when(key.isNotNull(), (group - 1) * len(ranges[0]) + reached(F.get(groups, group - 1)) - 1)


def _digests(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``_0`` to ``_3``, numbers whose sums tell two sets of rows apart whatever their order."""
    slices = {f"_{i}": F.conv(F.substring("_digest", _HEX * i + 1, _HEX), 16, 10).cast("decimal(38,0)") for i in range(_SLICES)}
    return rows.withColumn("_digest", row_digest(rows, SCHEMAS[name].fieldNames())).withColumns(slices).drop("_digest")


def range_summary(rows: DataFrame, name: str, ranges: list[list[str]]) -> DataFrame:
    """Rows and digest of each key range of table ``name``."""
    found = _digests(rows, name).groupBy(_range_of(F.col(PRIMARY_KEYS[name]), ranges).alias("key_range"))
    return found.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.sum(f"_{i}") for i in range(_SLICES)]).alias("digest"))


def differing_ranges(original: DataFrame, copy: DataFrame) -> list[int | None]:
    """The ranges whose summaries differ; null stands for rows without a key. At most one value per range reaches the driver."""
    both = original.unionByName(copy).groupBy("key_range", "row_count", "digest").count().where("count <> 2")
    return [r[0] for r in both.select("key_range").distinct().collect()]


def within(key: str, ranges: list[list[str]], numbers: list[int | None]) -> Column:
    """Whether ``key`` falls in one of the ranges; neighbouring ranges become one condition."""
    ends = [end for group in ranges for end in group]
    found = [F.col(key).isNull()] if None in numbers else []
    left = sorted(n for n in numbers if n is not None)
    while left:
        first = last = left.pop(0)
        while left and left[0] == last + 1:
            last = left.pop(0)
        above = F.col(key) >= ends[first]
        found.append(above & (F.col(key) < ends[last + 1]) if last + 1 < len(ends) else above)
    return reduce(lambda a, b: a | b, found, F.lit(False))


def table_difference(name: str, original: DataFrame, copy: DataFrame) -> DataFrame:
    """The records of one table that differ; see ``dataset_difference``."""
    key, columns = PRIMARY_KEYS[name], SCHEMAS[name].fieldNames()
    original, copy = original.select(*columns), copy.select(*columns)
    ranges = key_ranges(original, key)
    suspect = within(key, ranges, differing_ranges(*[range_summary(side, name, ranges) for side in (original, copy)]))
    sides = [_digests(side.where(suspect), name).select(F.col(key).cast("string").alias("record_key"), F.lit(sign).alias("side"),
                                                        *[(F.col(f"_{i}") * sign).alias(f"_{i}") for i in range(_SLICES)])
             for side, sign in ((original, 1), (copy, -1))]
    records = sides[0].unionByName(sides[1]).groupBy("record_key").agg(
        F.count_if(F.col("side") == 1).alias("original_rows"), F.count_if(F.col("side") == -1).alias("copy_rows"),
        *[F.sum(f"_{i}").alias(f"_{i}") for i in range(_SLICES)])
    equal = reduce(lambda a, b: a & b, [F.col(f"_{i}") == 0 for i in range(_SLICES)]) & (F.col("original_rows") == F.col("copy_rows"))
    kind = F.when(F.col("copy_rows") == 0, "missing").when(F.col("original_rows") == 0, "surplus").otherwise("changed")
    return records.where(~equal).select(F.lit(name).alias("table_name"), "record_key", kind.alias("difference"), "original_rows", "copy_rows")


def dataset_difference(original: dict[str, DataFrame], copy: dict[str, DataFrame]) -> DataFrame:
    """Every record of the extract's tables that is missing from ``copy``, surplus in it, or changed.

    A record is all rows of a table with the same first column. It is equal if the same full rows stand equally often
    on both sides, in any order; nulls equal nulls.
    """
    found = run_concurrently([partial(table_difference, name, original[name], copy[name]) for name in EXTRACT_TABLES])
    return reduce(DataFrame.unionByName, found)


def folder_difference(spark, folder, other):
    """Compare the extract in ``folder`` with the one in ``other``."""
    return dataset_difference(read_extract(spark, folder), read_extract(spark, other))
