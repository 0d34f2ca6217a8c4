"""Keep one row per key by an explicit preference order.

``pick_per_key`` reduces with ``min_by`` over a struct of the whole row, an
aggregate that Spark evaluates partially on the map side: each task keeps
only its best row per key before the shuffle. A key repeated millions of
times (a hot ticket id, a re-sent batch) therefore costs one row per task in
the exchange instead of all of its rows, unlike ``row_number`` over a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger than any microsecond timestamp; puts null instants last in "newest first" orders.
_FAR = 2 ** 62


def newest_first(ts: str | Column) -> Column:
    """Sort key that puts the latest instant first (and nulls last)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(-F.unix_micros(c), F.lit(_FAR))


def pick_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are smallest (lexicographically)."""
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), ranked).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])
