"""Join events with the version that was valid at their time.

A plain join on the key with a condition on time compares every event of a key with every version of it. Here both
are put in one order of key and time, and each event takes the last version before it. The ordered scan splits a key
with very many rows across tasks and carries its last version on (``operators.neighbours``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.neighbours import with_max_before


def join_as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, valid_from: str) -> DataFrame:
    """``events`` plus the columns of the version of the same ``key`` with the latest ``valid_from`` up to ``event_time``.

    ``versions`` has one row per key and ``valid_from``; each is valid until the next one of its key. Every event stays,
    with nulls where no version was valid yet or where key or time is null.
    """
    payload = [c for c in versions.columns if c != key]
    version = F.struct(valid_from, *[c for c in payload if c != valid_from])  # ordered by its first field
    old = versions.where(F.col(valid_from).isNotNull() & F.col(key).isNotNull()).select(
        key, F.col(valid_from).alias("_at"), F.lit(0).alias("_event"), version.alias("_version"))
    rows = events.select(key, F.col(event_time).alias("_at"), F.lit(1).alias("_event"), F.struct(*events.columns).alias("_row"))
    scanned = with_max_before(rows.unionByName(old, allowMissingColumns=True), [key], ["_at", "_event"], "_version", "_valid")
    return scanned.where("_event = 1").select("_row.*", *[F.col("_valid")[c].alias(c) for c in payload])
