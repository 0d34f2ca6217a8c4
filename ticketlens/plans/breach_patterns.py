"""Which combinations of attributes breach their SLA together more often than tickets in general."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.rules import is_breached
from ticketlens.plans.trends import current_tickets
from ticketlens.sources.tables import stored

ATTRIBUTES = ("category_id", "channel", "assigned_team_id", "priority")


def breach_patterns(tickets: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, least_percent: int = 1) -> DataFrame:
    """Each pattern of fixed attribute values with ``least_percent`` of all breaches, and a breach rate above the average.

    Only resolved tickets count. They are first counted per full combination of values, so the cube over all choices of
    attributes reads that small table and not the tickets. A null value can be fixed like any other: ``attributes`` names
    what is fixed. ``lift`` is the pattern's breach rate over that of all tickets.
    """
    resolved = tickets.where(F.col("resolution_minutes").isNotNull())
    counts = stored(resolved.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_breached()).alias("b")), "breach-counts")
    total, breached = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0))).first()
    fixed = F.concat_ws("+", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in attributes])
    patterns = counts.cube(*attributes).agg(fixed.alias("attributes"), F.sum("n").alias("resolved_tickets"), F.sum("b").alias("breached_tickets"))
    rate = F.col("breached_tickets") / F.col("resolved_tickets")
    return (patterns.where(F.col("attributes") != "")
            .where((F.col("breached_tickets") > 0) & (100 * F.col("breached_tickets") >= least_percent * breached)
                   & (F.col("breached_tickets").cast("decimal(38,0)") * total > F.col("resolved_tickets").cast("decimal(38,0)") * breached))
            .select("attributes", *attributes, "resolved_tickets", "breached_tickets", rate.alias("breach_rate"),
                    (rate / F.lit(breached / max(1, total))).alias("lift")))


def breach_patterns_job(spark, folder):
    return breach_patterns(current_tickets(spark, folder))
