"""Trends over current tickets (the ticket table merged with the feed) and cheap feed estimates.

* ``kpi_scorecard``: monthly KPIs overall and by team, priority and channel,
  with the change against the previous calendar month;
* ``daily_backlog_trend``: tickets open at the end of every day of a date
  spine, built from +1/-1 events per ticket and a running sum over days;
* ``teams_growing_backlog``: teams whose month-end backlog rose three months
  in a row;
* ``approx_resolution_quantiles`` and ``approx_distinct_customers``:
  sketch-based estimates (quantile summaries and HyperLogLog++) whose
  aggregation buffers have a fixed size whatever the group size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit, is_breached, month_start, rate
from ticketlens.plans.ingest import classify
from ticketlens.plans.refine import latest_ticket_versions, merge_current_tickets, silver_tickets
from ticketlens.sources.tables import read_table

DIMENSIONS = ["all", "team", "priority", "channel"]


def kpi_scorecard(current: DataFrame) -> DataFrame:
    """Per creation month and dimension value: counts, rates and the change from the month before."""
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("dimension_value")),
        F.struct(F.lit("team").alias("dimension"), F.col("assigned_team_id").alias("dimension_value")),
        F.struct(F.lit("priority").alias("dimension"), F.col("priority").alias("dimension_value")),
        F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("dimension_value")),
    )
    rows = current.select(month_start("created_at").alias("month_start"), F.explode(dims).alias("_d"),
                          "resolved_at", "resolution_minutes", "sla_target_hours", "reopened_count")
    breached = F.count_if(is_breached())
    n = F.count(F.lit(1))
    agg = rows.groupBy("month_start", "_d.dimension", "_d.dimension_value").agg(
        n.alias("ticket_count"),
        F.count_if(F.col("resolved_at").isNotNull()).alias("resolved_count"),
        breached.alias("breached_count"),
        rate(breached, F.count("resolution_minutes")).alias("breach_rate"),
        rate(F.count_if(F.col("reopened_count") > 0), n).alias("reopen_rate"),
    )
    previous = agg.select(F.add_months("month_start", 1).cast("timestamp").alias("_m"),
                          F.col("dimension").alias("_dim"), F.col("dimension_value").alias("_val"),
                          F.col("ticket_count").alias("_prev"))
    joined = agg.join(previous, (agg["month_start"] == previous["_m"]) & (agg["dimension"] == previous["_dim"])
                      & agg["dimension_value"].eqNullSafe(previous["_val"]), "left")
    return joined.select("month_start", "dimension", "dimension_value", "ticket_count", "resolved_count",
                         "breached_count", "breach_rate", "reopen_rate",
                         (F.col("ticket_count") - F.coalesce("_prev", F.lit(0))).alias("volume_change"))


def daily_backlog_trend(current: DataFrame, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """Per day of [start, end]: tickets created, resolved, and open at the end of the day.

    A ticket is open at the end of day d when it was created on or before d
    and not resolved by the next midnight. Each ticket adds +1 on its
    creation date and -1 on the later of its creation and resolution dates;
    the open count is the running sum of the per-day totals (a table bounded
    by the number of calendar days), joined to a generated date spine.
    """
    created_day = F.to_date("created_at")
    resolved_day = F.to_date("resolved_at")
    events = current.select(F.explode(F.array_compact(F.array(
        F.struct(created_day.alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("c"), F.lit(0).alias("r")),
        F.when(F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull(),
               F.struct(F.greatest(created_day, resolved_day).alias("day"), F.lit(-1).alias("delta"),
                        F.lit(0).alias("c"), F.lit(0).alias("r"))),
        F.when(F.col("resolved_at").isNotNull(),
               F.struct(resolved_day.alias("day"), F.lit(0).alias("delta"), F.lit(0).alias("c"),
                        F.lit(1).alias("r"))),
    ))).alias("e")).select("e.*").filter(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"), F.sum("c").alias("created"),
                                        F.sum("r").alias("resolved"))
    # One row per calendar day with activity: a bounded table for the running sum.
    running = per_day.withColumn("open_at_end", F.sum("delta").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spine = current.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(date.fromisoformat(start)), F.lit(date.fromisoformat(end)))).alias("day"))
    # For spine days without activity, the open count is the one of the latest earlier active day.
    merged = spine.join(running, "day", "full_outer")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = merged.withColumn("_open", F.last("open_at_end", ignorenulls=True).over(w))
    return filled.join(spine, "day", "left_semi").select(
        "day", F.coalesce("created", F.lit(0)).cast("long").alias("created"),
        F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"),
        F.coalesce("_open", F.lit(0)).cast("long").alias("open_at_end"))


MONTH_ENDS = {
    "backlog_sep": "2024-10-01T00:00:00Z",
    "backlog_oct": "2024-11-01T00:00:00Z",
    "backlog_nov": "2024-12-01T00:00:00Z",
    "backlog_dec": "2025-01-01T00:00:00Z",
}


def teams_growing_backlog(current: DataFrame) -> DataFrame:
    """Per team: backlog at four month ends and whether it rose at each one."""
    def open_at(x):
        at = instant_lit(x)
        return F.count_if((F.col("created_at") < at) & (F.col("resolved_at").isNull() | (F.col("resolved_at") >= at)))

    agg = current.groupBy("assigned_team_id").agg(*[open_at(x).alias(name) for name, x in MONTH_ENDS.items()])
    return agg.withColumn("growing", (F.col("backlog_oct") > F.col("backlog_sep"))
                          & (F.col("backlog_nov") > F.col("backlog_oct"))
                          & (F.col("backlog_dec") > F.col("backlog_nov")))


def approx_resolution_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per priority: resolved tickets and approximate 50th, 90th and 99th percentile minutes.

    ``percentile_approx`` returns actual values whose rank error is at most
    n / ``accuracy``, from a fixed-size summary per group.
    """
    q = F.percentile_approx("resolution_minutes", [0.5, 0.9, 0.99], accuracy)
    return (latest.filter(F.col("resolution_minutes").isNotNull()).groupBy("priority")
            .agg(F.count(F.lit(1)).alias("resolved_tickets"), q.alias("_q"))
            .select("priority", "resolved_tickets", F.col("_q")[0].cast("int").alias("q50"),
                    F.col("_q")[1].cast("int").alias("q90"), F.col("_q")[2].cast("int").alias("q99")))


def approx_distinct_customers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month of creation: estimated distinct customers (HyperLogLog++) and exact rows."""
    accepted = classify(feed).filter(F.col("rule_name").isNull())
    return accepted.groupBy(month_start("_ts_created_at").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
        F.count(F.lit(1)).alias("feed_rows"))


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def current_tickets(spark, folder) -> DataFrame:
    return merge_current_tickets(read_table(spark, folder, "tickets", file_order=True),
                                 read_table(spark, folder, "ticket_feed"))


def kpi_scorecard_job(spark, folder):
    return kpi_scorecard(current_tickets(spark, folder))


def daily_backlog_trend_job(spark, folder):
    return daily_backlog_trend(current_tickets(spark, folder))


def teams_growing_backlog_job(spark, folder):
    return teams_growing_backlog(current_tickets(spark, folder))


def approx_resolution_quantiles_job(spark, folder):
    return approx_resolution_quantiles(latest_ticket_versions(silver_tickets(read_table(spark, folder, "ticket_feed"))))


def approx_distinct_customers_job(spark, folder):
    return approx_distinct_customers(read_table(spark, folder, "ticket_feed"))
