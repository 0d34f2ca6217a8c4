"""Keep the daily team mart up to date: a delivery replaces only the days and teams it touches.

The stored mart only grows: a refresh appends the groups it changed, and readers take each group's newest
row. A group left without tickets gets a row with the count 0, which readers leave out.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit
from ticketlens.plans.ingest import batch_hour
from ticketlens.plans.marts import team_daily_performance
from ticketlens.plans.refine import latest_ticket_versions, merge_current, silver_tickets
from ticketlens.schemas import TICKET_COLUMNS
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import read_table, stored
from ticketlens.sources.versioned import append_part, read_current, write_version

GROUP = ["activity_date", "assigned_team_id"]
VALUES = ["ticket_count", "average_resolution_minutes", "breached_ticket_count"]


def _append(spark: SparkSession, groups: DataFrame, root: str) -> None:
    append_part(spark, groups.withColumn("refreshed_at", instant_lit(datetime.now(timezone.utc))), f"{root}/daily_team_mart")


def read_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart as it stands: each day and team with its newest values."""
    newest = F.max_by(F.struct(*VALUES), "refreshed_at").alias("v")
    return read_current(spark, f"{root}/daily_team_mart").groupBy(*GROUP).agg(newest).select(*GROUP, "v.*").where("ticket_count > 0")


def build_daily_mart(spark: SparkSession, tickets: DataFrame, silver: DataFrame, root: str) -> None:
    """Store the current tickets and the mart over them under ``root``."""
    write_version(spark, merge_current(tickets, latest_ticket_versions(silver)), f"{root}/current")
    _append(spark, team_daily_performance(read_current(spark, f"{root}/current")), root)


def refresh_daily_mart(spark: SparkSession, delivery: DataFrame, root: str) -> DataFrame:
    """Apply clean ticket rows to the current tickets and the mart under ``root``; return the groups that held or hold a changed ticket.

    The mart is written before the current tickets, so a run that stops in between is made good by
    repeating it. A delivery applied before changes no ticket and writes nothing.
    """
    current = read_current(spark, f"{root}/current")
    group = [F.to_date("created_at").alias("activity_date"), "assigned_team_id"]
    old = current.select("ticket_id", F.col("updated_at").alias("_at"), F.struct(*group).alias("_group"))
    newer = F.col("_group").isNull() | F.col("_at").isNull() | (F.col("updated_at") > F.col("_at"))
    changed = stored(latest_ticket_versions(delivery).join(old, "ticket_id", "left").where(newer), "changed-tickets")
    touched = changed.where("_group is not null").select("_group.*").unionByName(changed.select(*group)).distinct()
    after = current.join(changed.select("ticket_id"), "ticket_id", "left_anti").select(*TICKET_COLUMNS).unionByName(changed.select(*TICKET_COLUMNS))
    values = team_daily_performance(after).withColumnsRenamed({g: f"_{g}" for g in GROUP})
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in GROUP]
    groups = stored(touched.join(values, same, "left").select(
        *GROUP, F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"), "average_resolution_minutes",
        F.coalesce("breached_ticket_count", F.lit(0)).cast("long").alias("breached_ticket_count")), "changed-groups")
    if not changed.isEmpty():
        _append(spark, groups, root)
        write_version(spark, after, f"{root}/current")
    return groups


def daily_mart_refresh_job(spark, folder, first_hour="20241201T00", work_dir=None):
    """Build the mart from the feed batches before ``first_hour``, then refresh it with the others as one delivery."""
    root = work_dir or new_work_dir(spark, "daily-mart")
    silver = silver_tickets(read_table(spark, folder, "ticket_feed"))
    earlier = F.coalesce(batch_hour() < first_hour, F.lit(False))
    build_daily_mart(spark, read_table(spark, folder, "tickets", file_order=True), silver.where(earlier), root)
    return refresh_daily_mart(spark, silver.where(~earlier), root)
