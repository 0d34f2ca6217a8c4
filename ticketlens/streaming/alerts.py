"""Alerts for tickets not resolved within their SLA target, kept from the stream of status messages.

The stream keeps when each ticket was opened, at which priority, and when it was first resolved. Whether
that is an alert is decided on reading, as it depends on the time and the rules, and a late message may
withdraw one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import read_table, stream_source
from ticketlens.streaming.status import keep_per_ticket, usable_messages


def ticket_milestones(usable: DataFrame) -> DataFrame:
    """Per ticket: its earliest 'new' message (``opening``: time and priority) and its earliest resolution."""
    opening = F.struct("changed_at", F.col("priority").isNull().alias("without"), "priority")
    return usable.groupBy("ticket_id").agg(F.min(F.when(F.col("status") == "new", opening)).alias("opening"),
                                           F.min(F.when(F.col("status") == "resolved", F.col("changed_at"))).alias("resolved_at"))


def sla_alerts(milestones: DataFrame, sla_rules: DataFrame, as_of="2025-01-01T00:00:00Z") -> DataFrame:
    """Tickets resolved after their due time, or unresolved with a due time before ``as_of``."""
    targets = sla_rules.groupBy("priority").agg(F.min("target_hours").alias("hours"))
    due = F.timestamp_micros(F.unix_micros("opened_at") + F.col("hours").cast("long") * 3_600_000_000)
    alert = (F.when(F.col("resolved_at") > F.col("due_at"), "resolved_late")
             .when(F.col("resolved_at").isNull() & (F.col("due_at") < instant_lit(as_of)), "overdue"))
    return (milestones.select("ticket_id", "opening.priority", F.col("opening.changed_at").alias("opened_at"), "resolved_at")
            .join(F.broadcast(targets), "priority").withColumn("due_at", due).withColumn("alert", alert).where("alert is not null")
            .select("ticket_id", "priority", "opened_at", "due_at", "resolved_at", "alert"))


def stream_sla_alerts(spark: SparkSession, source: str, sla_rules: DataFrame, out: str, checkpoint: str,
                      as_of="2025-01-01T00:00:00Z", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available in ``source``; return the alerts as of ``as_of``."""
    kept = keep_per_ticket(spark, source, lambda m: ticket_milestones(usable_messages(m)), out, checkpoint, max_files_per_trigger)
    return sla_alerts(kept, sla_rules, as_of)


def stream_sla_alerts_job(spark, folder, work_dir=None):
    work = work_dir or new_work_dir(spark, "sla-alerts")
    return stream_sla_alerts(spark, stream_source(folder, "event_landing"), read_table(spark, folder, "sla_rules"),
                             f"{work}/milestones", f"{work}/checkpoint")
