"""Whether ticket tables, status messages and routing log agree on each ticket's latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.plans.refine import merge_current_tickets
from ticketlens.sources.tables import read_table
from ticketlens.streaming.status import latest_status, usable_messages

SOURCES = ("table_status", "message_status", "routing_status")


def status_disagreements(current: DataFrame, messages: DataFrame, routing: DataFrame) -> DataFrame:
    """Tickets for which at least two sources name different latest statuses, whatever their case.

    A source without the ticket, or without a status for it, shows null and disagrees with none. Each source is first
    reduced to a row per ticket, so that one grouping brings them together.
    """
    routed = routing.groupBy("ticket_id").agg(F.max_by(F.struct("status"), F.struct("changed_at", "version_no"))["status"].alias("status"))
    told = [current, latest_status(usable_messages(messages)), routed]
    rows = [df.select("ticket_id", F.lower("status").alias(source)) for source, df in zip(SOURCES, told, strict=True)]
    both = rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)
    return (both.groupBy("ticket_id").agg(*[F.max(c).alias(c) for c in SOURCES])
            .where(F.greatest(*SOURCES) != F.least(*SOURCES)))


def source_status_reconciliation_job(spark, folder):
    current = merge_current_tickets(read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed"))
    return status_disagreements(current, read_table(spark, folder, "event_landing"), read_table(spark, folder, "ticket_routing"))
