"""The ticket version that was valid when a status message's change happened."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketlens.operators.as_of import join_as_of
from ticketlens.plans.refine import opened_versions, silver_tickets, snapshot_rows
from ticketlens.sources.tables import read_table
from ticketlens.streaming.status import usable_messages


def message_ticket_versions(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Each usable status message once, with the priority, team and status that its ticket had at ``changed_at``.

    ``versions`` has ``ticket_id, valid_from, status, priority, assigned_team_id``. A message from before its ticket's
    first version, or of an unknown ticket, has nulls there.
    """
    changes = usable_messages(messages).select("ticket_id", "sequence", "status", "changed_at").distinct()
    known = versions.select("ticket_id", "valid_from", versions["status"].alias("version_status"), "priority", "assigned_team_id")
    return join_as_of(changes, known, "ticket_id", "changed_at", "valid_from")


def message_ticket_versions_job(spark, folder):
    snapshots = snapshot_rows(read_table(spark, folder, "tickets", file_order=True), silver_tickets(read_table(spark, folder, "ticket_feed")))
    return message_ticket_versions(read_table(spark, folder, "event_landing"), opened_versions(snapshots))
