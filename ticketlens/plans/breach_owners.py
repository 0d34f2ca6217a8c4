"""Which team held a ticket when its target ran out.

Tickets move on after a breach, so counting breaches for the team that has a ticket now blames teams for what they inherited.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.rules import is_breached
from ticketlens.operators.as_of import join_as_of
from ticketlens.plans.refine import merge_current_tickets
from ticketlens.sources.tables import read_table


def breach_owners(current: DataFrame, routing: DataFrame) -> DataFrame:
    """Per team: breaches it held when the target ran out, those assigned to it now, and those of them it did not hold.

    The holder is the last team known by then; breaches before any known team have a null one. A row with a null team
    does not end the team's turn.
    """
    due = F.col("created_at") + F.lit(timedelta(hours=1)) * F.col("sla_target_hours")
    breached = current.where(is_breached()).select("ticket_id", "assigned_team_id", due.alias("due_at"))
    turns = (routing.where("assigned_team_id IS NOT NULL").groupBy("ticket_id", "changed_at")
             .agg(F.max_by("assigned_team_id", "version_no").alias("holder")))
    held = join_as_of(breached, turns, "ticket_id", "due_at", "changed_at")
    inherited = (~F.col("holder").eqNullSafe(F.col("assigned_team_id"))).cast("long")
    count = lambda team, *n: F.struct(F.col(team).alias("team_id"), *[F.lit(x).cast("long").alias(c) for x, c in zip(n, COUNTS, strict=True)])
    return (held.select(F.inline(F.array(count("holder", 1, 0, 0), count("assigned_team_id", 0, 1, inherited))))
            .groupBy("team_id").agg(*[F.sum(c).alias(c) for c in COUNTS]))


COUNTS = ("held_breaches", "assigned_breaches", "inherited_breaches")


def breach_owners_job(spark, folder):
    current = merge_current_tickets(read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed"))
    return breach_owners(current, read_table(spark, folder, "ticket_routing"))
