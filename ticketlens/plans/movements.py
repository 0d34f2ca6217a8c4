"""How tickets move: between teams, in and out of queues, from value to value, and back as repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit
from ticketlens.operators.dedup import pick_per_key
from ticketlens.operators.neighbours import with_previous
from ticketlens.plans.ingest import batch_hour
from ticketlens.plans.refine import merge_current_tickets, silver_tickets
from ticketlens.sources.tables import read_table

#: Statuses in which a ticket waits in no team's queue.
DONE = ("resolved", "closed")

AUDITED_COLUMNS = ["priority", "status", "assigned_team_id", "assigned_agent_id", "sla_target_hours", "escalation_count",
                   "reopened_count", "satisfaction_score"]


def _versions():
    return Window.partitionBy("ticket_id").orderBy("changed_at", "version_no")


def _waiting() -> Column:
    return ~F.coalesce(F.col("status").isin(*DONE), F.lit(False))


def _team_versions(routing: DataFrame) -> DataFrame:
    """Distinct versions with the team in charge: an unknown team is the one before; none before the first known one.

    Repeated deliveries are merged first, so a window holds only a ticket's own history.
    """
    teams = F.last("assigned_team_id", ignorenulls=True).over(_versions())
    return routing.distinct().withColumn("assigned_team_id", teams).where("assigned_team_id IS NOT NULL")


def ticket_reassignments(routing: DataFrame, as_of="2025-01-01T00:00:00Z") -> DataFrame:
    """Per ticket and team it had: the ticket's team changes and the seconds it was open with that team."""
    end = F.coalesce(F.lead("changed_at").over(_versions()), instant_lit(as_of))
    stays = _team_versions(routing.where(F.col("changed_at") < instant_lit(as_of))).select(
        "ticket_id", "assigned_team_id",
        F.when(_waiting(), (F.unix_micros(end) - F.unix_micros("changed_at")) / 1e6).otherwise(0.0).alias("seconds"),
        F.coalesce(F.col("assigned_team_id") != F.lag("assigned_team_id").over(_versions()), F.lit(False)).cast("long").alias("moved"))
    per_team = stays.groupBy("ticket_id", "assigned_team_id").agg(F.sum("seconds").alias("seconds_in_team"), F.sum("moved").alias("moved"))
    return per_team.select("ticket_id", "assigned_team_id", F.sum("moved").over(Window.partitionBy("ticket_id")).alias("team_changes"),
                           "seconds_in_team")


TICKET_REASSIGNMENTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM ticket_routing WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
f AS (SELECT ticket_id, changed_at, version_no, status, last_value(assigned_team_id IGNORE NULLS) OVER w AS team FROM v
      WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, version_no)),
s AS (SELECT ticket_id, team, coalesce(team <> lag(team) OVER w, false) AS moved,
             CASE WHEN status IN ('resolved', 'closed') THEN 0
                  ELSE epoch_us(coalesce(lead(changed_at) OVER w, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(changed_at) END AS us
      FROM f WHERE team IS NOT NULL WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, version_no))
SELECT ticket_id, team AS assigned_team_id, (sum(count(*) FILTER (moved)) OVER (PARTITION BY ticket_id))::BIGINT AS team_changes,
       sum(us) / 1e6 AS seconds_in_team
FROM s GROUP BY ticket_id, team
"""


def backlog_flow_by_team(routing: DataFrame) -> DataFrame:
    """Per team and UTC day with a move: tickets that entered and left the team's queue, and the queue at the day's end."""
    queued = _team_versions(routing).withColumn("queue", F.when(_waiting(), F.col("assigned_team_id")))
    moves = queued.withColumn("before", F.lag("queue").over(_versions())).where(~F.col("queue").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.col("queue").alias("team"), F.lit(1).alias("entered"), F.lit(0).alias("gone")),
                    F.struct(F.col("before").alias("team"), F.lit(0).alias("entered"), F.lit(1).alias("gone")))
    daily = (moves.select(F.to_date("changed_at").alias("day"), F.explode(sides).alias("m")).where("m.team IS NOT NULL")
             .groupBy(F.col("m.team").alias("assigned_team_id"), "day")
             .agg(F.sum("m.entered").alias("entered_tickets"), F.sum("m.gone").alias("left_tickets")))
    so_far = Window.partitionBy("assigned_team_id").orderBy("day")  # one row per day
    return daily.withColumn("queue_at_end", F.sum(F.col("entered_tickets") - F.col("left_tickets")).over(so_far))


BACKLOG_FLOW_BY_TEAM_SQL = """
WITH f AS (SELECT ticket_id, changed_at, version_no, status, last_value(assigned_team_id IGNORE NULLS) OVER w AS team
           FROM (SELECT DISTINCT * FROM ticket_routing)
           WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at NULLS FIRST, version_no NULLS FIRST)),
q AS (SELECT *, CASE WHEN status IN ('resolved', 'closed') THEN NULL ELSE team END AS queue FROM f WHERE team IS NOT NULL),
m AS (SELECT queue, lag(queue) OVER (PARTITION BY ticket_id ORDER BY changed_at NULLS FIRST, version_no NULLS FIRST) AS before,
             changed_at::DATE AS day FROM q),
s AS (SELECT queue AS team, day, 1 AS entered, 0 AS gone FROM m WHERE queue IS DISTINCT FROM before
      UNION ALL SELECT before, day, 0, 1 FROM m WHERE queue IS DISTINCT FROM before),
d AS (SELECT team, day, sum(entered) AS entered, sum(gone) AS gone FROM s WHERE team IS NOT NULL GROUP BY team, day)
SELECT team AS assigned_team_id, day, entered::BIGINT AS entered_tickets, gone::BIGINT AS left_tickets,
       (sum(entered - gone) OVER (PARTITION BY team ORDER BY day NULLS FIRST))::BIGINT AS queue_at_end
FROM d
"""


def handoff_routes(routing: DataFrame) -> DataFrame:
    """The routes that tickets take from team to team until they are first resolved: how many take each, and how long.

    Teams that take over are found by an ordered scan that splits a ticket with very many versions across tasks; only
    those takeovers, not all versions, meet to form the ticket's route. An unknown team is the one before.
    """
    at = F.struct("changed_at", "version_no")
    solved = F.min(F.when(F.col("status") == "resolved", at))
    times = (routing.groupBy("ticket_id").agg(solved.alias("_solved"), F.min("changed_at").alias("_start"))
             .where("_solved IS NOT NULL").select(F.col("ticket_id").alias("_id"), "_solved", "_start").hint("rebalance"))
    known = (routing.where("assigned_team_id IS NOT NULL").select("ticket_id", "changed_at", "version_no", "assigned_team_id")
             .join(times, (F.col("ticket_id") == F.col("_id")) & (at <= F.col("_solved"))))
    scanned = with_previous(known, ["ticket_id"], ["changed_at", "version_no"], ["assigned_team_id"])
    takeovers = scanned.where(~F.col("assigned_team_id").eqNullSafe(F.col("_prev_assigned_team_id")))
    stops = F.sort_array(F.collect_list(F.struct("changed_at", "version_no", "assigned_team_id")))
    routes = takeovers.groupBy("ticket_id").agg(
        F.transform(stops, lambda s: s["assigned_team_id"]).alias("teams"),
        F.max((F.unix_micros("_solved.changed_at") - F.unix_micros("_start")) / 3.6e9).alias("hours"))
    return routes.groupBy(F.array_join("teams", " > ").alias("route")).agg(
        F.max(F.size("teams") - 1).alias("team_changes"), F.count(F.lit(1)).alias("ticket_count"), F.avg("hours").alias("average_hours"),
        F.max("hours").alias("longest_hours"))


HANDOFF_ROUTES_SQL = """
WITH v AS (SELECT DISTINCT * FROM ticket_routing),
n AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, version_no) AS pos,
             min(changed_at) OVER (PARTITION BY ticket_id) AS began FROM v),
r AS (SELECT ticket_id, min(pos) AS last, min(changed_at) AS ended FROM n WHERE status = 'resolved' GROUP BY ticket_id),
k AS (SELECT n.*, r.ended, lag(assigned_team_id) OVER (PARTITION BY n.ticket_id ORDER BY pos) AS before
      FROM n JOIN r ON n.ticket_id = r.ticket_id AND pos <= last WHERE assigned_team_id IS NOT NULL),
t AS (SELECT ticket_id, string_agg(assigned_team_id, ' > ' ORDER BY pos) AS route, count(*) - 1 AS changes,
             (epoch_us(any_value(ended)) - epoch_us(any_value(began))) / 3.6e9 AS hours
      FROM k WHERE assigned_team_id IS DISTINCT FROM before GROUP BY ticket_id)
SELECT route, max(changes)::INT AS team_changes, count(*) AS ticket_count, avg(hours) AS average_hours, max(hours) AS longest_hours
FROM t GROUP BY route
"""


def ticket_change_log(silver: DataFrame) -> DataFrame:
    """Audit trail of clean ticket versions: one row per version and audited field that differs from the version before.

    Versions follow ``updated_at``; of those at the same instant the first delivered counts. Spaces around
    a value are ignored. A ticket's first version gives no rows.
    """
    values = F.array(*[F.struct(F.lit(c).alias("field_name"), F.trim(F.col(c).cast("string")).alias("value")) for c in AUDITED_COLUMNS])
    versions = pick_per_key(silver.select("ticket_id", "updated_at", "batch_id", "line_no", values.alias("values")),
                            ["ticket_id", "updated_at"], [batch_hour(), F.col("batch_id"), F.col("line_no")])
    before = F.lag("values").over(Window.partitionBy("ticket_id").orderBy("updated_at"))
    pairs = F.zip_with("values", "before", lambda new, old: F.struct(
        new["field_name"].alias("field_name"), old["value"].alias("old_value"), new["value"].alias("new_value")))
    return (versions.withColumn("before", before).where("before IS NOT NULL")
            .select("ticket_id", F.col("updated_at").alias("changed_at"), F.explode(pairs).alias("change"))
            .select("ticket_id", "changed_at", "change.*").where("NOT (old_value <=> new_value)"))


def repeat_incidents(current: DataFrame, days: int = 30) -> DataFrame:
    """Per category and subcategory: incidents, and those that repeat one of the same customer and subcategory within ``days``.

    The nearest earlier incident decides. It comes from an ordered scan that splits a customer with very many incidents.
    """
    incidents = current.where("ticket_type = 'incident' AND created_at IS NOT NULL").select(
        "ticket_id", "created_at", "customer_id", "category_id", "subcategory_id")
    ordered = with_previous(incidents, ["customer_id", "subcategory_id"], ["created_at", "ticket_id"], ["created_at"])
    near = F.unix_micros("created_at") - F.unix_micros("_prev_created_at") <= days * 86_400_000_000
    repeat = F.coalesce(near & F.col("customer_id").isNotNull() & F.col("subcategory_id").isNotNull(), F.lit(False))
    return (ordered.withColumn("_repeat", repeat).groupBy("category_id", "subcategory_id")
            .agg(F.count(F.lit(1)).alias("incident_count"), F.sum(F.col("_repeat").cast("long")).alias("repeat_count"),
                 F.avg(F.col("_repeat").cast("double")).alias("repeat_share"),
                 F.count_distinct(F.when(F.col("_repeat"), F.col("customer_id"))).alias("repeating_customers")))


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def ticket_reassignments_job(spark, folder, as_of="2025-01-01T00:00:00Z"):
    return ticket_reassignments(read_table(spark, folder, "ticket_routing"), as_of)


def backlog_flow_by_team_job(spark, folder):
    return backlog_flow_by_team(read_table(spark, folder, "ticket_routing"))


def ticket_change_log_job(spark, folder):
    return ticket_change_log(silver_tickets(read_table(spark, folder, "ticket_feed")))


def repeat_incidents_job(spark, folder):
    return repeat_incidents(merge_current_tickets(read_table(spark, folder, "tickets", file_order=True),
                                                  read_table(spark, folder, "ticket_feed")))


def handoff_routes_job(spark, folder):
    return handoff_routes(read_table(spark, folder, "ticket_routing"))
