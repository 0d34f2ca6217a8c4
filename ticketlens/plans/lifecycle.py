"""Ticket lifecycle derivations: status events from milestones, lookup enrichment, defect copies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.dedup import pick_per_key
from ticketlens.operators.numbering import number_rows
from ticketlens.schemas import TICKET_COLUMNS
from ticketlens.sources.tables import FILE_ORDER, read_table

# Urgency implied by priority.
URGENCY_BY_PRIORITY = {"P1": "high", "P2": "high", "P3": "medium", "P4": "low"}
# The six fault kinds, in the order they are dealt out.
DEFECT_TYPES = [
    "missing_team", "invalid_priority", "reversed_timestamp", "duplicate_ticket_id", "unknown_category",
    "negative_duration",
]


def status_events_from_tickets(tickets: DataFrame) -> DataFrame:
    """Lifecycle events per ticket row: new, assigned, in_progress, then resolved and closed when set.

    Events are numbered 1..n in that order whatever their times, and named
    ``<ticket_id>-event-<sequence>``.
    """
    milestones = F.array_compact(F.array(
        F.struct(F.lit("new").alias("status"), F.col("created_at").alias("changed_at")),
        F.struct(F.lit("assigned").alias("status"), F.col("first_response_at").alias("changed_at")),
        F.struct(F.lit("in_progress").alias("status"), F.col("in_progress_at").alias("changed_at")),
        F.when(F.col("resolved_at").isNotNull(),
               F.struct(F.lit("resolved").alias("status"), F.col("resolved_at").alias("changed_at"))),
        F.when(F.col("closed_at").isNotNull(),
               F.struct(F.lit("closed").alias("status"), F.col("closed_at").alias("changed_at"))),
    ))
    events = tickets.select("ticket_id", F.posexplode(milestones).alias("_pos", "_e"))
    seq = (F.col("_pos") + 1).cast("int")
    return events.select(
        F.concat(F.col("ticket_id"), F.lit("-event-"), seq.cast("string")).alias("status_event_id"),
        "ticket_id", F.col("_e.status").alias("status"), F.col("_e.changed_at").alias("changed_at"),
        seq.alias("sequence"))


def enrich_tickets(tickets: DataFrame, sla_rules: DataFrame, customers: DataFrame,
                   subcategories: DataFrame) -> DataFrame:
    """Re-derive SLA target, urgency, the customer's unit and region, and a description.

    Lookups with a repeated key use their first row in file order (inputs
    need ``_file_order``). The two fixed lookups are broadcast; customers
    grow with the data and are joined after a per-key reduction.
    """
    rules = pick_per_key(sla_rules.select("priority", "target_hours", FILE_ORDER), ["priority"], [F.col(FILE_ORDER)])
    cust = pick_per_key(customers.select("customer_id", "customer_name", "business_unit", "region", FILE_ORDER),
                        ["customer_id"], [F.col(FILE_ORDER)]).hint("rebalance")  # lets a skewed join split its largest customer
    subs = pick_per_key(subcategories.select("subcategory_id", "subcategory_name", FILE_ORDER),
                        ["subcategory_id"], [F.col(FILE_ORDER)])
    urgency = F.create_map(*[F.lit(x) for kv in URGENCY_BY_PRIORITY.items() for x in kv])[F.col("priority")]
    t = (tickets.select("ticket_id", "priority", "customer_id", "subcategory_id")
         .join(F.broadcast(rules.select("priority", "target_hours")), "priority", "left")
         .join(cust.select("customer_id", "customer_name", F.col("business_unit").alias("_unit"),
                           F.col("region").alias("_region")), "customer_id", "left")
         .join(F.broadcast(subs.select("subcategory_id", "subcategory_name")), "subcategory_id", "left"))
    return t.select(
        "ticket_id", F.col("target_hours").cast("int").alias("sla_target_hours"), urgency.alias("urgency"),
        F.col("_unit").alias("business_unit"), F.col("_region").alias("region"),
        F.concat(F.col("subcategory_name"), F.lit(" reported by "), F.col("customer_name")).alias("short_description"))


def defect_sample_filter(rate: float) -> F.Column:
    """Deterministic key-hash sample of about ``rate`` of the rows (xxhash64 of ticket_id)."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.coalesce(F.col("ticket_id"), F.lit(""))), F.lit(buckets)) < F.lit(int(round(rate * buckets)))


def inject_ticket_defects(tickets: DataFrame, rate: float = 0.05) -> DataFrame:
    """Invalid copies of a deterministic sample of tickets, one of six faults each.

    The sample is a hash of ``ticket_id`` (about ``rate`` of the rows, at
    least one); sorted by ticket_id, the copies are dealt the faults in turn.
    The sort is a distributed global numbering, never a single-task window.
    """
    sample = tickets.filter(defect_sample_filter(rate))
    smallest = tickets.agg(F.min("ticket_id")).first()[0]
    if not sample.limit(1).count():
        # An empty hash sample still yields one defect row: the smallest ticket.
        sample = tickets.filter(F.col("ticket_id") == F.lit(smallest)).limit(1)
    numbered = number_rows(sample, [F.col("ticket_id"), F.col("updated_at"), F.col("created_at")], "_n")
    kind = F.element_at(F.array(*[F.lit(d) for d in DEFECT_TYPES]),
                        (F.pmod(F.col("_n") - 1, F.lit(len(DEFECT_TYPES))) + 1).cast("int"))
    d = numbered.withColumn("defect_type", kind)

    def is_(name: str) -> F.Column:
        return F.col("defect_type") == name

    changed = {
        "assigned_team_id": F.when(is_("missing_team"), F.lit(None).cast("string")).otherwise(F.col("assigned_team_id")),
        "priority": F.when(is_("invalid_priority"), F.lit("P0")).otherwise(F.col("priority")),
        "resolved_at": F.when(is_("reversed_timestamp"), F.col("created_at") - F.expr("INTERVAL 1 MINUTE"))
        .otherwise(F.col("resolved_at")),
        "ticket_id": F.when(is_("duplicate_ticket_id"), F.lit(smallest)).otherwise(F.col("ticket_id")),
        "category_id": F.when(is_("unknown_category"), F.lit("cat-unknown")).otherwise(F.col("category_id")),
        "resolution_minutes": F.when(is_("negative_duration"), F.lit(-1)).otherwise(F.col("resolution_minutes")),
    }
    return d.select(*[changed.get(c, F.col(c)).alias(c) for c in TICKET_COLUMNS], "defect_type")


def expected_defect_count(n: int, rate: float) -> int:
    return max(1, round(n * rate))


def defect_count_tolerance(n: int, rate: float) -> float:
    return 3 * math.sqrt(n * rate) + 1


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def status_events_from_tickets_job(spark, folder):
    return status_events_from_tickets(read_table(spark, folder, "tickets"))


def enrich_tickets_job(spark, folder):
    return enrich_tickets(read_table(spark, folder, "tickets"),
                          read_table(spark, folder, "sla_rules", file_order=True),
                          read_table(spark, folder, "customers", file_order=True),
                          read_table(spark, folder, "subcategories", file_order=True))


def inject_ticket_defects_job(spark, folder, rate=0.05):
    return inject_ticket_defects(read_table(spark, folder, "tickets"), rate)


STATUS_EVENTS_FROM_TICKETS_SQL = """
SELECT ticket_id || '-event-' || CAST(sequence AS VARCHAR) AS status_event_id, ticket_id, status, changed_at,
       sequence::INTEGER AS sequence
FROM (
  SELECT ticket_id, 'new' AS status, created_at AS changed_at, 1 AS sequence FROM tickets
  UNION ALL SELECT ticket_id, 'assigned', first_response_at, 2 FROM tickets
  UNION ALL SELECT ticket_id, 'in_progress', in_progress_at, 3 FROM tickets
  UNION ALL SELECT ticket_id, 'resolved', resolved_at, 4 FROM tickets WHERE resolved_at IS NOT NULL
  UNION ALL SELECT ticket_id, 'closed', closed_at, CASE WHEN resolved_at IS NULL THEN 4 ELSE 5 END FROM tickets
  WHERE closed_at IS NOT NULL)
"""
