"""Declared schemas of the ticket tables. Files are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampType()

# The 29 ticket columns, in table order.
TICKET_COLUMNS = [
    "ticket_id", "ticket_type", "created_at", "updated_at", "first_response_at",
    "in_progress_at", "resolved_at", "closed_at", "priority", "impact", "urgency",
    "category_id", "subcategory_id", "assigned_team_id", "assigned_agent_id",
    "customer_id", "business_unit", "region", "channel", "status",
    "sla_target_hours", "first_response_minutes", "resolution_minutes",
    "reopened_count", "escalation_count", "satisfaction_score",
    "short_description", "source_system", "generated_batch_id",
]
# Milestone columns in table order; the first four are required, the last two nullable.
TIMESTAMP_COLUMNS = [
    "created_at", "updated_at", "first_response_at", "in_progress_at", "resolved_at", "closed_at",
]
REQUIRED_TIMESTAMPS = TIMESTAMP_COLUMNS[:4]
INTEGER_COLUMNS = [
    "sla_target_hours", "first_response_minutes", "resolution_minutes",
    "reopened_count", "escalation_count", "satisfaction_score",
]


def _ticket_fields(ts_type, int_type) -> list[StructField]:
    fields = []
    for name in TICKET_COLUMNS:
        if name in TIMESTAMP_COLUMNS:
            fields.append(StructField(name, ts_type))
        elif name in INTEGER_COLUMNS:
            fields.append(StructField(name, int_type))
        else:
            fields.append(StructField(name, S))
    return fields


TEAMS = StructType([StructField("team_id", S), StructField("team_name", S), StructField("region", S)])
AGENTS = StructType([StructField("agent_id", S), StructField("agent_name", S), StructField("team_id", S)])
CUSTOMERS = StructType([
    StructField("customer_id", S), StructField("customer_name", S),
    StructField("business_unit", S), StructField("region", S),
])
CATEGORIES = StructType([StructField("category_id", S), StructField("category_name", S)])
SUBCATEGORIES = StructType([
    StructField("subcategory_id", S), StructField("subcategory_name", S), StructField("category_id", S),
])
SLA_RULES = StructType([StructField("sla_rule_id", S), StructField("priority", S), StructField("target_hours", I)])
TICKETS = StructType(_ticket_fields(TS, I))
TICKET_STATUS_HISTORY = StructType([
    StructField("status_event_id", S), StructField("ticket_id", S), StructField("status", S),
    StructField("changed_at", TS), StructField("sequence", I),
])
# Raw feed rows: times as delivered text, integers as long.
TICKET_FEED = StructType(
    [StructField("batch_id", S), StructField("line_no", L)] + _ticket_fields(S, L)
)
EVENT_LANDING = StructType([StructField("payload", S), StructField("arrived_at", TS)])
TICKET_ROUTING = StructType([
    StructField("ticket_id", S), StructField("version_no", L), StructField("changed_at", TS), StructField("status", S),
    StructField("assigned_team_id", S),
])

SCHEMAS: dict[str, StructType] = {
    "teams": TEAMS,
    "agents": AGENTS,
    "customers": CUSTOMERS,
    "categories": CATEGORIES,
    "subcategories": SUBCATEGORIES,
    "sla_rules": SLA_RULES,
    "tickets": TICKETS,
    "ticket_status_history": TICKET_STATUS_HISTORY,
    "ticket_feed": TICKET_FEED,
    "event_landing": EVENT_LANDING,
    "ticket_routing": TICKET_ROUTING,
}

# The eight tables of an extract, parents before children.
EXTRACT_TABLES = [
    "teams", "agents", "customers", "categories", "subcategories", "sla_rules",
    "tickets", "ticket_status_history",
]
LOOKUP_TABLES = EXTRACT_TABLES[:6]
# Each extract table's primary key is its first column.
PRIMARY_KEYS = {name: SCHEMAS[name].fieldNames()[0] for name in EXTRACT_TABLES}

PRIORITIES = ["P1", "P2", "P3", "P4"]
STATUSES = ["new", "assigned", "in_progress", "resolved", "closed"]
