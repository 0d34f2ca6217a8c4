"""Purged tables, the reporting model, breach holders and status agreement against plain versions of their rules."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from helpers import data_dir
from ticketlens.plans import breach_owners, refine, retention, status_agreement
from ticketlens.sources.tables import read_table

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def _current(spark, folder):
    return refine.merge_current_tickets(read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed"))


def _ticket(table, row):
    if table != "event_landing":
        return row.ticket_id
    try:
        found = json.loads(row.payload)
    except ValueError:
        return None
    return found.get("ticket_id") if isinstance(found, dict) else None


def test_exactly_the_retention_time_is_not_expired(spark):
    rows = spark.sql("SELECT 'a' AS ticket_id, timestamp'2024-10-03 00:00:00' AS closed_at UNION ALL SELECT 'b', timestamp'2024-10-02 23:59:59.999999' "
                     "UNION ALL SELECT 'c', NULL")
    assert [r.ticket_id for r in retention.expired_tickets(rows, "2025-01-01T00:00:00Z", timedelta(days=90)).collect()] == ["b"]


@SCALES
def test_breaches_belong_to_the_team_that_held_the_ticket(spark, scale):
    folder = data_dir(scale)
    turns = defaultdict(set)
    for r in read_table(spark, folder, "ticket_routing").collect():
        if r.assigned_team_id is not None:
            turns[r.ticket_id].add((r.changed_at, r.version_no, r.assigned_team_id))
    expected = defaultdict(lambda: [0, 0, 0])
    for r in _current(spark, folder).collect():
        if r.resolution_minutes is not None and r.sla_target_hours is not None and r.resolution_minutes > r.sla_target_hours * 60:
            due = r.created_at and r.created_at + timedelta(hours=r.sla_target_hours)
            before = [t for t in turns[r.ticket_id] if due and t[0] <= due]
            holder = max(before)[2] if before else None
            expected[holder][0] += 1
            expected[r.assigned_team_id][1] += 1
            expected[r.assigned_team_id][2] += holder != r.assigned_team_id
    got = {r.team_id: [r.held_breaches, r.assigned_breaches, r.inherited_breaches] for r in breach_owners.breach_owners_job(spark, folder).collect()}
    assert got == expected and sum(n for _, _, n in got.values())


def test_sources_disagree_only_where_two_name_a_status(spark):
    current = spark.createDataFrame([("a", "Closed"), ("b", "closed"), ("c", None), ("d", "resolved"), ("e", "new")], "ticket_id string, status string")
    message = lambda ticket, n, status: (json.dumps({"ticket_id": ticket, "status": status, "sequence": n, "changed_at": "2024-08-01T00:00:00Z"}),)
    messages = spark.createDataFrame([message("a", 1, "new"), message("a", 2, "CLOSED"), message("b", 1, "new"), message("c", 1, "new"), ("{",)],
                                     "payload string").selectExpr("payload", "timestamp'2024-08-02' AS arrived_at")
    at = datetime(2024, 8, 1)
    routing = spark.createDataFrame([("a", 1, at, "closed"), ("c", 1, at, "new"), ("d", 1, at, "resolved"), ("d", 2, at, "closed"), ("d", 2, at, "closed"),
                                     ("e", 1, at, "assigned"), ("e", 2, at, None)], "ticket_id string, version_no long, changed_at timestamp, status string")
    got = sorted(map(tuple, status_agreement.status_disagreements(current, messages, routing).collect()))
    assert got == [("b", "closed", "new", None), ("d", "resolved", None, "closed")]
