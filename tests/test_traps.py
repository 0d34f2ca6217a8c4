"""Semantic rules that are easy to get wrong, each on a few literal rows."""

from datetime import datetime

import pytest

from ticketlens.plans import analytics, marts
from ticketlens.schemas import TICKETS, TICKET_STATUS_HISTORY


def ticket(tid, created, status="closed", priority="P2", target=8, minutes=None, team="tm1", score=None,
           reopened=0, escalated=0, resolved=None):
    row = {f.name: None for f in TICKETS.fields}
    row.update(ticket_id=tid, created_at=created, updated_at=created, first_response_at=created,
               in_progress_at=created, status=status, priority=priority, sla_target_hours=target,
               resolution_minutes=minutes, assigned_team_id=team, satisfaction_score=score,
               reopened_count=reopened, escalation_count=escalated, resolved_at=resolved,
               subcategory_id="s1", category_id="c1")
    return tuple(row[f.name] for f in TICKETS.fields)


@pytest.fixture()
def tickets(spark):
    d = datetime
    rows = [
        ticket("a", d(2024, 1, 5), minutes=480, target=8),            # exactly on target: not breached
        ticket("b", d(2024, 1, 6), minutes=481, target=8),            # breached
        ticket("c", d(2024, 1, 7), status="in_progress", minutes=None, target=4),  # open, never breached
        ticket("d", d(2024, 3, 1), status="new", priority="P3"),      # March: open
        ticket("e", d(2024, 3, 1), status="resolved", minutes=10, team="tm2", score=4, resolved=d(2024, 3, 1)),
        ticket("e", d(2024, 3, 1), status="resolved", minutes=10, team="tm2", score=4, resolved=d(2024, 3, 1)),
        ticket("f", d(2024, 5, 2), status=None, priority=None),       # null status is not open
    ]
    return spark.createDataFrame(rows, TICKETS)


def test_two_breach_rates(tickets):
    kpi = analytics.ticket_kpis(tickets).first()
    assert kpi["breached_tickets"] == 1
    assert kpi["sla_breach_rate"] == pytest.approx(1 / 4)      # over tickets with a duration
    mart = {r["priority"]: r for r in marts.sla_analysis_mart(tickets).collect()}
    assert mart["P2"]["sla_breach_rate"] == pytest.approx(1 / 5)  # over all tickets of the priority
    assert kpi["total_tickets"] == 7 and kpi["current_backlog"] == 2


def test_open_tickets_never_breach(tickets):
    flags = {r["ticket_id"]: r["is_sla_breached"] for r in marts.ticket_sla_model(tickets).collect()}
    assert flags["a"] is False and flags["b"] is True and flags["c"] is None


def test_daily_mart_is_a_mean_of_team_means(spark):
    d = datetime(2024, 1, 1)
    df = spark.createDataFrame([ticket("a", d, minutes=10, team="x"), ticket("b", d, minutes=30, team="x"),
                                ticket("c", d, minutes=100, team="y")], TICKETS)
    row = marts.daily_operations(df).first()
    assert row["average_resolution_minutes"] == pytest.approx((20 + 100) / 2)
    assert row["ticket_count"] == 3


def test_backlog_by_creation_month_keeps_zero_months(tickets):
    rows = {r["month_start"].month: (r["backlog"], r["backlog_change"]) for r in
            analytics.monthly_backlog_change(tickets).collect()}
    assert rows == {1: (1, None), 3: (1, 0), 5: (0, -1)}


def test_running_count_ties_share_one_count(tickets):
    rows = sorted(analytics.running_ticket_count(tickets).collect(), key=lambda r: r["ticket_order"])
    assert [r["ticket_order"] for r in rows] == list(range(1, 8))
    march = [r["running_tickets"] for r in rows if r["created_at"] == datetime(2024, 3, 1)]
    assert march == [6, 6, 6]


def test_time_in_status_runs_to_as_of_even_when_closed(spark):
    d = datetime
    events = spark.createDataFrame([
        ("e1", "t", "new", d(2023, 9, 30, 0, 0), 1), ("e2", "t", "closed", d(2023, 9, 30, 12, 0), 2),
        ("e3", "u", "new", None, 1),
    ], TICKET_STATUS_HISTORY)
    got = {(r["ticket_id"], r["sequence"]): r["time_in_status_seconds"] for r in
           analytics.time_in_status(events).collect()}
    assert got == {("t", 1): 12 * 3600.0, ("t", 2): 12 * 3600.0, ("u", 1): None}


def test_team_rank_puts_null_means_last(tickets):
    ranks = {r["assigned_team_id"]: (r["average_satisfaction"], r["team_rank"]) for r in
             analytics.team_satisfaction_rank(tickets).collect()}
    assert ranks["tm2"] == (4.0, 1) and ranks["tm1"] == (None, 2)


def test_time_in_status_splits_a_hot_ticket(spark):
    from pyspark.sql import functions as F
    from ticketlens.operators.neighbours import with_next
    # Made-up history: one ticket holds most events, spread over many range partitions.
    hot = spark.range(0, 5000).select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("status_event_id"), F.lit("hot").alias("ticket_id"),
        F.lit("in_progress").alias("status"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60).alias("changed_at"),
        (F.col("id") + 1).cast("int").alias("sequence"))
    cold = spark.createDataFrame([("c1", "cold", "new", datetime(2023, 9, 1), 1)], TICKET_STATUS_HISTORY)
    events = hot.unionByName(cold)
    got = with_next(events, "ticket_id", ["sequence", "changed_at", "status_event_id"], "changed_at",
                    partitions=16).collect()
    by_seq = {(r["ticket_id"], r["sequence"]): r for r in got}
    assert len(got) == 5001
    assert all(by_seq[("hot", s)]["_next"] == by_seq[("hot", s + 1)]["changed_at"] for s in range(1, 5000))
    assert by_seq[("hot", 5000)]["_next_exists"] is False and by_seq[("cold", 1)]["_next_exists"] is False
    seconds = {r["sequence"]: r["time_in_status_seconds"] for r in analytics.time_in_status(events).collect()
               if r["ticket_id"] == "hot"}
    assert all(seconds[s] == 60.0 for s in range(1, 5000))
