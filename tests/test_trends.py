"""Trends over current tickets, sketch estimates, lifecycle derivations and the breach model."""

import math
from datetime import date, datetime, timedelta

import pytest

import bruteforce as bf
from helpers import data_dir
from ticketlens.plans import lifecycle, refine, risk, trends
from ticketlens.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def current(spark):
    folder = data_dir("sf0.01")
    return trends.current_tickets(spark, folder).cache()


def test_daily_backlog_matches_interval_counting(current):
    rows = current.select("created_at", "resolved_at").collect()
    got = {r["day"]: r for r in trends.daily_backlog_trend(current).collect()}
    assert len(got) == 731
    for day in [date(2023, 1, 1), date(2023, 6, 15), date(2024, 2, 29), date(2024, 12, 31)]:
        midnight = datetime.combine(day + timedelta(days=1), datetime.min.time())
        open_at_end = sum(1 for r in rows if r["created_at"] < midnight
                          and (r["resolved_at"] is None or r["resolved_at"] >= midnight))
        assert got[day]["open_at_end"] == open_at_end
        assert got[day]["created"] == sum(1 for r in rows if r["created_at"].date() == day)
        assert got[day]["resolved"] == sum(1 for r in rows if r["resolved_at"] and r["resolved_at"].date() == day)


def test_growing_backlog_matches_counting(current):
    rows = current.select("assigned_team_id", "created_at", "resolved_at").collect()
    got = {r["assigned_team_id"]: r for r in trends.teams_growing_backlog(current).collect()}
    ends = [datetime(2024, 10, 1), datetime(2024, 11, 1), datetime(2024, 12, 1), datetime(2025, 1, 1)]
    for team, r in got.items():
        counts = [sum(1 for x in rows if x["assigned_team_id"] == team and x["created_at"] < e
                      and (x["resolved_at"] is None or x["resolved_at"] >= e)) for e in ends]
        assert [r["backlog_sep"], r["backlog_oct"], r["backlog_nov"], r["backlog_dec"]] == counts
        assert r["growing"] == (counts[0] < counts[1] < counts[2] < counts[3])


def test_scorecard_volume_change_against_previous_month(current):
    rows = trends.kpi_scorecard(current).collect()
    table = {(r["month_start"], r["dimension"], r["dimension_value"]): r for r in rows}
    for (month, dim, value), r in table.items():
        prev_month = (month.replace(day=1) - timedelta(days=1)).replace(day=1)
        prev = table.get((prev_month, dim, value))
        assert r["volume_change"] == r["ticket_count"] - (prev["ticket_count"] if prev else 0)
    alls = [r for r in rows if r["dimension"] == "all"]
    assert sum(r["ticket_count"] for r in alls) == current.count()


def test_quantile_and_distinct_estimates_stay_in_bounds(spark):
    folder = data_dir("sf0.01")
    feed = read_table(spark, folder, "ticket_feed")
    latest = refine.latest_ticket_versions(refine.silver_tickets(feed))
    values = {}
    for r in latest.select("priority", "resolution_minutes").collect():
        if r["resolution_minutes"] is not None:
            values.setdefault(r["priority"], []).append(r["resolution_minutes"])
    for r in trends.approx_resolution_quantiles(latest).collect():
        v = sorted(values[r["priority"]])
        n = len(v)
        assert r["resolved_tickets"] == n
        for p, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    exact = {}
    for r in bf.rows(table_path(folder, "ticket_feed")):
        rule, _, parsed = bf.classify_row(r)
        if rule is None:
            month = parsed["created_at"].replace(day=1, hour=0, minute=0, second=0, microsecond=0, tzinfo=None)
            exact.setdefault(month, [set(), 0])
            exact[month][1] += 1
            if r["customer_id"] is not None:
                exact[month][0].add(r["customer_id"])
    for r in trends.approx_distinct_customers(feed).collect():
        customers, n = exact[r["month_start"]]
        assert r["feed_rows"] == n
        assert abs(r["distinct_customers"] - len(customers)) <= 0.05 * len(customers)


def test_status_events_and_enrichment(spark, sample_dir):
    tickets = read_table(spark, sample_dir, "tickets")
    events = lifecycle.status_events_from_tickets(tickets).collect()
    expected = 0
    for r in bf.rows(table_path(sample_dir, "tickets")):
        expected += 3 + (r["resolved_at"] is not None) + (r["closed_at"] is not None)
    assert len(events) == expected
    first_rules, first_cust, first_sub = {}, {}, {}
    for r in bf.rows(table_path(sample_dir, "sla_rules")):
        first_rules.setdefault(r["priority"], r["target_hours"])
    for r in bf.rows(table_path(sample_dir, "customers")):
        first_cust.setdefault(r["customer_id"], r)
    for r in bf.rows(table_path(sample_dir, "subcategories")):
        first_sub.setdefault(r["subcategory_id"], r["subcategory_name"])
    got = lifecycle.enrich_tickets_job(spark, sample_dir).collect()
    urgency = {"P1": "high", "P2": "high", "P3": "medium", "P4": "low"}
    for g, r in zip(sorted(got, key=lambda x: x["ticket_id"]),
                    sorted(bf.rows(table_path(sample_dir, "tickets")), key=lambda x: x["ticket_id"])):
        cust = first_cust.get(r["customer_id"])
        sub = first_sub.get(r["subcategory_id"])
        assert g["sla_target_hours"] == first_rules.get(r["priority"])
        assert g["urgency"] == urgency.get(r["priority"])
        assert g["region"] == (cust["region"] if cust else None)
        assert g["short_description"] == (f"{sub} reported by {cust['customer_name']}"
                                          if sub is not None and cust else None)


def test_defect_copies_cycle_the_six_faults(spark):
    tickets = read_table(spark, data_dir("sf0.01"), "tickets")
    n = tickets.count()
    rows = lifecycle.inject_ticket_defects(tickets, 0.05).collect()
    assert abs(len(rows) - lifecycle.expected_defect_count(n, 0.05)) <= lifecycle.defect_count_tolerance(n, 0.05)
    kinds = [r["defect_type"] for r in rows]
    assert set(kinds) == set(lifecycle.DEFECT_TYPES)
    smallest = min(r["ticket_id"] for r in tickets.select("ticket_id").collect())
    for r in rows:
        if r["defect_type"] == "duplicate_ticket_id":
            assert r["ticket_id"] == smallest
        if r["defect_type"] == "invalid_priority":
            assert r["priority"] == "P0"
        if r["defect_type"] == "negative_duration":
            assert r["resolution_minutes"] == -1
    again = lifecycle.inject_ticket_defects(tickets, 0.05).collect()
    assert sorted(again) == sorted(rows)


def test_breach_model_beats_the_bar_on_held_out_tickets(current):
    scores, auc = risk.breach_risk_model(current)
    assert auc is not None and auc >= 0.70
    probabilities = [r["breach_probability"] for r in scores.collect()]
    assert probabilities and all(0.0 <= p <= 1.0 for p in probabilities)
    assert len(probabilities) == current.filter("resolved_at IS NULL").count()
