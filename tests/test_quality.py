"""Validation counters that depend on file order, against plain-Python versions of the rules."""

import pytest

import bruteforce as bf
from helpers import data_dir
from ticketlens.plans import quality
from ticketlens.schemas import EXTRACT_TABLES, PRIMARY_KEYS
from ticketlens.sources.tables import read_extract, table_path

STATUSES = ["new", "assigned", "in_progress", "resolved", "closed"]


def _tables(folder):
    return {n: bf.rows(table_path(folder, n)) for n in EXTRACT_TABLES}


def _events_by_ticket(history):
    events = {}
    for i, e in enumerate(history):
        events.setdefault(e["ticket_id"], []).append((e["sequence"] if e["sequence"] is not None else -1, i, e))
    return {t: [e for _, _, e in sorted(v, key=lambda x: (x[0], x[1]))] for t, v in events.items()}


def expected_counters(folder):
    t = _tables(folder)
    tickets, history = t["tickets"], t["ticket_status_history"]
    rules = {}
    for r in t["sla_rules"]:
        rules[r["priority"]] = r["target_hours"]
    value = target = score = 0
    for r in tickets:
        value += int(r["priority"] not in ("P1", "P2", "P3", "P4") or r["status"] not in STATUSES)
        target += int(r["priority"] not in rules or r["sla_target_hours"] != rules[r["priority"]])
        s = r["satisfaction_score"]
        score += int(s is not None and not 1 <= s <= 5)
    teams = {r["team_id"] for r in t["teams"]}
    agent_team = {r["agent_id"]: r["team_id"] for r in t["agents"]}
    customers = {r["customer_id"] for r in t["customers"]}
    sub_cat = {r["subcategory_id"]: r["category_id"] for r in t["subcategories"]}
    refs = 0
    for r in tickets:
        ok = (r["assigned_team_id"] in teams and r["assigned_team_id"] is not None
              and agent_team.get(r["assigned_agent_id"]) == r["assigned_team_id"] and r["customer_id"] in customers
              and r["customer_id"] is not None and sub_cat.get(r["subcategory_id"]) == r["category_id"]
              and r["category_id"] is not None)
        refs += int(not ok)
    by_ticket = _events_by_ticket(history)
    path = time = 0
    for r in tickets:
        events = by_ticket.get(r["ticket_id"], [])
        if events:
            path += int([e["sequence"] for e in events] != list(range(1, len(events) + 1)))
        expected = STATUSES[:3] + (["resolved"] if r["resolved_at"] else []) + (["closed"] if r["closed_at"] else [])
        path += int([e["status"] for e in events] != expected)
        path += int(not events or events[-1]["status"] != r["status"])
        broken = any(e["changed_at"] is None for e in events) or any(
            a["changed_at"] is not None and b["changed_at"] is not None and b["changed_at"] < a["changed_at"]
            for a, b in zip(events, events[1:]))
        time += int(bool(events) and broken)
    return {"value": (value, target, score), "refs": refs, "path": path, "time": time}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_order_counters(spark, scale):
    folder = data_dir(scale)
    expected = expected_counters(folder)
    tables = read_extract(spark, folder, file_order=True)
    v = quality.ticket_value_failures(tables["tickets"], tables["sla_rules"]).first()
    assert (v["value_failures"], v["target_failures"], v["satisfaction_failures"]) == expected["value"]
    assert v["failures"] == sum(expected["value"])
    r = quality.ticket_reference_failures(tables["tickets"], tables["teams"], tables["agents"],
                                          tables["customers"], tables["subcategories"]).first()
    assert r["failures"] == expected["refs"]
    h = tables["ticket_status_history"]
    assert quality.history_path_failures(tables["tickets"], h).first()["failures"] == expected["path"]
    assert quality.history_time_failures(tables["tickets"], h).first()["failures"] == expected["time"]
    report = {r["table_name"]: r for r in quality.dataset_validation_report(tables).collect()}
    assert report["tickets"]["invalid_value_count"] == sum(expected["value"])
    assert report["tickets"]["referential_failure_count"] == expected["refs"]
    assert report["ticket_status_history"]["timestamp_failure_count"] == expected["time"]
    assert len({r["passed"] for r in report.values()}) == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_constraint_rows_match_python(spark, scale):
    folder = data_dir(scale)
    got = quality.constraint_violation_rows(read_extract(spark, folder)).collect()
    tables = _tables(folder)
    assert sorted(((r["table_name"], r["rule_name"], r["record_key"]) for r in got), key=repr) == \
        sorted(((name, rule, tables[name][i][PRIMARY_KEYS[name]]) for name, i, rule in bf.broken_rules(tables)), key=repr)
