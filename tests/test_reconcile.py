"""Reconciliation, backfill, mart refresh and SLA alerts against plain-Python versions of their rules."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import bruteforce as bf
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from ticketlens.plans import ingest, mart_refresh, marts, reconcile, refine
from ticketlens.schemas import TICKET_FEED
from ticketlens.sources.tables import read_table, table_path
from ticketlens.streaming import alerts


def _plain(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t and t.tzinfo else t


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_delivered_row_is_accounted_for(spark, scale, work_dir):
    folder = data_dir(scale)
    feed = bf.rows(table_path(folder, "ticket_feed"))
    runs, late = bf.replay(feed)
    delivered, skipped = Counter(r["batch_id"] for r in feed), Counter(r[0] for r in late)
    got = reconcile.ingest_reconciliation(spark, read_table(spark, folder, "ticket_feed"), work_dir).collect()
    assert {r["batch_id"] for r in got} == set(runs)
    for r in got:
        _, inserted, updated, quarantined, _, _ = runs[r["batch_id"]]
        assert (r["delivered_rows"], r["skipped_rows"], r["inserted_rows"], r["updated_rows"], r["quarantined_rows"]) == (
            delivered[r["batch_id"]], skipped[r["batch_id"]], inserted, updated, quarantined)
        assert sum(r[2:]) == r["delivered_rows"]


def test_reconciliation_classifies_the_feed_once(spark, sample_dir, work_dir, monkeypatch):
    calls, classify = [], ingest.classify
    monkeypatch.setattr(ingest, "classify", lambda feed: calls.append(feed) or classify(feed))
    reconcile.ingest_reconciliation_job(spark, sample_dir, work_dir)
    assert len(calls) == 1


def test_each_staged_row_is_hashed_once_and_odd_rows_are_counted(spark, work_dir, monkeypatch):
    # Made-up rows: a change, the same line delivered twice, unusable ids, a missing time and a late update.
    def row(batch, line, ticket, updated, text="a"):
        values = {"batch_id": f"f1-20240101T{batch}", "line_no": line, "ticket_id": ticket, "updated_at": updated, "short_description": text, "region": "EU"}
        at = dict.fromkeys(("created_at", "first_response_at", "in_progress_at"), "2024-01-01T00:00:00Z")
        return tuple((values | at).get(f.name) for f in TICKET_FEED.fields)

    late, early = "2024-01-01T02:00:00Z", "2024-01-01T01:00:00Z"
    feed = spark.createDataFrame([row("00", 1, "t1", late), row("00", 2, "t1", late, "b"), row("00", 3, "t1", late, "b"), row("00", 3, "t1", late, "b"),
                                  row("00", 4, None, late), row("00", 5, "", late), row("00", 6, "t2", None), row("01", 1, "t2", early)], TICKET_FEED)
    hashed, with_checksum = spark.sparkContext.accumulator(0), ingest.with_checksum

    @F.udf("string")
    def counted(region):
        hashed.add(1)
        return region

    monkeypatch.setattr(ingest, "with_checksum", lambda valid: with_checksum(valid.withColumn("region", counted("region"))))
    got = {tuple(r) for r in reconcile.ingest_reconciliation(spark, feed, work_dir).collect()}
    assert got == {("f1-20240101T00", 7, 3, 0, 1, 1, 2), ("f1-20240101T01", 1, 0, 1, 0, 0, 0)}
    assert hashed.value == 4
    assert reconcile.ingest_reconciliation(spark, feed.limit(0), f"{work_dir}/empty").collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_mart_equals_one_built_anew(spark, scale, work_dir):
    folder = data_dir(scale)
    tickets, feed = read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed")
    before = refine.merge_current_tickets(tickets, feed.where("substring_index(batch_id, '-', -1) < '20240601T00'")).collect()
    after = refine.merge_current_tickets(tickets, feed)
    touched = set()
    old = {r["ticket_id"]: r for r in before}
    for r in after.collect():
        if r["ticket_id"] not in old or r["updated_at"] != old[r["ticket_id"]]["updated_at"]:
            touched |= {(x["created_at"] and x["created_at"].date(), x["assigned_team_id"]) for x in (r, old.get(r["ticket_id"])) if x}
    got = mart_refresh.daily_mart_refresh_job(spark, folder, "20240601T00", work_dir).collect()
    assert {(r["activity_date"], r["assigned_team_id"]) for r in got} == touched and len(got) == len(touched)
    mart = set(mart_refresh.read_daily_mart(spark, work_dir).collect())
    assert mart == set(marts.team_daily_performance(after).collect())
    assert {r for r in got if r["ticket_count"]} <= mart
    again = mart_refresh.refresh_daily_mart(spark, refine.silver_tickets(feed), work_dir)
    assert again.isEmpty() and set(mart_refresh.read_daily_mart(spark, work_dir).collect()) == mart


def test_alerts_follow_messages_in_any_order(spark, work_dir):
    # Made-up messages: due after 4 hours at P1 and 8 at P2.
    start = datetime(2024, 12, 1)

    def message(ticket, status, hours, priority="P1"):
        at = (start + timedelta(hours=hours)).isoformat() + "Z"
        return json.dumps({"ticket_id": ticket, "status": status, "changed_at": at, "sequence": 1, "priority": priority})

    first = [message("late", "resolved", 5), message("exact", "NEW", 0), message("open", "new", 0, "P2"), message("withdrawn", "new", 0),
             message("withdrawn", "resolved", 9), message("no rule", "new", 0, "P9"), message("never new", "resolved", 1), "{broken"]
    second = [message("late", "new", 0), message("late", "new", 1, "P2"), message("exact", "resolved", 4), message("withdrawn", "resolved", 3),
              message("open", "new", 0, "P2")]
    rules = spark.createDataFrame([("r1", "P1", 4), ("r2", "P2", 8), ("r3", "P2", 9)], "sla_rule_id string, priority string, target_hours int")

    def run():
        return {r["ticket_id"]: r for r in alerts.stream_sla_alerts(spark, f"{work_dir}/in/*", rules, f"{work_dir}/out", f"{work_dir}/ck").collect()}

    for part, messages in enumerate((first, second)):
        spark.createDataFrame([(m, start) for m in messages], "payload string, arrived_at timestamp").coalesce(1).write.parquet(f"{work_dir}/in/{part}")
        found = run()
        assert ("withdrawn" in found) == (part == 0)
    assert {t: r["alert"] for t, r in found.items()} == {"late": "resolved_late", "open": "overdue"}
    assert found["open"]["due_at"] == start + timedelta(hours=8) and found["late"]["priority"] == "P1"
    assert run() == found
