"""Refinement layers and versioned history against plain-Python versions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from helpers import data_dir
from ticketlens.plans import refine
from ticketlens.schemas import TICKET_COLUMNS
from ticketlens.sources.tables import read_table, table_path


def _silver_rows(folder):
    """Clean silver rows in Python: (batch_id, line_no, ticket_id, updated_at, row dict)."""
    out = []
    for r in bf.rows(table_path(folder, "ticket_feed")):
        parsed = {c: bf.parse_text(r[c])[0] for c in bf.TS_COLS}
        if r["ticket_id"] is None or r["ticket_id"] == "":
            continue
        if parsed["created_at"] is None or parsed["updated_at"] is None:
            continue
        if parsed["updated_at"] < parsed["created_at"]:
            continue
        out.append((r["batch_id"], r["line_no"], r["ticket_id"], parsed["updated_at"].replace(tzinfo=None), r))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_and_latest_versions(spark, scale):
    folder = data_dir(scale)
    silver_py = _silver_rows(folder)
    feed = read_table(spark, folder, "ticket_feed")
    silver = refine.silver_tickets(feed)
    assert silver.count() == len(silver_py)
    best = {}
    for b, n, t, u, _ in silver_py:
        key = (-u.timestamp(), bf.batch_key(b), n)
        if t not in best or key < best[t][0]:
            best[t] = (key, b, n)
    got = {r["ticket_id"]: (r["batch_id"], r["line_no"]) for r in refine.latest_ticket_versions(silver).collect()}
    assert got == {t: (b, n) for t, (_, b, n) in best.items()}


def test_silver_rules_on_made_up_rows(spark):
    from ticketlens.schemas import TICKET_FEED

    # Made-up feed rows, one per silver rule, plus one clean row with a padded lower-case priority.
    def row(line, ticket, created, updated, priority=" p3 "):
        r = {f.name: None for f in TICKET_FEED.fields}
        r.update(batch_id="f1-20240101T00", line_no=line, ticket_id=ticket, created_at=created,
                 updated_at=updated, priority=priority, sla_target_hours=24)
        return tuple(r[f.name] for f in TICKET_FEED.fields)
    df = spark.createDataFrame([
        row(1, "", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z"),
        row(2, "t2", "2024-01-01T00:00:00", "2024-01-01T01:00:00Z"),
        row(3, "t3", "2024-01-01T02:00:00Z", "2024-01-01T01:00:00Z"),
        row(4, "t4", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z"),
        row(5, "t5", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", None),
    ], TICKET_FEED)
    rules = {r["line_no"]: r["rule_name"] for r in refine.silver_rejects(df).collect()}
    assert rules == {1: "required_ticket_id", 2: "required_timestamp", 3: "ticket_timestamp_order"}
    clean = {r["ticket_id"]: r["priority"] for r in refine.silver_tickets(df).collect()}
    assert clean == {"t4": " P3 ", "t5": None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_current_is_newest_and_idempotent(spark, scale):
    folder = data_dir(scale)
    tickets = read_table(spark, folder, "tickets", file_order=True)
    feed = read_table(spark, folder, "ticket_feed")
    current = refine.merge_current_tickets(tickets, feed)
    rows = current.collect()
    assert len(rows) == len({r["ticket_id"] for r in rows})
    # Brute force: newest updated_at; a ticket-table row wins ties (first in file order).
    best = {}
    for i, r in enumerate(bf.rows(table_path(folder, "tickets"))):
        u = r["updated_at"].replace(tzinfo=None)
        key = (-u.timestamp(), 0, i, ("", ""), 0)
        if r["ticket_id"] not in best or key < best[r["ticket_id"]][0]:
            best[r["ticket_id"]] = (key, u)
    for b, n, t, u, _ in _silver_rows(folder):
        key = (-u.timestamp(), 1, 0, bf.batch_key(b), n)
        if t not in best or key < best[t][0]:
            best[t] = (key, u)
    assert {r["ticket_id"]: r["updated_at"] for r in rows} == {t: u for t, (_, u) in best.items()}
    # Merging the same changes again changes nothing.
    again = refine.merge_current(current.withColumn("_file_order", F.struct(F.lit("x").alias("file"),
                                                                           F.lit(0).cast("long").alias("row"))),
                                 refine.latest_ticket_versions(refine.silver_tickets(feed)))
    assert sorted(again.collect()) == sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scd2_versions_follow_snapshot_order(spark, scale):
    folder = data_dir(scale)
    tickets = read_table(spark, folder, "tickets", file_order=True)
    feed = read_table(spark, folder, "ticket_feed")
    versions = refine.ticket_scd2_snapshot(tickets, feed).collect()
    # Brute force: apply snapshots in order, one latest row per ticket per snapshot.
    snapshots = []
    first = {}
    for i, r in enumerate(bf.rows(table_path(folder, "tickets"))):
        u = r["updated_at"].replace(tzinfo=None)
        if r["ticket_id"] not in first or (-u.timestamp(), i) < first[r["ticket_id"]][0]:
            first[r["ticket_id"]] = ((-u.timestamp(), i), u, r["status"])
    snapshots.append({t: (u, s) for t, (_, u, s) in first.items()})
    per_batch = {}
    for b, n, t, u, r in _silver_rows(folder):
        cur = per_batch.setdefault(b, {})
        if t not in cur or (-u.timestamp(), n) < cur[t][0]:
            cur[t] = ((-u.timestamp(), n), u, r["status"])
    for b in sorted(per_batch, key=bf.batch_key):
        snapshots.append({t: (u, s) for t, (_, u, s) in per_batch[b].items()})
    open_versions, history = {}, []
    for snap in snapshots:
        for t, (u, s) in snap.items():
            if t not in open_versions:
                open_versions[t] = [t, u, None, s]
            elif u > open_versions[t][1]:
                open_versions[t][2] = u
                history.append(tuple(open_versions[t]))
                open_versions[t] = [t, u, None, s]
    history += [tuple(v) for v in open_versions.values()]
    got = sorted((r["ticket_id"], r["valid_from"], r["valid_to"], r["status"]) for r in versions)
    assert got == sorted(history)
    as_of = refine.tickets_as_of(refine.ticket_scd2_snapshot(tickets, feed), "2024-06-30T00:00:00Z").collect()
    assert len(as_of) == len({r["ticket_id"] for r in as_of})
    ts = datetime(2024, 6, 30)
    assert all(r["valid_from"] <= ts and (r["valid_to"] is None or ts < r["valid_to"]) for r in as_of)


def test_distinct_versions_count_copies(spark, sample_dir):
    silver = refine.silver_tickets(read_table(spark, sample_dir, "ticket_feed"))
    got = refine.distinct_ticket_versions(silver).collect()
    copies = {}
    for b, n, t, u, _ in _silver_rows(sample_dir):
        copies.setdefault((t, u), []).append((bf.batch_key(b), n, b))
    assert {(r["ticket_id"], r["updated_at"]): (r["copies"], r["batch_id"], r["line_no"]) for r in got} == {
        k: (len(v), min(v)[2], min(v)[1]) for k, v in copies.items()}


def test_medallion_refresh_twice_changes_nothing(spark, sample_dir, work_dir):
    tickets = read_table(spark, sample_dir, "tickets", file_order=True)
    feed = read_table(spark, sample_dir, "ticket_feed")
    first = sorted(refine.ticket_medallion_refresh(spark, tickets, feed, work_dir).collect())
    second = sorted(refine.ticket_medallion_refresh(spark, tickets, feed, work_dir).collect())
    assert first == second
    assert [c for c in refine.read_bronze(spark, f"{work_dir}/bronze").columns if c in TICKET_COLUMNS] == \
        TICKET_COLUMNS
    assert refine.read_bronze(spark, f"{work_dir}/bronze").count() == feed.count()
    assert len(refine.read_bronze(spark, f"{work_dir}/bronze").inputFiles()) < feed.select("batch_id").distinct().count() / 10


def test_medallion_refresh_in_two_deliveries_equals_one(spark, sample_dir, work_dir):
    tickets = read_table(spark, sample_dir, "tickets", file_order=True)
    feed = read_table(spark, sample_dir, "ticket_feed")
    cut = sorted(r[0] for r in feed.select("batch_id").distinct().collect())[len(feed.columns)]
    refine.ticket_medallion_refresh(spark, tickets, feed.filter(F.col("batch_id") <= cut), f"{work_dir}/two")
    split = refine.ticket_medallion_refresh(spark, tickets, feed.filter(F.col("batch_id") > cut), f"{work_dir}/two")
    whole = refine.ticket_medallion_refresh(spark, tickets, feed, f"{work_dir}/one")
    assert sorted(split.collect()) == sorted(whole.collect())


def test_bronze_returns_the_feed_as_written(spark, sample_dir, work_dir):
    feed = read_table(spark, sample_dir, "ticket_feed").where("batch_id LIKE '%-202412%'")
    refine.write_bronze(spark, refine.bronze_tag_batches(feed), f"{work_dir}/bronze")
    back = refine.read_bronze(spark, f"{work_dir}/bronze")
    assert back.select(*feed.columns).exceptAll(feed).isEmpty() and back.count() == feed.count() > 0
    assert back.where("_batch_id <> batch_id OR _source_format <> 'parquet'").isEmpty()


def test_many_small_batches_share_files(spark, work_dir):
    rows = spark.range(3_000).selectExpr("concat('f000-', id % 1000) AS batch_id", "id AS line_no")
    refine.write_bronze(spark, refine.bronze_tag_batches(rows), f"{work_dir}/bronze")
    refine.write_bronze(spark, refine.bronze_tag_batches(rows.where("line_no = 7")), f"{work_dir}/bronze")
    bronze = refine.read_bronze(spark, f"{work_dir}/bronze")
    assert len(bronze.inputFiles()) < 20
    assert bronze.count() == 2_998 and bronze.where("_batch_id = 'f000-7'").count() == 1
