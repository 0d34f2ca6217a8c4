"""Feed ingestion against row-by-row Python versions of the rules."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from helpers import data_dir
from ticketlens.functions.timestamps import parse_iso_instant, timestamp_problem
from ticketlens.plans import ingest, refine
from ticketlens.schemas import TICKET_FEED
from ticketlens.sources.tables import read_table, table_path

# Made-up text times covering every accepted and rejected layout.
TEXT_TIMES = [
    "2024-01-21T14:57:00Z", "2024-01-21 14:57:00Z", "2024-01-21T14:57Z", "2024-01-21T16:57:00+02:00",
    "2024-01-21T09:57:00-05:00", "2024-01-21T14:57:00.123456Z", "2024-01-21T14:57:00.1Z",
    "2024-01-21T14:57:00.123456789Z", "20240121T145700Z", "20240121T165700+0200", "2024-01-21T14:57:00",
    "2024-01-21", "20240121T145700", "2023-02-30T10:00:00Z", "2023-02-30T10:00:00", "21/01/2024 14:57", "",
    "   ", "2024-01-16T14:54:31+00:0", "T1/20/2023 5635Z", "2024-13-01T00:00:00Z", "2024-01-01T24:00:00Z",
    "2024-02-29T12:00:00Z", "2023-02-29T12:00:00Z", None,
]


def test_text_times_parse_like_the_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXT_TIMES], "t string")
    got = df.select("t", parse_iso_instant(F.col("t")).alias("p"),
                    timestamp_problem(F.col("t"), parse_iso_instant(F.col("t")), "created_at", True).alias("r")
                    ).collect()
    for row in got:
        value, problem = bf.parse_text(row["t"])
        expected = value.replace(tzinfo=None) if value else None
        assert row["p"] == expected, row["t"]
        assert row["r"] == (bf.reason("created_at", problem) if problem else None), row["t"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_classification_and_checksums_match_python(spark, scale):
    folder = data_dir(scale)
    feed = bf.rows(table_path(folder, "ticket_feed"))
    expected_rules, expected_sums = {}, {}
    for r in feed:
        rule, why, parsed = bf.classify_row(r)
        expected_rules.setdefault((r["batch_id"], r["line_no"]), set()).add((rule, why))
        if rule is None:
            expected_sums.setdefault((r["batch_id"], r["line_no"]), set()).add(bf.checksum(r, parsed))
    df = read_table(spark, folder, "ticket_feed")
    got_rules = {}
    for r in ingest.classify_feed_rows(df).collect():
        got_rules.setdefault((r["batch_id"], r["line_no"]), set()).add((r["rule_name"], r["reason"]))
    assert got_rules == expected_rules
    got_sums = {}
    for r in ingest.ticket_row_checksum(df).collect():
        got_sums.setdefault((r["batch_id"], r["line_no"]), set()).add(r["record_checksum"])
    assert got_sums == expected_sums


def test_checksum_escapes_like_python_json(spark):
    # Made-up description with quotes, backslash, control characters, accents and an emoji.
    text = 'Café "VPN" \\ down\t\n\x01 \U0001F600   end'
    row = {c: None for c in bf.TICKET_COLUMNS}
    row.update(ticket_id="tkt-1", batch_id="f1-20240101T00", line_no=1, created_at="2024-01-01T00:00:00Z",
               updated_at="2024-01-01T01:00:00.5Z", first_response_at="2024-01-01T00:10:00Z",
               in_progress_at="2024-01-01T00:20:00Z", short_description=text, sla_target_hours=8)
    df = spark.createDataFrame([tuple(row[f.name] for f in TICKET_FEED.fields)], TICKET_FEED)
    got = ingest.ticket_row_checksum(df).first()["record_checksum"]
    _, _, parsed = bf.classify_row(row)
    assert got == bf.checksum(row, parsed)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ordered_replay_matches_sequential_ingest(spark, scale, work_dir):
    folder = data_dir(scale)
    expected, late = bf.replay(bf.rows(table_path(folder, "ticket_feed")))
    got = ingest.ingest_batches_in_order(spark, read_table(spark, folder, "ticket_feed"), work_dir).collect()
    norm = {r["batch_id"]: (r["status"], r["inserted_count"], r["updated_count"], r["quarantined_count"],
                            r["watermark_before"], r["watermark_after"]) for r in got}
    exp = {b: (s, i, u, q, a.replace(tzinfo=None) if a else None, z.replace(tzinfo=None) if z else None)
           for b, (s, i, u, q, a, z) in expected.items()}
    assert norm == exp
    late_got = sorted((r["batch_id"], r["line_no"], r["ticket_id"]) for r in
                      ingest.late_feed_rows(read_table(spark, folder, "ticket_feed")).collect())
    assert late_got == sorted((b, n, t) for b, n, t, _, _ in late)


def test_replay_resumes_without_redoing_batches(spark, sample_dir, work_dir):
    feed = read_table(spark, sample_dir, "ticket_feed")
    first = ingest.ingest_batches_in_order(spark, feed, work_dir).collect()
    second = ingest.ingest_batches_in_order(spark, feed, work_dir).collect()
    assert sorted(first) == sorted(second)


def test_incremental_run_quarantines_reversed_times(spark, work_dir):
    # Made-up feed rows: one updated a minute before it was created.
    def row(ticket, line, created, updated):
        r = {f.name: None for f in TICKET_FEED.fields}
        r.update(batch_id="f1-20240101T00", line_no=line, ticket_id=ticket, created_at=created, updated_at=updated,
                 first_response_at=created, in_progress_at=created, priority="P2")
        return tuple(r[f.name] for f in TICKET_FEED.fields)
    df = spark.createDataFrame([row("t1", 1, "2024-01-01T10:00:00Z", "2024-01-01T09:59:00Z"),
                                row("t2", 2, "2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z")], TICKET_FEED)
    result = ingest.incremental_ticket_ingest(spark, df, "f1-20240101T00", work_dir, watermark=None).first()
    assert (result["status"], result["quarantined_count"], result["inserted_count"]) == ("partial", 1, 1)
    assert result["watermark_after"] == datetime(2024, 1, 1, 11, 0)
    q = spark.read.parquet(f"{work_dir}/quarantine").collect()
    assert [r["rule_name"] for r in q] == ["ticket_timestamp_order"]


def test_next_watermark_and_change_counts(spark, sample_dir):
    feed_rows = bf.rows(table_path(sample_dir, "ticket_feed"))
    feed = read_table(spark, sample_dir, "ticket_feed")
    w = datetime(2024, 6, 1, tzinfo=timezone.utc)
    newest = {}
    for r in feed_rows:
        rule, _, parsed = bf.classify_row(r)
        newest.setdefault(r["batch_id"], None)
        if rule is None and parsed["updated_at"] > w:
            cur = newest[r["batch_id"]]
            newest[r["batch_id"]] = parsed["updated_at"] if cur is None else max(cur, parsed["updated_at"])
    got = {r["batch_id"]: r["watermark_after"] for r in ingest.next_watermark(feed, "2024-06-01T00:00:00Z").collect()}
    assert got == {b: (max(w, n) if n else w).replace(tzinfo=None) for b, n in newest.items()}
    counts = {r["batch_id"]: (r["inserted_count"], r["updated_count"]) for r in
              ingest.staging_change_counts(feed).collect()}
    # With no watermark every valid row is staged; the counts are the per-batch inserts and updates.
    keys = {}
    for r in sorted(feed_rows, key=lambda r: (r["batch_id"], r["line_no"])):
        rule, _, parsed = bf.classify_row(r)
        if rule is None:
            keys.setdefault(r["batch_id"], []).append((r["ticket_id"], bf.checksum(r, parsed)))
    exp_counts = {}
    for b, items in keys.items():
        seen, ins, upd = {}, 0, 0
        for t, c in items:
            if t not in seen:
                ins += 1
            elif seen[t] != c:
                upd += 1
            seen[t] = c
        exp_counts[b] = (ins, upd)
    assert counts == exp_counts


def test_insert_missing_first_incoming_row_wins(spark, sample_dir):
    tickets = read_table(spark, sample_dir, "tickets")
    silver = refine.silver_tickets(read_table(spark, sample_dir, "ticket_feed"))
    got = refine.insert_missing_tickets(tickets, silver).collect()
    known = {r["ticket_id"] for r in tickets.select("ticket_id").collect()}
    incoming = sorted(silver.select("ticket_id", "batch_id", "line_no").collect(),
                      key=lambda r: (bf.batch_key(r["batch_id"]), r["line_no"]))
    winners = {}
    for r in incoming:
        if r["ticket_id"] not in known and r["ticket_id"] not in winners:
            winners[r["ticket_id"]] = (r["batch_id"], r["line_no"])
    assert {r["ticket_id"]: (r["batch_id"], r["line_no"]) for r in got} == winners
    assert all(r["inserted_total"] == len(winners) and r["existing_total"] == len(incoming) - len(winners)
               for r in got)


def test_staging_upsert_keeps_first_stage_time_and_skips_unchanged(spark):
    from ticketlens.functions.rules import parse_instant
    t0, t1 = parse_instant("2024-01-01T00:00:00Z"), parse_instant("2024-01-02T00:00:00Z")
    schema = "batch_id string, ticket_id string, line_no bigint, updated_at timestamp, record_checksum string, payload string"
    first = spark.createDataFrame([("b1", "t1", 1, t0.replace(tzinfo=None), "c1", "{}"),
                                   ("b1", "t2", 2, t0.replace(tzinfo=None), "c2", "{}")], schema)
    staged = ingest.upsert_staged_versions(None, first, t0)
    second = spark.createDataFrame([("b1", "t1", 3, t1.replace(tzinfo=None), "c9", "{}"),
                                    ("b1", "t2", 4, t1.replace(tzinfo=None), "c2", "{}"),
                                    ("b2", "t1", 1, t1.replace(tzinfo=None), "c1", "{}")], schema)
    after = {(r["batch_id"], r["ticket_id"]): r for r in ingest.upsert_staged_versions(staged, second, t1).collect()}
    assert after[("b1", "t1")]["record_checksum"] == "c9" and after[("b1", "t1")]["ingested_at"] == datetime(2024, 1, 1)
    assert after[("b1", "t2")]["source_updated_at"] == datetime(2024, 1, 1)
    assert after[("b2", "t1")]["ingested_at"] == datetime(2024, 1, 2)


def test_chained_single_batch_runs_match_sequential_ingest(spark, odd_dir, work_dir):
    rows = bf.rows(table_path(odd_dir, "ticket_feed"))
    expected, _ = bf.replay(rows)
    order = sorted(expected, key=bf.batch_key)[:6]
    feed = read_table(spark, odd_dir, "ticket_feed")
    for b in order:
        got = ingest.incremental_ticket_ingest(spark, feed, b, work_dir).first()
        status, ins, upd, q, before, after = expected[b]
        assert (got["status"], got["inserted_count"], got["updated_count"], got["quarantined_count"]) == \
            (status, ins, upd, q), b
        assert got["watermark_before"] == (before.replace(tzinfo=None) if before else None)
        assert got["watermark_after"] == (after.replace(tzinfo=None) if after else None)


def test_staged_payloads_are_dealt_into_even_parts_before_they_are_sorted(spark):
    rows = spark.range(2_000).selectExpr("'b' AS batch_id", "concat('t', id % 1000) AS ticket_id", "id AS line_no", "timestamp_seconds(id) AS updated_at",
                                          "sha2(string(id), 256) AS record_checksum", "string(id) AS payload")
    last = ingest.last_versions(rows)
    assert last.count() == 1_000 and last.where("unix_seconds(source_updated_at) < 1000").isEmpty()
    assert "RebalancePartitions" in last._jdf.queryExecution().optimizedPlan().toString()
