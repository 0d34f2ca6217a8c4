"""Streams over several input files: results equal the batch definitions, restarts add nothing."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import bruteforce as bf
from helpers import data_dir
from ticketlens.plans import refine
from ticketlens.schemas import TICKET_COLUMNS
from ticketlens.sources.tables import read_table, table_path
from ticketlens.streaming import landing, repeats, silver, status


def _split(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order, one per call, so each becomes a micro-batch."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ranked.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{k}")


def test_landing_keeps_every_message_once(spark, sample_dir, work_dir):
    src = read_table(spark, sample_dir, "event_landing")
    _split(spark, src, f"{work_dir}/in", 3, "arrived_at")
    out = landing.event_stream_landing(spark, f"{work_dir}/in/*", f"{work_dir}/sink", f"{work_dir}/ckpt",
                                       max_files_per_trigger=1)
    assert out.count() == src.count()
    assert out.filter(F.col("payload").isNull()).count() == src.filter(~F.expr("try_parse_json(payload) IS NOT NULL")
                                                                       ).count()
    again = landing.event_stream_landing(spark, f"{work_dir}/in/*", f"{work_dir}/sink", f"{work_dir}/ckpt")
    assert again.count() == src.count()


def test_silver_stream_equals_batch_latest_versions(spark, sample_dir, work_dir):
    feed = read_table(spark, sample_dir, "ticket_feed")
    _split(spark, feed, f"{work_dir}/in", 4, "batch_id")
    got = silver.stream_silver_refine(spark, f"{work_dir}/in/*", f"{work_dir}/lake", f"{work_dir}/ckpt",
                                      max_files_per_trigger=1)
    expected = refine.latest_ticket_versions(refine.silver_tickets(feed)).select(*TICKET_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect())
    rejects = silver.quarantined(spark, f"{work_dir}/lake")
    assert rejects.count() == refine.silver_rejects(feed).count()
    # Replaying a micro-batch that is already merged changes nothing.
    batch = spark.read.parquet(f"{work_dir}/in/part-1")
    silver.merge_batch(spark, batch, 0, f"{work_dir}/lake")
    again = silver.stream_silver_refine(spark, f"{work_dir}/in/*", f"{work_dir}/lake", f"{work_dir}/ckpt")
    assert sorted(again.collect()) == sorted(expected.collect())


def test_latest_status_stream_matches_python(spark, sample_dir, work_dir):
    src = read_table(spark, sample_dir, "event_landing")
    _split(spark, src, f"{work_dir}/in", 3, "arrived_at")
    got = status.stream_latest_ticket_status(spark, f"{work_dir}/in/*", f"{work_dir}/out", f"{work_dir}/ckpt",
                                             max_files_per_trigger=1)
    best, counts = {}, {}
    for r in bf.rows(table_path(sample_dir, "event_landing")):
        try:
            m = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(m, dict):
            continue
        t, s, seq = m.get("ticket_id"), m.get("status"), m.get("sequence")
        changed, _ = bf.parse_text(m.get("changed_at")) if isinstance(m.get("changed_at"), str) else (None, None)
        if not isinstance(t, str) or t == "" or not isinstance(s, str) or changed is None:
            continue
        if not isinstance(seq, int) or isinstance(seq, bool):
            continue
        arrived = r["arrived_at"].astimezone(timezone.utc)
        key = (seq, changed, arrived)
        counts[t] = counts.get(t, 0) + 1
        if t not in best or key > best[t][0]:
            best[t] = (key, s.lower(), seq, changed.replace(tzinfo=None))
    rows = {r["ticket_id"]: (r["status"], r["sequence"], r["changed_at"], r["message_count"]) for r in got.collect()}
    assert rows == {t: (s, q, c, counts[t]) for t, (_, s, q, c) in best.items()}
    again = status.stream_latest_ticket_status(spark, f"{work_dir}/in/*", f"{work_dir}/out", f"{work_dir}/ckpt")
    assert sorted(again.collect()) == sorted(got.collect())


def test_silver_stream_reads_one_folder_per_bucket_after_many_micro_batches(spark, sample_dir, work_dir):
    feed = read_table(spark, sample_dir, "ticket_feed")
    _split(spark, feed, f"{work_dir}/in", 5, "batch_id")
    got = silver.stream_silver_refine(spark, f"{work_dir}/in/*", f"{work_dir}/lake", f"{work_dir}/ckpt",
                                      max_files_per_trigger=1, buckets=16)
    expected = refine.latest_ticket_versions(refine.silver_tickets(feed)).select(*TICKET_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect())
    folders = {f.rsplit("/", 1)[0] for f in got.inputFiles()}
    assert len(folders) == len({f.rsplit("/", 1)[1] for f in folders}) <= 16


def test_a_stream_refuses_a_table_that_lacks_its_last_micro_batch(spark, sample_dir, work_dir):
    with pytest.raises(RuntimeError, match="no record of micro-batch 2"):
        silver.merge_batch(spark, read_table(spark, sample_dir, "ticket_feed"), 3, f"{work_dir}/lake")


def plain_repeats_gone(rows, kept):
    """Whether ``kept`` holds each message's first arrival, and no repeat within 24 hours of a kept one."""
    arrivals, stays = defaultdict(list), defaultdict(list)
    for payload, at in rows:
        arrivals[payload].append(at)
    for payload, at in kept:
        stays[payload].append(at)
    return (len(kept) == len(set(kept)) and set(kept) <= set(rows) and stays.keys() == arrivals.keys()
            and all(min(times) == min(stays[p]) for p, times in arrivals.items())
            and all(b - a > timedelta(hours=24) for times in map(sorted, stays.values()) for a, b in zip(times, times[1:]))
            and all(any(timedelta(0) <= at - s for s in stays[p]) for p, times in arrivals.items() for at in times))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repeats_of_a_whole_table_are_gone(spark, scale):
    rows = [tuple(r) for r in read_table(spark, data_dir(scale), "event_landing").collect()]
    got = [tuple(r) for r in repeats.stream_drop_repeats_job(spark, data_dir(scale)).collect()]
    assert len(got) < len(rows) and plain_repeats_gone(rows, got)
