"""Announced changes and the feed rows that confirm them, against a loop over both tables."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import bruteforce as bf
from helpers import data_dir
from ticketlens.schemas import EVENT_LANDING
from ticketlens.sources.tables import read_table, table_path
from ticketlens.streaming import confirmations
from ticketlens.streaming.status import usable_messages


def plain_confirmations(spark, folder):
    first = {}
    for m in usable_messages(read_table(spark, folder, "event_landing")).collect():
        if m.status in ("in_progress", "resolved", "closed"):
            key = (m.ticket_id, m.status, m.changed_at)
            first[key] = min(first.get(key, m.arrived_at), m.arrived_at)
    feed = defaultdict(list)
    for r in bf.rows(table_path(folder, "ticket_feed")):
        hour = bf.batch_key(r["batch_id"])[0]
        if bf.classify_row(r)[0] is None and len(hour) == 11 and r["status"] is not None:
            feed[r["ticket_id"], r["status"].lower()].append((datetime.strptime(hour, "%Y%m%dT%H"), r["batch_id"]))
    day = timedelta(hours=24)
    return {(*key, at, min((x for x in feed[key[:2]] if abs(x[0] - at) <= day), default=(None, None))[1]) for key, at in first.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_stream_over_whole_tables_equals_the_plain_version(spark, scale):
    got = confirmations.stream_change_confirmation_job(spark, data_dir(scale)).collect()
    expected = plain_confirmations(spark, data_dir(scale))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert 0 < sum(r.confirmed_batch_id is None for r in got) < len(got)


def test_matches_survive_a_restart_between_micro_batches(spark, sample_dir, work_dir):
    for name, order in (("event_landing", F.col("arrived_at")), ("ticket_feed", F.split("batch_id", "-")[1])):
        rows = read_table(spark, sample_dir, name).withColumn("_k", F.ntile(3).over(Window.orderBy(order)))
        for k in (1, 2, 3):
            rows.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{work_dir}/all/{name}/part-{k}")

    def run(parts):
        for name in ("event_landing", "ticket_feed"):
            for k in parts:
                spark.read.parquet(f"{work_dir}/all/{name}/part-{k}").coalesce(1).write.parquet(f"{work_dir}/in/{name}/part-{k}")
        return confirmations.stream_change_confirmation(spark, f"{work_dir}/in/event_landing/*", f"{work_dir}/in/ticket_feed/*", f"{work_dir}/out", f"{work_dir}/ckpt", 1)

    before = run([1, 2]).count()
    got = run([3]).collect()
    expected = plain_confirmations(spark, sample_dir)
    assert before < len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_unusable_messages_announce_nothing_and_few_conditions_parse_the_rest(spark, sample_dir):
    # Made-up messages; all but the first two and the last can't be used or tell of another status.
    def message(**other):
        return json.dumps({"ticket_id": "t1", "status": "resolved", "changed_at": "2024-12-01T10:00:00Z", "sequence": 3} | other)

    texts = [message(), message(ticket_id=7, status="CLOSED"), message(status="new"), message(ticket_id=None), message(ticket_id=""), message(status=None),
             message(changed_at="2024-12-01"), message(changed_at=None), message(sequence="3"), message(sequence=3.5), message(sequence=2**31),
             message(sequence=None), f"[{message()}]", '"resolved"', "null", "{", "", None, message()]
    arrived = datetime(2024, 12, 1, 11)
    announced = confirmations.announcements(spark.createDataFrame([(t, arrived) for t in texts], EVENT_LANDING))
    changed = datetime(2024, 12, 1, 10)
    assert sorted(tuple(r) for r in announced.collect()) == [("7", "closed", changed, arrived), *[("t1", "resolved", changed, arrived)] * 2]
    # A filter parses the payload for each condition: the status decides first, and only the sequence's type is derived.
    plan = confirmations.announcements(read_table(spark, sample_dir, "event_landing"))._jdf.queryExecution().optimizedPlan().toString()
    condition = plan[plan.index("Filter"):]
    assert condition.count("SchemaOfVariant.schemaOfVariant") == 1 and condition.index("$.status") < condition.index("$.ticket_id")
