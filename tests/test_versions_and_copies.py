"""Messages with the version of their time, and datasets against their copies, by plain versions."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ticketlens.operators.as_of import join_as_of
from ticketlens.plans import difference, message_versions, refine
from ticketlens.schemas import EXTRACT_TABLES, PRIMARY_KEYS
from ticketlens.sources.tables import read_extract, read_table
from ticketlens.streaming.status import usable_messages


def test_each_event_takes_the_last_version_up_to_its_time(spark):
    versions = [("a", 10, "x"), ("a", 20, "y"), ("b", 5, "z"), (None, 1, "n"), ("c", None, "q"), *[("hot", i, str(i)) for i in range(0, 900, 3)]]
    events = [("a", 9), ("a", 10), ("a", 19), ("a", 20), ("a", 99), ("b", None), ("c", 7), ("d", 7), (None, 7), *[("hot", i) for i in range(0, 900, 7)]]
    got = join_as_of(spark.createDataFrame(events, "k string, t int"), spark.createDataFrame(versions, "k string, since int, value string"), "k", "t", "since")

    def plain(k, t):
        known = [(s, v) for key, s, v in versions if k is not None and t is not None and key == k and s is not None and s <= t]
        return (k, t, *max(known, default=(None, None)))

    assert got.columns == ["k", "t", "since", "value"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr(plain(k, t)) for k, t in events)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_messages_have_the_version_that_an_interval_join_finds(spark, scale):
    folder = data_dir(scale)
    tickets, feed, messages = read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed"), read_table(spark, folder, "event_landing")
    versions = refine.ticket_scd2_snapshot(tickets, feed).select("ticket_id", "valid_from", "valid_to", F.col("status").alias("version_status"), "priority", "assigned_team_id")
    changes = usable_messages(messages).select("ticket_id", "sequence", "status", "changed_at").distinct()
    valid = (changes["ticket_id"] == versions["ticket_id"]) & (versions["valid_from"] <= changes["changed_at"]) & (
        versions["valid_to"].isNull() | (changes["changed_at"] < versions["valid_to"]))
    expected = changes.join(versions, valid, "left").drop(versions["ticket_id"]).drop("valid_to")
    got = message_versions.message_ticket_versions_job(spark, folder)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    assert got.where("valid_from is not null").count() > 0


def plain_difference(original, copy):
    out = set()
    for name in EXTRACT_TABLES:
        sides = [Counter(tuple(r) for r in side[name].collect()) for side in (original, copy)]
        for key in {row[0] for side in sides for row in side}:
            a, b = [Counter({row: n for row, n in side.items() if row[0] == key}) for side in sides]
            if a != b:
                out.add((name, key, "missing" if not b else "surplus" if not a else "changed", a.total(), b.total()))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_differing_records_are_named(spark, scale):
    tables = read_extract(spark, data_dir(scale))
    some = F.pmod(F.xxhash64("ticket_id"), F.lit(40))
    extra = tables["customers"].limit(3)
    copy = dict(tables, tickets=tables["tickets"].where(some != 1).withColumn("status", F.when(some == 2, F.lit(None)).otherwise(F.col("status"))),
                customers=tables["customers"].unionByName(extra).unionByName(extra.withColumn("customer_id", F.lit(None).cast("string"))), teams=tables["teams"].limit(0))
    got = {tuple(r) for r in difference.dataset_difference(tables, copy).collect()}
    assert got == plain_difference(tables, copy) and {r[2] for r in got} == {"missing", "surplus", "changed"}
    assert difference.dataset_difference(tables, tables).isEmpty()


def test_only_the_range_of_a_changed_row_is_read_again(spark, sample_dir):
    tickets = read_table(spark, sample_dir, "tickets")
    one = tickets.agg(F.max("ticket_id")).first()[0]
    copy = tickets.withColumn("closed_at", F.when(F.col("ticket_id") == one, datetime(2030, 1, 1)).otherwise(F.col("closed_at")))
    ranges = difference.key_ranges(tickets, PRIMARY_KEYS["tickets"], 4)
    numbers = difference.differing_ranges(*[difference.range_summary(t, "tickets", ranges) for t in (tickets, copy)])
    assert len(numbers) == 1
    read = tickets.where(difference.within("ticket_id", ranges, numbers))
    assert "GreaterThanOrEqual(ticket_id" in read._jdf.queryExecution().executedPlan().toString()
    assert 0 < read.count() < tickets.count() / 8 and read.where(F.col("ticket_id") == one).count() >= 1
