"""Change log, repeated incidents and stored history against plain row-by-row versions."""

from collections import defaultdict
from datetime import timedelta

import pytest

from helpers import data_dir
from ticketlens.plans import ingest, movements, refine
from ticketlens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_log_matches_a_walk_over_versions(spark, scale):
    silver = refine.silver_tickets(read_table(spark, data_dir(scale), "ticket_feed"))
    rows = sorted(silver.collect(), key=lambda r: (r.batch_id.split("-", 1)[1], r.batch_id, r.line_no))
    versions = defaultdict(dict)
    for r in rows:
        versions[r.ticket_id].setdefault(r.updated_at, r)
    text = lambda v: None if v is None else str(v).strip(" ")
    expected = set()
    for ticket, seen in versions.items():
        times = sorted(seen)
        for a, b in zip(times, times[1:]):
            expected |= {(ticket, b, c, text(seen[a][c]), text(seen[b][c])) for c in movements.AUDITED_COLUMNS
                         if text(seen[a][c]) != text(seen[b][c])}
    got = [tuple(r) for r in movements.ticket_change_log(silver).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repeat_incidents_match_all_pairs(spark, scale):
    current = refine.merge_current_tickets_job(spark, data_dir(scale))
    rows = [r for r in current.collect() if r.ticket_type == "incident" and r.created_at]
    alike = defaultdict(list)
    for r in rows:
        if r.customer_id is not None and r.subcategory_id is not None:
            alike[r.customer_id, r.subcategory_id].append(r)
    expected = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        found = expected[r.category_id, r.subcategory_id]
        found[0] += 1
        if any((o.created_at, o.ticket_id) < (r.created_at, r.ticket_id) and r.created_at - o.created_at <= timedelta(days=30)
               for o in alike.get((r.customer_id, r.subcategory_id), ())):
            found[1] += 1
            found[2].add(r.customer_id)
    got = {(r.category_id, r.subcategory_id): (r.incident_count, r.repeat_count, r.repeating_customers)
           for r in movements.repeat_incidents(current).collect()}
    assert got == {k: (n, again, len(who)) for k, (n, again, who) in expected.items()}


def test_deliveries_add_up_to_one_history_and_repeat_without_effect(spark, sample_dir, work_dir):
    tickets, silver = read_table(spark, sample_dir, "tickets", file_order=True), refine.silver_tickets(read_table(spark, sample_dir, "ticket_feed"))
    early = ingest.batch_hour() < "20240601T00"
    root = f"{work_dir}/history"
    first = refine.snapshot_rows(tickets, silver.where(early))
    refine.write_scd2_history(spark, first, root)
    refine.write_scd2_history(spark, first, root)
    late = refine.snapshot_rows(tickets.limit(0), silver.where(~early))
    got = sorted(refine.write_scd2_history(spark, late, root).collect(), key=repr)
    assert got == sorted(refine.scd2_versions(refine.snapshot_rows(tickets, silver)).collect(), key=repr)
