"""What feed queries and dimension tables hold, value by value."""

import json
from datetime import datetime, timezone

import pytest

import bruteforce as bf
from helpers import data_dir
from ticketlens.plans import ingest
from ticketlens.sources.tables import read_table, table_path


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invalid_columns_payloads_and_rows_after_the_watermark(spark, scale):
    feed, rows = read_table(spark, data_dir(scale), "ticket_feed"), bf.rows(table_path(data_dir(scale), "ticket_feed"))
    wrong = [[c for c in bf.TS_COLS for _, problem in [bf.parse_text(r[c])] if problem and not (problem == "missing" and c not in bf.REQUIRED)] for r in rows]
    got = ingest.normalise_feed_timestamps(feed).collect()
    assert sorted((r.batch_id, r.line_no, r.invalid_columns) for r in got) == sorted((r["batch_id"], r["line_no"], w) for r, w in zip(rows, wrong))

    judged = [(r, *bf.classify_row(r)) for r in rows]
    payloads = sorted((r["batch_id"], r["line_no"], json.dumps({c: r[c] if c not in bf.TS_COLS or rule == "invalid_timestamp" else parsed[c] and bf.iso_z(parsed[c])
                                                                for c in bf.TICKET_COLUMNS})) for r, rule, _, parsed in judged if rule)
    records = ingest.quarantine_feed_rows(feed).collect()
    assert payloads and sorted((r.batch_id, r.line_no, json.dumps(json.loads(r.raw_payload))) for r in records) == payloads

    mark = datetime(2024, 6, 1, tzinfo=timezone.utc)
    newer = sorted((r["batch_id"], r["line_no"]) for r, rule, _, parsed in judged if not rule and parsed["updated_at"] > mark)
    assert newer and sorted((r.batch_id, r.line_no) for r in ingest.rows_after_watermark(feed, "2024-06-01T00:00:00Z").collect()) == newer
