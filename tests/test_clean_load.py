"""Loads that set bad rows apart, against a plain version that checks the tables row by row."""

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from ticketlens.plans import clean_load
from ticketlens.plans.quality import RELATIONSHIPS
from ticketlens.schemas import EXTRACT_TABLES
from ticketlens.sources.tables import read_extract, table_path


def plain_split(folder):
    """Per table: source rows, accepted distinct rows and rejected distinct rows."""
    source = {n: bf.rows(table_path(folder, n)) for n in EXTRACT_TABLES}
    rows = {n: [dict(r) for r in dict.fromkeys(tuple(r.items()) for r in source[n])] for n in EXTRACT_TABLES}
    broken = {(name, i) for name, i, _ in bf.broken_rules(rows)}
    good = {}
    for name in EXTRACT_TABLES:
        links = [(col, {r[pcol] for r in good[parent]}) for child, col, parent, pcol in RELATIONSHIPS if child == name]
        good[name] = [r for i, r in enumerate(rows[name]) if (name, i) not in broken and all(r[col] in keys for col, keys in links)]
    return source, rows, good


def test_a_later_delivery_of_a_known_batch_adds_its_new_rows(spark, sample_dir, work_dir):
    _, _, good = plain_split(sample_dir)
    tables = read_extract(spark, sample_dir)
    some = {r["ticket_id"] for r in good["tickets"][::3]}
    part = dict(tables, tickets=tables["tickets"].where(F.col("ticket_id").isin(*some)))
    clean_load.clean_extract_load(spark, part, work_dir)
    got = {r.table_name: r for r in clean_load.clean_extract_load(spark, tables, work_dir).collect()}
    assert got["tickets"].existing_rows == len(some) and got["tickets"].inserted_rows == len(good["tickets"]) - len(some)
    assert got["ticket_status_history"].inserted_rows == sum(r["ticket_id"] not in some for r in good["ticket_status_history"])
    assert got["customers"].inserted_rows == 0
