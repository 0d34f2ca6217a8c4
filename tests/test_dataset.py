"""Dataset fingerprints, export and verify, format round trips, loads and freshness."""

import hashlib
import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from ticketlens.plans import dataset
from ticketlens.schemas import EXTRACT_TABLES, SCHEMAS
from ticketlens.sources.tables import read_extract, read_table, table_path


def _py_digest(rows, columns):
    sums = [0, 0, 0, 0]
    for r in rows:
        record = {c: r[c] for c in columns}
        text = json.dumps(record, sort_keys=True, separators=(",", ":"),
                          default=lambda v: bf.iso_z(v) if isinstance(v, datetime) else str(v))
        d = hashlib.sha256(text.encode()).hexdigest()
        for k in range(4):
            sums[k] += int(d[15 * k:15 * k + 15], 16)
    return hashlib.sha256(f"{len(rows)}|{sums[0]}|{sums[1]}|{sums[2]}|{sums[3]}".encode()).hexdigest()


def test_fingerprint_matches_python_and_ignores_order(spark, sample_dir):
    got = {r["table_name"]: (r["row_count"], r["digest"]) for r in
           dataset.dataset_fingerprint(read_extract(spark, sample_dir)).collect()}
    lines = []
    for name in EXTRACT_TABLES:
        rows = bf.rows(table_path(sample_dir, name))
        expected = _py_digest(rows, SCHEMAS[name].fieldNames())
        assert got[name] == (len(rows), expected), name
        lines.append(f"{name}={expected}")
    assert got["*"][1] == hashlib.sha256("\n".join(sorted(lines)).encode()).hexdigest()
    tickets = read_table(spark, sample_dir, "tickets")
    shuffled = tickets.repartition(7).orderBy(F.rand(3))
    assert dataset.table_digest(shuffled, "tickets").first()["digest"] == got["tickets"][1]
    changed = tickets.withColumn("priority", F.when(F.col("ticket_id") == tickets.first()["ticket_id"], "P9")
                                 .otherwise(F.col("priority")))
    assert dataset.table_digest(changed, "tickets").first()["digest"] != got["tickets"][1]


def test_export_then_verify_and_tampering(spark, sample_dir, work_dir):
    from ticketlens.plans.lifecycle import inject_ticket_defects
    tables = read_extract(spark, sample_dir)
    out = f"{work_dir}/export"
    written = dataset.dataset_export(spark, tables, out, invalid=inject_ticket_defects(tables["tickets"]))
    rows = {(r["table_name"], r["file_format"]): r["row_count"] for r in written.collect()}
    assert {f for _, f in rows} == {"json", "csv", "parquet"}
    assert {t for t, _ in rows} == set(EXTRACT_TABLES)
    apart = [f for f in dataset.read_manifest(spark, out)["files"] if f["table"] == "invalid_tickets"]
    assert len(apart) == 3 and spark.read.parquet(f"{out}/invalid_tickets.parquet").count() == apart[0]["rows"] > 0
    for fmt in ("parquet", "json", "csv"):
        result = dataset.dataset_verify(spark, out, fmt).collect()
        assert all(r["count_ok"] and r["digest_ok"] for r in result), fmt
    # A changed value in one table: that table's digest flag turns false.
    tampered = f"{work_dir}/tampered"
    dataset.dataset_export(spark, dict(tables, teams=tables["teams"].withColumn(
        "team_name", F.concat(F.col("team_name"), F.lit("!")))), tampered, formats=("parquet",))
    digests = [{f["digest"] for f in dataset.read_manifest(spark, d)["files"] if f["table"] == "teams"} for d in (out, tampered)]
    assert len(digests[0]) == len(digests[1]) == 1 and digests[0] != digests[1]
    # A manifest count edited by hand makes the job fail.
    edited = f"{work_dir}/edited"
    dataset.dataset_export(spark, tables, edited, formats=("parquet",))
    manifest_e = dataset.read_manifest(spark, edited)
    next(f for f in manifest_e["files"] if f["table"] == "agents")["rows"] += 1
    path = [p for p in os.listdir(f"{edited}/manifest.json") if p.startswith("part-")][0]
    with open(f"{edited}/manifest.json/{path}", "w") as handle:
        handle.write(json.dumps(manifest_e) + "\n")
    # The local file system keeps a checksum beside each file; the hand edit makes it stale.
    os.remove(f"{edited}/manifest.json/.{path}.crc")
    with pytest.raises(dataset.DatasetInvalid):
        dataset.dataset_verify(spark, edited, "parquet")
    flags = {r["table_name"]: r["count_ok"] for r in dataset.dataset_verify(spark, edited, "parquet", fail=False).collect()}
    assert flags["agents"] is False and flags["teams"] is True
    with pytest.raises(dataset.DatasetInvalid):
        dataset.dataset_verify(spark, f"{work_dir}/nothing-here", "parquet")


def test_format_roundtrip_keeps_rows(spark, sample_dir, odd_dir, work_dir):
    for i, folder in enumerate([sample_dir, odd_dir]):
        result = dataset.ticket_format_roundtrip(spark, read_table(spark, folder, "tickets"), f"{work_dir}/{i}")
        assert all(r["rows_equal"] for r in result.collect())


def test_json_array_files_read_like_json_lines(spark, work_dir):
    from ticketlens.sources.formats import read_json
    path = f"{work_dir}/teams-array.json"
    # Made-up lookup rows written as one JSON array.
    with open(path, "w") as handle:
        json.dump([{"team_id": "t1", "team_name": "Desk", "region": None}, {"team_id": "t2", "team_name": "Ops",
                                                                             "region": "EU"}], handle)
    rows = read_json(spark, path, SCHEMAS["teams"], one_array=True).collect()
    assert sorted((r["team_id"], r["region"]) for r in rows) == [("t1", None), ("t2", "EU")]


def test_json_rows_that_do_not_parse_are_an_error(spark, work_dir):
    from ticketlens.sources.formats import read_json
    with open(f"{work_dir}/teams.json", "w") as handle:
        handle.write('{"team_id": "t1"}\n{"team_id": \n')  # deliberately broken
    with pytest.raises(Exception, match="MALFORMED|Malformed|FAILFAST"):
        read_json(spark, f"{work_dir}/teams.json", SCHEMAS["teams"]).collect()


def test_manifest_names_batch_and_invalid_rows(spark, sample_dir, work_dir):
    tables = read_extract(spark, sample_dir)
    dataset.dataset_export(spark, tables, f"{work_dir}/out", formats=("parquet",), invalid=tables["tickets"].limit(3))
    manifest = dataset.read_manifest(spark, f"{work_dir}/out")
    assert (manifest["generated_batch_id"], manifest["invalid_record_count"]) == ("extract-20231001", 3)


def test_source_freshness_statuses(spark, sample_dir):
    tables = read_extract(spark, sample_dir)
    rows = {r["source_name"]: r for r in dataset.source_freshness(
        tables, "2024-12-31T00:00:00Z", "2023-10-01T00:00:00Z").collect()}
    assert rows["teams"]["status"] == "warn" and rows["teams"]["age_seconds"] == 457 * 86400
    assert rows["ticket_status_history"]["status"] in ("pass", "warn")
    empty = {n: df.limit(0) for n, df in tables.items()}
    assert {r["status"] for r in dataset.source_freshness(empty).collect()} == {"error"}
