"""Extract datasets as a whole: counts, fingerprints, export with manifest, verify, load, freshness.

The fingerprint of a table is order-independent: each row's SHA-256 over
canonical JSON is cut into four 60-bit slices that are summed exactly over
all rows; the count and the four sums are hashed again. It is one map-side
aggregate per table, so copies in any file layout or order can be compared
without sorting, and a changed value anywhere changes the digest.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ticketlens.functions.canonical_json import row_digest
from ticketlens.functions.rules import instant_lit
from ticketlens.operators.dedup import pick_per_key
from ticketlens.plans.quality import dataset_validation_report
from ticketlens.schemas import EXTRACT_TABLES, PRIMARY_KEYS, SCHEMAS
from ticketlens.session import new_work_dir, run_concurrently
from ticketlens.sources.formats import read_format, write_format
from ticketlens.sources.tables import FILE_ORDER, read_extract, read_table
from ticketlens.sources.versioned import append_group, read_group

SCHEMA_VERSION = "2.0"
#: File name of rows kept apart from the tickets.
INVALID = "invalid_tickets"
SLICES = 4
SLICE_HEX = 15


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each extract table, repeats included."""
    return _union([tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                              "row_count")
                   for n in EXTRACT_TABLES])


def table_digest(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """One row: table_name, row_count and the order-independent digest of the table's rows."""
    d = df.select(row_digest(df, columns or SCHEMAS[name].fieldNames()).alias("_d"))
    sums = [F.sum(F.conv(F.substring("_d", SLICE_HEX * k + 1, SLICE_HEX), 16, 10).cast("decimal(38,0)"))
            for k in range(SLICES)]
    agg = d.agg(F.count(F.lit(1)).alias("row_count"), *[s.alias(f"_s{k}") for k, s in enumerate(sums)])
    text = F.concat_ws("|", F.col("row_count").cast("string"),
                       *[F.coalesce(F.col(f"_s{k}").cast("string"), F.lit("0")) for k in range(SLICES)])
    return agg.select(F.lit(name).alias("table_name"), "row_count", F.sha2(text, 256).alias("digest"))


def dataset_fingerprint(tables: dict[str, DataFrame]) -> DataFrame:
    """Per extract table and for the whole dataset (``*``): row count and order-independent digest."""
    per_table = _union([table_digest(tables[n], n) for n in EXTRACT_TABLES])
    # Eight rows: combine them in one small aggregate.
    whole = per_table.agg(
        F.sum("row_count").cast("long").alias("row_count"),
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat("table_name", F.lit("="), "digest"))), "\n"),
               256).alias("digest"))
    return per_table.unionByName(whole.select(F.lit("*").alias("table_name"), "row_count", "digest"))


# --------------------------------------------------------------------------
# Export and verify
# --------------------------------------------------------------------------

FORMATS = ("json", "csv", "parquet")
MANIFEST = "manifest.json"


def dataset_export(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                   formats=FORMATS, invalid: DataFrame | None = None) -> DataFrame:
    """Write each table in each format, invalid rows apart, then the manifest (last).

    The manifest has a short header and under ``files`` one record per file: table, format, file name, rows and
    digest. Returns one row per (table, format) written with its row count.
    """
    found = {r["table_name"]: r for r in dataset_fingerprint(tables).collect()}
    contents = {name: (tables[name].select(*SCHEMAS[name].fieldNames()), found[name]["row_count"], found[name]["digest"])
                for name in EXTRACT_TABLES}
    if invalid is not None:
        contents[INVALID] = (invalid, invalid.count(), None)
    rejected = contents[INVALID][1] if invalid is not None else 0
    files = [{"table": name, "format": fmt, "file": f"{name}.{fmt}", "rows": rows, "digest": digest}
             for name, (_, rows, digest) in contents.items() for fmt in formats]
    # Independent files: written side by side; the manifest follows only when all are done.
    run_concurrently([partial(write_format, contents[f["table"]][0], f"{out_dir}/{f['file']}", f["format"]) for f in files])
    first, last, batch = tables["tickets"].agg(F.min(F.to_date("created_at")).cast("string"), F.max(F.to_date("created_at")).cast("string"),
                                               F.min("generated_batch_id")).first()
    manifest = {"schema_version": SCHEMA_VERSION, "written_at": datetime.now(timezone.utc).isoformat(), "generated_batch_id": batch,
                "tickets_created": [first, last], "invalid_record_count": rejected, "dataset_digest": found["*"]["digest"], "files": files}
    (spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{out_dir}/{MANIFEST}"))
    return spark.createDataFrame([(f["table"], f["format"], f["rows"]) for f in files if f["table"] != INVALID],
                                 "table_name string, file_format string, row_count bigint")


class DatasetInvalid(RuntimeError):
    """The exported dataset does not match its manifest."""


def read_manifest(spark: SparkSession, export_dir: str) -> dict:
    try:
        lines = spark.read.text(f"{export_dir}/{MANIFEST}").collect()
    except AnalysisException as error:
        raise DatasetInvalid(f"manifest missing in {export_dir}") from error
    if not lines:
        raise DatasetInvalid(f"manifest empty in {export_dir}")
    return json.loads(lines[0]["value"])


def dataset_verify(spark: SparkSession, export_dir: str, fmt: str = "parquet", fail: bool = True) -> DataFrame:
    """Compare an export with its manifest: files present, counts equal, digests equal.

    Raises ``DatasetInvalid`` when the manifest or a file is missing, or
    (with ``fail``) when any count or digest differs.
    """
    expected = {f["table"]: f for f in read_manifest(spark, export_dir)["files"] if f["format"] == fmt}
    results = []
    for name in EXTRACT_TABLES:
        path = f"{export_dir}/{name}.{fmt}"
        try:
            df = read_format(spark, path, fmt, SCHEMAS[name])
        except AnalysisException as error:
            raise DatasetInvalid(f"missing file for {name}: {path}") from error
        results.append(table_digest(df, name))
    actual = {r["table_name"]: (r["row_count"], r["digest"]) for r in _union(results).collect()}
    rows = []
    for name in EXTRACT_TABLES:
        if name not in expected:
            raise DatasetInvalid(f"the manifest names no {fmt} file for {name}")
        n, digest = expected[name]["rows"], expected[name]["digest"]
        rows.append((name, n, actual[name][0], n == actual[name][0], digest == actual[name][1]))
    if fail and not all(r[3] and r[4] for r in rows):
        bad = [r[0] for r in rows if not (r[3] and r[4])]
        raise DatasetInvalid(f"export differs from its manifest for: {', '.join(bad)}")
    return spark.createDataFrame(
        rows, "table_name string, manifest_rows bigint, actual_rows bigint, count_ok boolean, digest_ok boolean")


def ticket_format_roundtrip(spark: SparkSession, tickets: DataFrame, work_dir: str, formats=FORMATS) -> DataFrame:
    """Write tickets in each format, read back with the declared schema, compare as multisets.

    Multisets are compared by count and order-independent digest (one
    aggregate per side, no sort or shuffle of rows). For CSV an empty string
    and a null are indistinguishable, so both sides map empty strings to null.
    """
    source = tickets.select(*SCHEMAS["tickets"].fieldNames())
    string_cols = [f.name for f in SCHEMAS["tickets"].fields if f.dataType.simpleString() == "string"]

    def blank_to_null(df: DataFrame) -> DataFrame:
        return df.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) if c in string_cols
                           else F.col(c) for c in df.columns])

    rows = []
    for fmt in formats:
        path = f"{work_dir}/tickets.{fmt}"
        write_format(source, path, fmt)
        back = read_format(spark, path, fmt, SCHEMAS["tickets"])
        left, right = (blank_to_null(source), blank_to_null(back)) if fmt == "csv" else (source, back)
        sides = table_digest(left, "tickets").withColumn("side", F.lit("source")).unionByName(
            table_digest(right, "tickets").withColumn("side", F.lit("back"))).collect()
        d = {r["side"]: (r["row_count"], r["digest"]) for r in sides}
        rows.append((fmt, d["back"][0], d["source"] == d["back"]))
    return spark.createDataFrame(rows, "file_format string, row_count bigint, rows_equal boolean")


# --------------------------------------------------------------------------
# Loading
# --------------------------------------------------------------------------

# The table that records each batch loaded.
LEDGER = "sample_loads"
# Unique keys per table beyond the primary key.
EXTRA_UNIQUE_KEYS = {"sla_rules": [["priority"]], "ticket_status_history": [["ticket_id", "sequence"]]}


def _insertable(source: DataFrame, target: DataFrame | None, keys: list[list[str]]) -> DataFrame:
    """Source rows that are first in file order for each unique key and whose keys are new to the target."""
    rows = source
    for key in keys:
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        firsts = pick_per_key(source.filter(keyed).select(*key, FILE_ORDER), key, [F.col(FILE_ORDER)])
        # Null keys never conflict, as in a unique constraint.
        allowed = firsts.select(FILE_ORDER).unionByName(source.filter(~keyed).select(FILE_ORDER))
        rows = rows.join(allowed, FILE_ORDER, "left_semi")
        if target is not None:
            rows = rows.join(target.filter(keyed).select(*key).distinct(), key, "left_anti")
    return rows


def full_dataset_load(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str,
                      loaded_at: datetime | None = None) -> DataFrame:
    """Load the eight tables all or nothing, gated on the validation report.

    When the report fails nothing is written and every ``inserted_rows`` is
    0. Otherwise each table, parents first, inserts the rows whose unique
    keys are new (the first row in file order wins), stamped with
    ``loaded_at``, and the extract's batch is recorded once in a load
    ledger. One commit publishes the eight tables and the ledger together. Loading the same extract again inserts nothing; a later
    delivery of a known batch inserts its new keys.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    report = dataset_validation_report(tables).collect()
    passed = bool(report) and all(r["passed"] for r in report)
    source_rows = {r["table_name"]: r["record_count"] for r in report}
    inserted = {n: 0 for n in EXTRACT_TABLES}
    if passed:
        batch = tables["tickets"].agg(F.min("generated_batch_id")).first()[0]
        ledger = read_group(spark, warehouse, LEDGER)
        already = ledger is not None and ledger.filter(F.col("generated_batch_id") == batch).limit(1).count() > 0
        new = {}
        for name in EXTRACT_TABLES:
            target = read_group(spark, warehouse, name)
            keys = [[PRIMARY_KEYS[name]]] + EXTRA_UNIQUE_KEYS.get(name, [])
            rows = _insertable(tables[name], target, keys)
            new[name] = rows.select(*SCHEMAS[name].fieldNames()).withColumn("loaded_at", instant_lit(loaded_at))
        new[LEDGER] = spark.createDataFrame([] if already else [(str(uuid.uuid4()), batch, loaded_at)],
                                            "load_id string, generated_batch_id string, loaded_at timestamp")
        path = append_group(spark, new, warehouse)
        inserted = {name: spark.read.parquet(f"{path}/{name}").count() for name in EXTRACT_TABLES}
    rows = [(n, source_rows.get(n, 0), inserted[n], source_rows.get(n, 0) - inserted[n], passed)
            for n in EXTRACT_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, inserted_rows bigint, existing_rows bigint, passed boolean")


def source_freshness(tables: dict[str, DataFrame], as_of="2024-12-31T00:00:00Z", loaded_at=None) -> DataFrame:
    """Per source: newest load time (``changed_at`` for history), its age at ``as_of``, and a status.

    Every row of the seven other tables carries ``loaded_at`` (the load
    time ``loaded_at``; the current time when not given).
    """
    stamp = instant_lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    frames = []
    for name in EXTRACT_TABLES:
        value = F.col("changed_at") if name == "ticket_status_history" else stamp
        frames.append(tables[name].agg(F.max(value).alias("max_loaded_at"))
                      .select(F.lit(name).alias("source_name"), "max_loaded_at"))
    age = F.floor((F.unix_micros(instant_lit(as_of)) - F.unix_micros("max_loaded_at")) / 1_000_000).cast("long")
    return _union(frames).select(
        "source_name", "max_loaded_at", age.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age > 365 * 86400, "warn").otherwise("pass").alias("status"))


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def table_row_counts_job(spark, folder):
    return table_row_counts(read_extract(spark, folder))


def dataset_fingerprint_job(spark, folder):
    return dataset_fingerprint(read_extract(spark, folder))


def dataset_export_job(spark, folder, out_dir=None, with_defects=True):
    from ticketlens.plans.lifecycle import inject_ticket_defects
    tables = read_extract(spark, folder)
    invalid = inject_ticket_defects(tables["tickets"]) if with_defects else None
    return dataset_export(spark, tables, out_dir or new_work_dir(spark, "export"), invalid=invalid)


def dataset_verify_job(spark, folder, export_dir=None, fmt="parquet"):
    """Export the extract to a fresh folder, then verify it against its manifest."""
    out = export_dir or new_work_dir(spark, "export")
    if export_dir is None:
        dataset_export(spark, read_extract(spark, folder), out, formats=(fmt,))
    return dataset_verify(spark, out, fmt)


def ticket_format_roundtrip_job(spark, folder, work_dir=None):
    return ticket_format_roundtrip(spark, read_table(spark, folder, "tickets"),
                                   work_dir or new_work_dir(spark, "roundtrip"))


def full_dataset_load_job(spark, folder, warehouse=None):
    return full_dataset_load(spark, read_extract(spark, folder, file_order=True),
                             warehouse or new_work_dir(spark, "warehouse"))


def source_freshness_job(spark, folder, as_of="2024-12-31T00:00:00Z", loaded_at=None):
    return source_freshness(read_extract(spark, folder), as_of, loaded_at)
