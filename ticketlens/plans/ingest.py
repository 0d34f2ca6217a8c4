"""Incremental ingestion of the ticket feed: parse, check, quarantine, stage, watermark, audit.

The feed delivers full ticket versions as text in hourly batches. A batch
run parses the six text times strictly, gives each row its first failing
rule (quarantined with its JSON payload), skips valid rows at or below the
source watermark, stages the rest on (batch_id, ticket_id) with a content
checksum, advances the watermark and writes an audit row.

Because the staging key includes the batch and the watermark before a batch
is just the newest valid update of all earlier batches, replaying every
batch in delivery order is a set computation: a running maximum over batches
plus per-key comparisons inside each batch. ``ingest_batches_in_order`` runs
it as one plan rather than one job per batch. The running maximum is taken
in two levels (per delivery day over a bounded day table, then within each
day), so no single task sees every batch.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.canonical_json import canonical_json, sha256_hex
from ticketlens.functions.rules import instant_lit, parse_instant
from ticketlens.functions.timestamps import iso_utc_text, parse_iso_instant, timestamp_problem
from ticketlens.operators.neighbours import with_previous
from ticketlens.schemas import REQUIRED_TIMESTAMPS, TICKET_COLUMNS, TIMESTAMP_COLUMNS
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import read_table, stored
from ticketlens.sources.versioned import append_part, read_current, write_version

SOURCE_NAME = "ticket_feed"
DEFAULT_WATERMARK = "2024-06-01T00:00:00Z"
# Audit rows of ingest runs.
RUN_COLUMNS = ("run_id string, source_name string, batch_id string, status string, inserted_count int, "
               "updated_count int, quarantined_count int, watermark_before timestamp, "
               "watermark_after timestamp, started_at timestamp, finished_at timestamp, staging_path string, "
               "error_message string")

# --------------------------------------------------------------------------
# Parsing and classification
# --------------------------------------------------------------------------


def batch_hour(batch_id="batch_id") -> F.Column:
    """Delivery hour of a batch: the text after the first '-' of its id."""
    return F.regexp_extract(F.col(batch_id), r"^[^-]*-(.*)$", 1)


def with_parsed_times(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``_ts_<column>`` instants and ``_problems`` (column, reason) in table order."""
    df = feed.withColumns({f"_ts_{c}": parse_iso_instant(F.col(c)) for c in TIMESTAMP_COLUMNS})
    problems = [
        F.when(p.isNotNull(), F.struct(F.lit(c).alias("column"), p.alias("reason")))
        for c in TIMESTAMP_COLUMNS
        for p in [timestamp_problem(F.col(c), F.col(f"_ts_{c}"), c, c in REQUIRED_TIMESTAMPS)]
    ]
    return df.withColumn("_problems", F.array_compact(F.array(*problems)))


def normalise_feed_timestamps(feed: DataFrame) -> DataFrame:
    """Every feed row with its six times as UTC instants and the columns whose text is unusable."""
    df = with_parsed_times(feed)
    return df.select("batch_id", "line_no", "ticket_id",
                     *[F.col(f"_ts_{c}").alias(c) for c in TIMESTAMP_COLUMNS],
                     F.transform("_problems", lambda p: p["column"]).alias("invalid_columns"))


def classify(feed: DataFrame) -> DataFrame:
    """Feed rows with parsed times plus ``rule_name`` and ``reason`` of the first failing ingest rule."""
    df = with_parsed_times(feed)
    missing_id = F.col("ticket_id").isNull() | (F.col("ticket_id") == "")
    reversed_times = F.col("_ts_updated_at") < F.col("_ts_created_at")
    has_problem = F.size("_problems") > 0
    rule = (F.when(has_problem, F.lit("invalid_timestamp"))
            .when(missing_id, F.lit("required_ticket_id"))
            .when(reversed_times, F.lit("ticket_timestamp_order")))
    reason = (F.when(has_problem, F.col("_problems")[0]["reason"])
              .when(missing_id, F.lit("ticket_id is required"))
              .when(reversed_times, F.lit("updated_at is earlier than created_at")))
    return df.withColumn("rule_name", rule).withColumn("reason", reason)


def classify_feed_rows(feed: DataFrame) -> DataFrame:
    return classify(feed).select("batch_id", "line_no", "ticket_id", "rule_name", "reason")


def typed_ticket_columns(df: DataFrame) -> list[F.Column]:
    """The 29 ticket columns of a classified frame with parsed times in place of text."""
    return [F.col(f"_ts_{c}").alias(c) if c in TIMESTAMP_COLUMNS else F.col(c) for c in TICKET_COLUMNS]


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows with no failing rule: batch_id, line_no and the 29 columns, times parsed."""
    c = classify(feed).filter(F.col("rule_name").isNull())
    return c.select("batch_id", "line_no", *typed_ticket_columns(c))


def with_checksum(valid: DataFrame) -> DataFrame:
    """Adds ``payload`` (canonical JSON of the 29 columns) and ``record_checksum`` (its SHA-256)."""
    payload = canonical_json(valid, TICKET_COLUMNS)
    return valid.withColumn("payload", payload).withColumn("record_checksum", sha256_hex(F.col("payload")))


def ticket_row_checksum(feed: DataFrame) -> DataFrame:
    return with_checksum(valid_rows(feed)).select("batch_id", "line_no", "ticket_id", "record_checksum")


def quarantine_records(classified: DataFrame, run_id: str, source_name: str = SOURCE_NAME,
                       quarantined_at=None) -> DataFrame:
    """Quarantine records for rejected rows: the row as JSON with its rule and reason.

    Rows rejected for a timestamp keep their original texts; other rejects
    show parsed times as UTC ``Z`` text.
    """
    rejected = classified.filter(F.col("rule_name").isNotNull())
    fields = []
    for c in TICKET_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            fields.append(F.when(F.col("rule_name") == "invalid_timestamp", F.col(c))
                          .otherwise(iso_utc_text(F.col(f"_ts_{c}"))).alias(c))
        else:
            fields.append(F.col(c))
    when = instant_lit(quarantined_at) if quarantined_at is not None else F.current_timestamp()
    return rejected.select(
        F.lit(run_id).alias("run_id"), F.lit(source_name).alias("source_name"), "batch_id", "line_no",
        F.col("ticket_id").alias("record_identifier"), "rule_name", "reason",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("raw_payload"),
        when.alias("quarantined_at"))


def quarantine_feed_rows(feed: DataFrame, run_id: str | None = None, source_name: str = SOURCE_NAME) -> DataFrame:
    return quarantine_records(classify(feed), run_id or str(uuid.uuid4()), source_name)


# --------------------------------------------------------------------------
# Watermark and staging over the whole feed
# --------------------------------------------------------------------------


def rows_after_watermark(feed: DataFrame, watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Valid rows strictly newer than ``watermark`` (all valid rows when it is None)."""
    v = valid_rows(feed)
    if watermark is not None:
        v = v.filter(F.col("updated_at") > instant_lit(watermark))
    return v.select("batch_id", "line_no", "ticket_id", "updated_at")


def _accepted(feed: DataFrame, watermark) -> DataFrame:
    v = valid_rows(feed)
    if watermark is not None:
        v = v.filter(F.col("updated_at") > instant_lit(watermark))
    return with_checksum(v)


#: What tells whether a row changes its staged version.
STAGED_KEYS = ["batch_id", "ticket_id", "line_no", "updated_at", "record_checksum"]


def _change_flags(accepted: DataFrame) -> DataFrame:
    """Per staged row: is it the first of its (batch, ticket) key, and does it change the previous version?"""
    # Only the key, line, time and checksum take part in the ordered scan; payloads stay out of it.
    slim = accepted.select(*STAGED_KEYS)
    scanned = with_previous(slim, ["batch_id", "ticket_id"], ["line_no"], ["record_checksum"])
    return scanned.withColumn("_insert", F.col("_pos") == 1) \
        .withColumn("_update", (F.col("_pos") > 1) & (F.col("_prev_record_checksum") != F.col("record_checksum")))


def last_versions(accepted: DataFrame) -> DataFrame:
    """Per (batch_id, ticket_id) the row with the highest line_no: source_updated_at, record_checksum, payload.

    The per-key reduction is an aggregate (partial on the map side), so a
    key repeated many times in one batch never gathers in one task. It sorts
    rows with their payloads, so these are first dealt into parts of even
    size: a task that reads a large piece of a compressed file would
    otherwise hold all of the piece's payloads.
    """
    return accepted.hint("rebalance", "batch_id", "ticket_id").groupBy("batch_id", "ticket_id").agg(
        F.max_by(F.struct(F.col("updated_at").alias("source_updated_at"), "record_checksum", "payload"),
                 "line_no").alias("_v")) \
        .select("batch_id", "ticket_id", "_v.source_updated_at", "_v.record_checksum", "_v.payload")


def stage_ticket_versions(feed: DataFrame, watermark=None, ingested_at=None) -> DataFrame:
    """Staged versions keyed by (batch_id, ticket_id): the key's row with the highest line_no.

    Staging starts empty here, so every key is first staged by this run.
    """
    when = instant_lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    return last_versions(_accepted(feed, watermark)).withColumn("ingested_at", when)


STAGING_COLUMNS = ["batch_id", "ticket_id", "source_updated_at", "record_checksum", "payload", "ingested_at"]


def upsert_staged_versions(staged: DataFrame | None, changes: DataFrame, now) -> DataFrame:
    """Staging after applying ``changes`` (accepted rows with checksums) on key (batch_id, ticket_id).

    A new key is inserted with ``ingested_at`` = ``now``; a key whose last
    incoming row (highest line_no) carries a different checksum is rewritten
    but keeps its first ``ingested_at``; an unchanged checksum leaves the
    staged row untouched. Only keys of the incoming batches are joined; the
    rest of staging passes through unchanged.
    """
    last = last_versions(changes)
    when = instant_lit(now)
    if staged is None:
        return last.withColumn("ingested_at", when)
    last = last.select("batch_id", "ticket_id", F.struct("source_updated_at", "record_checksum", "payload").alias("_n"))
    batches = last.select("batch_id").distinct()
    touched = staged.join(batches, "batch_id", "left_semi")
    untouched = staged.join(batches, "batch_id", "left_anti")
    joined = touched.join(last, ["batch_id", "ticket_id"], "full_outer")
    rewrite = F.col("_n").isNotNull() & (F.col("record_checksum").isNull()
                                         | (F.col("record_checksum") != F.col("_n.record_checksum")))
    merged = joined.select(
        "batch_id", "ticket_id",
        F.when(rewrite, F.col("_n.source_updated_at")).otherwise(F.col("source_updated_at")).alias("source_updated_at"),
        F.when(rewrite, F.col("_n.record_checksum")).otherwise(F.col("record_checksum")).alias("record_checksum"),
        F.when(rewrite, F.col("_n.payload")).otherwise(F.col("payload")).alias("payload"),
        F.coalesce(F.col("ingested_at"), when).alias("ingested_at"))
    return untouched.select(*STAGING_COLUMNS).unionByName(merged)


def stage_into(spark: SparkSession, feed: DataFrame, staging_root: str, watermark=None) -> DataFrame:
    """Upsert the feed's accepted rows into the staging table at ``staging_root`` and return it."""
    now = datetime.now(timezone.utc)
    current = read_current(spark, staging_root)
    merged = upsert_staged_versions(current, _accepted(feed, watermark), now)
    return spark.read.parquet(write_version(spark, merged, staging_root))


def staging_change_counts(feed: DataFrame, watermark=None) -> DataFrame:
    """Per batch: new staged keys and rows that change the key's previous version."""
    # Ranges are found by sampling the rows first, so these are stored: the feed is parsed and hashed once.
    accepted = stored(_accepted(feed, watermark).select(*STAGED_KEYS), "staged-keys")
    flags = _change_flags(accepted)
    return flags.groupBy("batch_id").agg(F.count_if("_insert").alias("inserted_count"),
                                         F.count_if("_update").alias("updated_count"))


def next_watermark(feed: DataFrame, watermark=None) -> DataFrame:
    """Per batch: the watermark after ingesting it from mark ``watermark``."""
    c = classify(feed)
    w = instant_lit(watermark)
    valid = F.col("rule_name").isNull()
    if watermark is not None:
        valid = valid & (F.col("_ts_updated_at") > w)
    return c.groupBy("batch_id").agg(F.max(F.when(valid, F.col("_ts_updated_at"))).alias("_newest")) \
        .select("batch_id", w.alias("watermark_before"), F.greatest(w, F.col("_newest")).alias("watermark_after"))


def watermark_before_batches(per_batch: DataFrame, newest: str = "_newest") -> DataFrame:
    """Adds ``watermark_before``: the greatest ``newest`` over all earlier batches in delivery order.

    Delivery order is the batch hour, then the batch id. The prefix maximum
    is computed per delivery day (a table bounded by the calendar span) and
    then within each day, so it scales with the number of batches.
    """
    b = per_batch.withColumn("_hour", batch_hour()).withColumn("_day", F.substring("_hour", 1, 8))
    days = b.groupBy("_day").agg(F.max(newest).alias("_day_newest"))
    days = days.withColumn("_before_day", F.max("_day_newest").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))).select("_day", "_before_day")
    within = Window.partitionBy("_day").orderBy("_hour", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_before_in_day", F.max(newest).over(within))
    return (b.join(F.broadcast(days), "_day")
            .withColumn("watermark_before", F.greatest("_before_day", "_before_in_day"))
            .drop("_before_day", "_before_in_day", "_day"))


def _batch_marks(classified: DataFrame) -> DataFrame:
    per_batch = classified.groupBy("batch_id").agg(
        F.count_if(F.col("rule_name").isNotNull()).alias("quarantined_count"),
        F.max(F.when(F.col("rule_name").isNull(), F.col("_ts_updated_at"))).alias("_newest"))
    return watermark_before_batches(per_batch)


def feed_outline(feed: DataFrame) -> DataFrame:
    """What ordering and lateness need of each feed row, without its content."""
    return classify(feed).select("batch_id", "line_no", "ticket_id", "status", "rule_name", "_ts_updated_at")


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Valid rows at or below the watermark in force when their batch runs in delivery order.

    The outline of the feed is stored, so its rows are parsed once for the marks and the result.
    """
    return late_rows(stored(feed_outline(feed), "feed-outline"))


def marks_in_force(outline: DataFrame) -> DataFrame:
    """Per batch the watermark before its run in delivery order, null for the first."""
    return _batch_marks(outline).select("batch_id", F.col("watermark_before").alias("watermark_at"))


def late_rows(c: DataFrame) -> DataFrame:
    """The late rows of an outline."""
    marks = marks_in_force(c)
    late = (c.filter(F.col("rule_name").isNull()).join(marks, "batch_id")
            .filter(F.col("_ts_updated_at") <= F.col("watermark_at")))
    return late.select(
        "batch_id", "line_no", "ticket_id", F.col("_ts_updated_at").alias("updated_at"), "watermark_at",
        F.floor((F.unix_micros("watermark_at") - F.unix_micros("_ts_updated_at")) / 1_000_000)
        .cast("long").alias("lateness_seconds"))


def accepted_in_order(classified: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows that each batch's run stages, with checksums: valid ones newer than the watermark in force."""
    valid = classified.filter(F.col("rule_name").isNull())
    accepted = (valid.select("batch_id", "line_no", *typed_ticket_columns(valid))
                .join(marks.select("batch_id", "watermark_before"), "batch_id")
                .filter(F.col("watermark_before").isNull() | (F.col("updated_at") > F.col("watermark_before"))))
    return with_checksum(accepted).select(*STAGED_KEYS, "payload")


def replay_in_order(marks: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every batch through the incremental ingest in delivery order, as one plan.

    Returns (run results per batch, final staging rows). Starting from no
    watermark and empty staging: rows at or below the mark in force vanish
    uncounted, quarantined rows never move the mark, and a re-sent row in a
    later batch is a new key because the key includes the batch.
    """
    flags = _change_flags(accepted)
    counts = flags.groupBy("batch_id").agg(
        F.count_if("_insert").alias("_ins"), F.count_if("_update").alias("_upd"),
        F.max("updated_at").alias("_accepted_newest"))
    runs = (marks.join(counts, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("quarantined_count") > 0, "partial").otherwise("succeeded").alias("status"),
        F.coalesce("_ins", F.lit(0)).cast("int").alias("inserted_count"),
        F.coalesce("_upd", F.lit(0)).cast("int").alias("updated_count"),
        F.col("quarantined_count").cast("int").alias("quarantined_count"),
        "watermark_before",
        F.greatest("watermark_before", "_accepted_newest").alias("watermark_after")))
    return runs, last_versions(accepted)


def held_classified(feed: DataFrame) -> DataFrame:
    """The classified feed, kept for several uses instead of parsing it for each; the caller releases it."""
    return classify(feed).drop("_problems").persist(StorageLevel.MEMORY_AND_DISK)


def ingest_batches_in_order(spark: SparkSession, feed: DataFrame, state_dir: str,
                            source_name: str = SOURCE_NAME, classified: DataFrame | None = None) -> DataFrame:
    """Replay the feed in delivery order and persist quarantine records, final staging, audit rows and watermark.

    Batches that already have a final audit row in ``state_dir`` are skipped,
    so a restart after a stop resumes at the first unaudited batch; the
    watermark each batch sees comes from the feed itself and is therefore
    the same on a rerun. The audit rows are committed last. ``classified`` is
    the feed as ``held_classified`` gives it, for a caller that uses it too.
    """
    # The classified feed feeds the batch marks, the staged rows and the counts.
    held = None if classified is not None else held_classified(feed)
    classified = classified if held is None else held
    done = read_current(spark, f"{state_dir}/runs", RUN_COLUMNS)
    now = datetime.now(timezone.utc)
    run_id = str(uuid.uuid4())
    rejected = quarantine_records(classified, run_id, source_name, now)
    if done is not None:
        finished = done.filter(F.col("status").isin("succeeded", "partial")).select("batch_id").distinct()
        rejected = rejected.join(finished, "batch_id", "left_anti").select(*rejected.columns)
    # This write comes first as it scans the held feed once. Two scans of one plan would each parse the feed to hold it.
    append_part(spark, rejected.withColumn("run_id", F.concat("run_id", F.lit("-"), "batch_id")), f"{state_dir}/quarantine")
    # Stored marks have a known size, so the planner can send a small table of them to the rows instead of shuffling these.
    marks = stored(_batch_marks(classified), "batch-marks")
    # Staging and change counts both need the checksums. Payloads are wide, so they are held on disk only.
    accepted = accepted_in_order(classified, marks).persist(StorageLevel.DISK_ONLY)
    runs, staging = replay_in_order(marks, accepted)
    if done is not None:
        runs = runs.join(finished, "batch_id", "left_anti")
        staging = staging.join(finished, "batch_id", "left_anti")
    staging_path = f"{state_dir}/staging/run={run_id}"
    (staging.withColumn("ingested_at", instant_lit(now)).withColumn("_source_path", F.lit(staging_path))
     .write.mode("errorifexists").parquet(staging_path))
    audit = runs.select(
        F.concat(F.lit(run_id + "-"), F.col("batch_id")).alias("run_id"), F.lit(source_name).alias("source_name"),
        "batch_id", "status", "inserted_count", "updated_count", "quarantined_count", "watermark_before",
        "watermark_after", instant_lit(now).alias("started_at"), F.current_timestamp().alias("finished_at"),
        F.lit(staging_path).alias("staging_path"), F.lit(None).cast("string").alias("error_message"))
    append_part(spark, audit, f"{state_dir}/runs")
    accepted.unpersist()
    if held is not None:
        held.unpersist()
    result = read_current(spark, f"{state_dir}/runs", RUN_COLUMNS)
    return (result.filter(F.col("status").isin("succeeded", "partial"))
            .select("batch_id", "status", "inserted_count", "updated_count", "quarantined_count",
                    "watermark_before", "watermark_after"))


# --------------------------------------------------------------------------
# One audited batch run with persistent state
# --------------------------------------------------------------------------


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantine records of finished runs. Those of a run that stopped before its audit row were stored again by the next."""
    finished = read_current(spark, f"{state_dir}/runs", RUN_COLUMNS).where(F.col("status").isin("succeeded", "partial"))
    return read_current(spark, f"{state_dir}/quarantine").join(finished.select("run_id"), "run_id", "left_semi")


def _audit_row(spark, **values) -> DataFrame:
    names = [f.split(" ")[0] for f in RUN_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], RUN_COLUMNS)


def current_watermark(spark: SparkSession, state_dir: str, source_name: str = SOURCE_NAME):
    """The newest watermark a finished run of ``source_name`` left (None before the first)."""
    runs = read_current(spark, f"{state_dir}/runs", RUN_COLUMNS)
    if runs is None:
        return None
    row = (runs.filter((F.col("source_name") == source_name) & F.col("status").isin("succeeded", "partial"))
           .agg(F.max("watermark_after")).first())
    return row[0] if row else None


def current_staging(spark: SparkSession, state_dir: str, batch_id: str | None = None) -> DataFrame | None:
    """Staged rows of each batch's latest finished run (only batch ``batch_id`` when given).

    Each finished run names the folder holding its batch's staged keys, so a
    run that touches one batch reads one folder, whatever the number of
    batches staged before.
    """
    runs = read_current(spark, f"{state_dir}/runs", RUN_COLUMNS)
    if runs is None:
        return None
    finished = runs.filter(F.col("status").isin("succeeded", "partial") & F.col("staging_path").isNotNull())
    if batch_id is not None:
        finished = finished.filter(F.col("batch_id") == batch_id)
    latest = finished.groupBy("batch_id").agg(F.max_by("staging_path", "finished_at").alias("p"))
    paths = sorted({r["p"] for r in latest.collect()})
    if not paths:
        return None
    staged = spark.read.parquet(*paths)
    if batch_id is not None:
        return staged.filter(F.col("batch_id") == batch_id)
    return staged.join(latest.select("batch_id", F.col("p").alias("_path")), "batch_id") \
        .filter(F.col("_source_path") == F.col("_path")).drop("_path")


def incremental_ticket_ingest(spark: SparkSession, batch_rows: DataFrame, batch_id: str, state_dir: str,
                              source_name: str = SOURCE_NAME, watermark="stored") -> DataFrame:
    """Ingest one feed batch with audit, quarantine, staging upsert and watermark.

    ``watermark`` is the mark before the run: by default the one stored by
    the previous run in ``state_dir``. The run appends a ``running`` audit
    row, writes its quarantine records (committed on their own, so a replay
    quarantines the same rows again under a new run id), then writes the
    batch's new staged state and finally the audit row with counts and the
    new mark. Readers only trust staging and marks of finished runs, so a
    failure leaves both unchanged; it is recorded as ``failed``.
    """
    run_id = str(uuid.uuid4())
    started = datetime.now(timezone.utc)
    before = current_watermark(spark, state_dir, source_name) if watermark == "stored" else parse_instant(watermark)
    append_part(spark, _audit_row(spark, run_id=run_id, source_name=source_name, batch_id=batch_id,
                                  status="running", watermark_before=before, started_at=started),
                f"{state_dir}/runs")
    try:
        c = classify(batch_rows.filter(F.col("batch_id") == batch_id)).cache()
        append_part(spark, quarantine_records(c, run_id, source_name, started), f"{state_dir}/quarantine")
        valid = c.filter(F.col("rule_name").isNull())
        accepted = valid.select("batch_id", "line_no", *typed_ticket_columns(valid))
        if before is not None:
            accepted = accepted.filter(F.col("updated_at") > instant_lit(before))
        accepted = with_checksum(accepted)
        previous = current_staging(spark, state_dir, batch_id)
        stored = previous
        if stored is not None:
            stored = stored.select(
                "ticket_id", F.col("record_checksum").alias("_stored"), F.col("ingested_at").alias("_first"))
        else:
            stored = spark.createDataFrame([], "ticket_id string, _stored string, _first timestamp")
        scanned = with_previous(accepted, ["ticket_id"], ["line_no"], ["record_checksum"])
        flags = (scanned.join(stored, "ticket_id", "left")
                 .withColumn("_prev", F.when(F.col("_pos") == 1, F.col("_stored"))
                             .otherwise(F.col("_prev_record_checksum")))
                 .withColumn("_is_new", F.col("_stored").isNull() & (F.col("_pos") == 1)))
        counts = flags.agg(
            F.count_if("_is_new").alias("ins"),
            F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("record_checksum"))).alias("upd"),
            F.max("updated_at").alias("newest")).first()
        quarantined = c.filter(F.col("rule_name").isNotNull()).count()
        latest = flags.groupBy("ticket_id").agg(
            F.max_by(F.struct(F.col("updated_at").alias("source_updated_at"), "record_checksum", "payload",
                              F.col("_first")), "line_no").alias("_v"))
        changed = latest.select(F.lit(batch_id).alias("batch_id"), "ticket_id", "_v.source_updated_at",
                                "_v.record_checksum", "_v.payload",
                                F.coalesce("_v._first", instant_lit(started)).alias("ingested_at"))
        if previous is not None:
            kept = previous.join(changed.select("ticket_id"), "ticket_id", "left_anti")
            changed = changed.unionByName(kept.select(*changed.columns))
        path = f"{state_dir}/staging/run={run_id}"
        changed.withColumn("_source_path", F.lit(path)).write.mode("errorifexists").parquet(path)
        after = max([x for x in (before, counts["newest"]) if x is not None], default=None)
        status = "partial" if quarantined else "succeeded"
        final = dict(run_id=run_id, source_name=source_name, batch_id=batch_id, status=status,
                     inserted_count=int(counts["ins"]), updated_count=int(counts["upd"]),
                     quarantined_count=int(quarantined), watermark_before=before, watermark_after=after,
                     started_at=started, finished_at=datetime.now(timezone.utc), staging_path=path)
        c.unpersist()
    except Exception as error:
        append_part(spark, _audit_row(spark, run_id=run_id, source_name=source_name, batch_id=batch_id,
                                      status="failed", watermark_before=before, started_at=started,
                                      finished_at=datetime.now(timezone.utc), error_message=str(error)),
                    f"{state_dir}/runs")
        raise
    append_part(spark, _audit_row(spark, **final), f"{state_dir}/runs")
    return _audit_row(spark, **final).select(
        "batch_id", "status", "inserted_count", "updated_count", "quarantined_count", "watermark_before",
        "watermark_after")


def recent_runs(runs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent runs by start time, with status, counts and watermarks.

    A run logs a row when it starts and one when it ends; the latter counts. Runs of one replay start
    together and follow the hour of their batch, newest first.
    """
    last = (runs.groupBy("run_id").agg(F.max_by(F.struct(*runs.columns), F.coalesce("finished_at", F.lit(0).cast("timestamp"))).alias("r"))
            .select("r.*"))
    return (last.orderBy(F.col("started_at").desc(), F.substring_index("batch_id", "-", -1).desc(), F.col("batch_id").desc())
            .limit(n)
            .select("run_id", "batch_id", "status", "inserted_count", "updated_count", "quarantined_count",
                    "watermark_before", "watermark_after", "started_at", "finished_at"))


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def _feed(spark, folder):
    return read_table(spark, folder, "ticket_feed")


def normalise_feed_timestamps_job(spark, folder):
    return normalise_feed_timestamps(_feed(spark, folder))


def classify_feed_rows_job(spark, folder):
    return classify_feed_rows(_feed(spark, folder))


def quarantine_feed_rows_job(spark, folder, source_name=SOURCE_NAME, work_dir=None):
    """Quarantine the feed's rejected rows into a fresh quarantine table and return its records."""
    root = f"{work_dir or new_work_dir(spark, 'quarantine')}/quarantine"
    return spark.read.parquet(append_part(spark, quarantine_feed_rows(_feed(spark, folder), source_name=source_name),
                                          root))


def ticket_row_checksum_job(spark, folder):
    return ticket_row_checksum(_feed(spark, folder))


def rows_after_watermark_job(spark, folder, watermark=DEFAULT_WATERMARK):
    return rows_after_watermark(_feed(spark, folder), watermark)


def stage_ticket_versions_job(spark, folder, watermark=None, work_dir=None):
    """Stage the whole feed into a fresh (empty) staging table and return the staged rows."""
    root = f"{work_dir or new_work_dir(spark, 'staging')}/staging"
    return stage_into(spark, _feed(spark, folder), root, watermark)


def staging_change_counts_job(spark, folder, watermark=None):
    return staging_change_counts(_feed(spark, folder), watermark)


def next_watermark_job(spark, folder, watermark=None):
    return next_watermark(_feed(spark, folder), watermark)


def late_feed_rows_job(spark, folder):
    return late_feed_rows(_feed(spark, folder))


def ingest_batches_in_order_job(spark, folder, state_dir=None):
    return ingest_batches_in_order(spark, _feed(spark, folder), state_dir or new_work_dir(spark, "ingest"))


def first_batch(feed: DataFrame) -> str | None:
    """Id of the first batch in delivery order."""
    row = feed.select("batch_id").distinct().orderBy(batch_hour(), "batch_id").first()
    return row[0] if row else None


def incremental_ticket_ingest_job(spark, folder, batch_id=None, state_dir=None):
    """Ingest one batch (default: the first in delivery order) into fresh state."""
    feed = _feed(spark, folder)
    batch_id = batch_id or first_batch(feed)
    return incremental_ticket_ingest(spark, feed, batch_id, state_dir or new_work_dir(spark, "ingest"))


def recent_runs_job(spark, folder, state_dir=None):
    """Replay the feed into fresh state, then list the twenty most recent runs."""
    state = state_dir or new_work_dir(spark, "ingest")
    ingest_batches_in_order(spark, _feed(spark, folder), state)
    return recent_runs(read_current(spark, f"{state}/runs", RUN_COLUMNS))
