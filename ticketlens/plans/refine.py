"""Bronze, silver, current and gold layers of ticket versions, and versioned history.

* bronze: raw feed rows, untouched, tagged with their batch and format;
* silver: typed tickets; rows without id, without usable creation or update
  time, or updated before creation are rejected with the rule name;
* current: one row per ticket, the newest version across the ticket table
  and the feed;
* gold: per-priority ticket and breach counts over current;
* SCD2 history: one row per ticket version with validity interval, and the
  table as it stood at any past instant.

All reductions "one row per key" use map-side partial aggregation
(``operators.dedup.pick_per_key``); SCD2 needs one window per ticket.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit
from ticketlens.operators.dedup import newest_first, pick_per_key
from ticketlens.operators.neighbours import with_max_before, with_next
from ticketlens.plans.ingest import batch_hour, with_parsed_times
from ticketlens.plans.marts import gold_priority_metrics
from ticketlens.schemas import INTEGER_COLUMNS, TICKET_COLUMNS, TIMESTAMP_COLUMNS
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import FILE_ORDER, read_table, stored
from ticketlens.sources.versioned import (
    append_part,
    read_current,
    read_latest_partitions,
    write_partitions,
    write_version,
)

SOURCE_FORMAT = "parquet"


# --------------------------------------------------------------------------
# Bronze and silver
# --------------------------------------------------------------------------


def bronze_tag_batches(feed: DataFrame, source_format: str = SOURCE_FORMAT) -> DataFrame:
    """Raw feed rows unchanged plus ``_batch_id`` and ``_source_format``."""
    return feed.withColumn("_batch_id", F.col("batch_id")).withColumn("_source_format", F.lit(source_format))


def write_bronze(spark: SparkSession, bronze: DataFrame, root: str) -> str:
    """Append bronze rows partitioned by batch; a batch written again replaces its earlier rows."""
    return write_partitions(spark, bronze, root, "_batch_id")


def read_bronze(spark: SparkSession, root: str) -> DataFrame | None:
    return read_latest_partitions(spark, root, "_batch_id")


def silver_split(feed: DataFrame) -> DataFrame:
    """Typed feed rows with ``_rule``: null when clean, else the first failing silver rule.

    Times parse strictly (an invalid time becomes null); priority is
    upper-cased with padding kept; integers become int.
    """
    df = with_parsed_times(feed)
    missing_id = F.col("ticket_id").isNull() | (F.col("ticket_id") == "")
    no_time = F.col("_ts_created_at").isNull() | F.col("_ts_updated_at").isNull()
    reversed_times = F.col("_ts_updated_at") < F.col("_ts_created_at")
    rule = (F.when(missing_id, F.lit("required_ticket_id"))
            .when(no_time, F.lit("required_timestamp"))
            .when(reversed_times, F.lit("ticket_timestamp_order")))
    typed = []
    for c in TICKET_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            typed.append(F.col(f"_ts_{c}").alias(c))
        elif c in INTEGER_COLUMNS:
            typed.append(F.col(c).cast("int").alias(c))
        elif c == "priority":
            typed.append(F.upper("priority").alias("priority"))
        else:
            typed.append(F.col(c))
    return df.select("batch_id", "line_no", *typed, rule.alias("_rule"))


def silver_tickets(feed: DataFrame) -> DataFrame:
    """Clean silver rows: batch_id, line_no and the 29 typed ticket columns."""
    return silver_split(feed).filter(F.col("_rule").isNull()).drop("_rule")


def silver_rejects(feed: DataFrame) -> DataFrame:
    return silver_split(feed).filter(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule_name")


def _feed_order() -> list:
    """Tie-break of feed rows: earlier batch hour, then batch id, then lower line number."""
    return [batch_hour(), F.col("batch_id"), F.col("line_no")]


def latest_ticket_versions(silver: DataFrame) -> DataFrame:
    """Newest silver version per ticket_id; ties: earlier batch hour, batch id, lower line_no."""
    return pick_per_key(silver, ["ticket_id"], [newest_first("updated_at"), *_feed_order()]) \
        .select("batch_id", "line_no", *TICKET_COLUMNS)


def distinct_ticket_versions(silver: DataFrame) -> DataFrame:
    """One row per (ticket_id, updated_at): the first seen, with the number of copies."""
    order = F.struct(batch_hour().alias("h"), F.col("batch_id").alias("b"), F.col("line_no").alias("l"))
    return silver.groupBy("ticket_id", "updated_at").agg(
        F.min_by(F.struct("batch_id", "line_no", "status", "priority"), order).alias("_r"),
        F.count(F.lit(1)).alias("copies"),
    ).select("ticket_id", "updated_at", "_r.batch_id", "_r.line_no", "_r.status", "_r.priority", "copies")


def merge_current(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest version per ticket across the current table and the changes.

    Ties prefer a current row (the first in file order when repeated), then
    the earlier batch hour, then the lower line number. ``current`` needs
    ``_file_order``; ``changes`` needs ``batch_id`` and ``line_no``. Merging
    the same changes again returns the same rows.
    """
    cur = current.select(*TICKET_COLUMNS, F.lit(0).alias("_src"), F.col(FILE_ORDER),
                         F.lit(None).cast("string").alias("_hour"), F.lit(None).cast("string").alias("_batch"),
                         F.lit(None).cast("long").alias("_line"))
    chg = changes.select(*TICKET_COLUMNS, F.lit(1).alias("_src"),
                         F.lit(None).cast(cur.schema[FILE_ORDER].dataType).alias(FILE_ORDER),
                         batch_hour().alias("_hour"), F.col("batch_id").alias("_batch"),
                         F.col("line_no").alias("_line"))
    both = cur.unionByName(chg)
    order = [newest_first("updated_at"), F.col("_src"), F.col(FILE_ORDER), F.col("_hour"), F.col("_batch"),
             F.col("_line")]
    return pick_per_key(both, ["ticket_id"], order).select(*TICKET_COLUMNS)


def merge_current_tickets(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Current tickets: the ticket table merged with the feed's latest versions."""
    return merge_current(tickets, latest_ticket_versions(silver_tickets(feed)))


def ticket_medallion_refresh(spark: SparkSession, tickets: DataFrame, feed: DataFrame, lake: str) -> DataFrame:
    """Refresh every layer under ``lake`` and return the current ticket table.

    Bronze is written per batch (a batch written again replaces itself),
    silver rejects are appended with their rule, and current and gold are
    committed as new versions. The same input always yields the same
    layers, so a rerun changes nothing readers can see.
    """
    tagged = bronze_tag_batches(feed)
    write_bronze(spark, tagged, f"{lake}/bronze")
    bronze = read_bronze(spark, f"{lake}/bronze").drop("_batch_id", "_source_format")
    split = silver_split(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    write_version(spark, split.filter(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule_name"),
                  f"{lake}/silver_rejects")
    write_version(spark, split.filter(F.col("_rule").isNull()).drop("_rule"), f"{lake}/silver")
    split.unpersist()
    silver = read_current(spark, f"{lake}/silver")
    current_path = write_version(spark, merge_current(tickets, silver), f"{lake}/current")
    current = spark.read.parquet(current_path)
    write_version(spark, gold_priority_metrics(current), f"{lake}/gold_priority_metrics")
    return current


# --------------------------------------------------------------------------
# Versioned history (SCD2)
# --------------------------------------------------------------------------

SCD2_COLUMNS = ["status", "priority", "assigned_team_id", "resolved_at"]


def snapshot_rows(tickets: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per (snapshot, ticket): the ticket table first, then each feed batch in delivery order."""
    first = pick_per_key(tickets.select("ticket_id", "updated_at", *SCD2_COLUMNS, FILE_ORDER),
                         ["ticket_id"], [newest_first("updated_at"), F.col(FILE_ORDER)])
    first = first.select("ticket_id", "updated_at", *SCD2_COLUMNS, F.lit(0).alias("_snap"),
                         F.lit("").alias("_hour"), F.lit("").alias("_batch"))
    per_batch = pick_per_key(silver.select("batch_id", "ticket_id", "updated_at", "line_no", *SCD2_COLUMNS),
                             ["batch_id", "ticket_id"], [newest_first("updated_at"), F.col("line_no")])
    per_batch = per_batch.select("ticket_id", "updated_at", *SCD2_COLUMNS, F.lit(1).alias("_snap"),
                                 batch_hour().alias("_hour"), F.col("batch_id").alias("_batch"))
    return first.unionByName(per_batch)


def opened_versions(snapshots: DataFrame) -> DataFrame:
    """Versions that ordered snapshots open: a row opens one when it is newer than every earlier row of its ticket.

    The open version's ``valid_from`` is always the running maximum of
    earlier updates, so "newer than the open version" is "newer than all
    earlier snapshots of the ticket".
    """
    return (with_max_before(snapshots, ["ticket_id"], ["_snap", "_hour", "_batch"], "updated_at", "_before")
            .filter(F.col("_before").isNull() | (F.col("updated_at") > F.col("_before")))
            .select("ticket_id", F.col("updated_at").alias("valid_from"), *SCD2_COLUMNS))


def with_validity(opened: DataFrame) -> DataFrame:
    """Opened versions with ``valid_to``: when the ticket's next version opens, null for the current one."""
    versions = with_next(opened, "ticket_id", ["valid_from"], "valid_from", "_valid_to")
    return versions.select("ticket_id", "valid_from", F.when(F.col("_valid_to_exists"), F.col("_valid_to")).alias("valid_to"),
                           *SCD2_COLUMNS)


def scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Versioned history of ordered snapshots. Both per-ticket scans split a ticket with very many snapshots across tasks."""
    return with_validity(opened_versions(snapshots))


def ticket_scd2_snapshot(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    return scd2_versions(snapshot_rows(tickets, silver_tickets(feed)))


def tickets_as_of(versions: DataFrame, ts="2024-06-30T00:00:00Z") -> DataFrame:
    """The version of each ticket valid at instant ``ts``."""
    at = instant_lit(ts)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def _against_history(rows: DataFrame, time: str, stored: DataFrame | None) -> DataFrame:
    """``rows`` plus ``_open`` (when the ticket's open version began), ``_known`` and ``_opens`` (``time`` is newer)."""
    if stored is None:
        rows = rows.withColumn("_open", F.lit(None).cast("timestamp")).withColumn("_known", F.lit(False))
    else:
        last = (stored.groupBy(F.col("ticket_id").alias("_id")).agg(F.max("valid_from").alias("_open"), F.lit(True).alias("_found")))
        rows = rows.join(last, rows["ticket_id"].eqNullSafe(last["_id"]), "left").drop("_id")
        rows = rows.withColumn("_known", F.coalesce("_found", F.lit(False))).drop("_found")
    newer = F.coalesce(F.col(time) > F.col("_open"), F.col("_open").isNull() & F.col(time).isNotNull())
    return rows.withColumn("_opens", ~F.col("_known") | newer)


def write_scd2_history(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Add ordered snapshots to the history stored at ``root`` and return the whole history.

    The table holds what each version was and when it opened; a version ends where the ticket's next one
    opens. So a delivery only appends the versions it opens, in one commit, and rewrites nothing.
    Snapshots applied before open none, so a repeated delivery changes nothing.
    """
    opened = _against_history(opened_versions(snapshots), "valid_from", read_current(spark, root))
    append_part(spark, opened.where("_opens").select("ticket_id", "valid_from", *SCD2_COLUMNS), root)
    return with_validity(read_current(spark, root))


def apply_ticket_delivery(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Apply clean ticket rows as one snapshot to the history at ``root``; report what happened to each ticket.

    ``action`` is ``opened`` for a ticket without history, ``replaced`` when its open version was followed by
    a newer one, else ``unchanged``. The report is stored before the history changes.
    """
    latest = latest_ticket_versions(silver).select("ticket_id", "updated_at", *SCD2_COLUMNS)
    compared = _against_history(latest, "updated_at", read_current(spark, root))
    action = F.when(~F.col("_known"), "opened").when(F.col("_opens"), "replaced").otherwise("unchanged")
    report = spark.read.parquet(write_version(spark, compared.withColumn("action", action), f"{new_work_dir(spark, 'delivery')}/report"))
    append_part(spark, report.where("_opens").select("ticket_id", F.col("updated_at").alias("valid_from"), *SCD2_COLUMNS), root)
    return report.select("ticket_id", "action", F.col("_open").alias("previous_valid_from"),
                         F.when(F.col("_opens"), F.col("updated_at")).otherwise(F.col("_open")).alias("valid_from"))


# --------------------------------------------------------------------------
# Inserting new tickets
# --------------------------------------------------------------------------


def insert_missing_tickets(tickets: DataFrame, silver: DataFrame) -> DataFrame:
    """Incoming silver rows whose ticket_id is new; the first incoming row of an id wins.

    Incoming order is batch hour, batch id, line number. Every result row
    also carries ``inserted_total`` and ``existing_total`` (incoming rows
    not inserted).
    """
    new = silver.join(tickets.select("ticket_id").distinct(), "ticket_id", "left_anti")
    winners = stored(pick_per_key(new.select("ticket_id", "batch_id", "line_no"), ["ticket_id"], _feed_order()), "new-tickets")
    inserted = winners.count()
    existing = silver.count() - inserted
    return winners.select("ticket_id", "batch_id", "line_no", F.lit(inserted).cast("long").alias("inserted_total"),
                          F.lit(existing).cast("long").alias("existing_total"))


def append_inserted_tickets(spark: SparkSession, silver: DataFrame, inserted: DataFrame, root: str) -> str:
    """Append the winning rows (29 columns) to the ticket table at ``root`` as one committed part."""
    rows = silver.join(inserted.select("ticket_id", "batch_id", "line_no"), ["ticket_id", "batch_id", "line_no"],
                       "left_semi")
    rows = pick_per_key(rows, ["ticket_id"], [F.col("line_no")]).select(*TICKET_COLUMNS)
    return append_part(spark, rows, root)


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def _feed(spark, folder):
    return read_table(spark, folder, "ticket_feed")


def bronze_tag_batches_job(spark, folder, work_dir=None):
    """Write the tagged feed as a fresh bronze table, partitioned by batch, and return its rows."""
    tagged = bronze_tag_batches(_feed(spark, folder))
    part = write_bronze(spark, tagged, f"{work_dir or new_work_dir(spark, 'bronze')}/bronze")
    return spark.read.schema(tagged.schema).parquet(part).select(*tagged.columns)


def silver_tickets_job(spark, folder, work_dir=None):
    """Write the silver rejects (with their rule) and the clean rows to fresh tables; return the clean rows.

    The feed is parsed once; the parsed rows are released once both tables
    are written, and the result is read back from the silver table.
    """
    root = work_dir or new_work_dir(spark, "silver")
    split = silver_split(_feed(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = split.filter(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule_name")
        append_part(spark, rejects, f"{root}/silver_rejects")
        path = write_version(spark, split.filter(F.col("_rule").isNull()).drop("_rule"), f"{root}/silver")
    finally:
        split.unpersist()
    return spark.read.parquet(path)


def latest_ticket_versions_job(spark, folder):
    return latest_ticket_versions(silver_tickets(_feed(spark, folder)))


def distinct_ticket_versions_job(spark, folder):
    return distinct_ticket_versions(silver_tickets(_feed(spark, folder)))


def merge_current_tickets_job(spark, folder, work_dir=None):
    """Merge the feed's latest versions into the ticket table; commit it as a new version and return it."""
    merged = merge_current_tickets(read_table(spark, folder, "tickets", file_order=True), _feed(spark, folder))
    return spark.read.parquet(write_version(spark, merged, f"{work_dir or new_work_dir(spark, 'current')}/current"))


def ticket_medallion_refresh_job(spark, folder, lake=None):
    return ticket_medallion_refresh(spark, read_table(spark, folder, "tickets", file_order=True),
                                    _feed(spark, folder), lake or new_work_dir(spark, "lake"))


def ticket_scd2_snapshot_job(spark, folder, work_dir=None):
    """Add the ticket table and every feed batch to the stored history and return its rows."""
    snapshots = snapshot_rows(read_table(spark, folder, "tickets", file_order=True), silver_tickets(_feed(spark, folder)))
    return write_scd2_history(spark, snapshots, f"{work_dir or new_work_dir(spark, 'history')}/ticket_history")


def ticket_delivery_apply_job(spark, folder, first_hour="20241201T00", work_dir=None):
    """Store the history up to the feed batches of ``first_hour``, then apply those and later ones as one delivery."""
    root = f"{work_dir or new_work_dir(spark, 'history')}/ticket_history"
    silver = silver_tickets(_feed(spark, folder))
    earlier = F.coalesce(batch_hour() < first_hour, F.lit(False))
    write_scd2_history(spark, snapshot_rows(read_table(spark, folder, "tickets", file_order=True), silver.where(earlier)), root)
    return apply_ticket_delivery(spark, silver.where(~earlier), root)


def tickets_as_of_job(spark, folder, ts="2024-06-30T00:00:00Z"):
    return tickets_as_of(ticket_scd2_snapshot(read_table(spark, folder, "tickets", file_order=True),
                                              _feed(spark, folder)), ts)


def insert_missing_tickets_into(spark: SparkSession, table_root: str, silver: DataFrame) -> DataFrame:
    """Append new feed tickets to the ticket table at ``table_root``; report the inserted ids.

    The clean rows are stored first, so the feed is parsed once for the winners, the counts and the append.
    """
    silver = stored(silver, "silver")
    target = read_current(spark, table_root)
    report = insert_missing_tickets(target, silver)
    append_inserted_tickets(spark, silver, report, table_root)
    return report


def insert_missing_tickets_job(spark, folder, work_dir=None):
    """Copy the ticket table into a fresh warehouse table, then insert the feed's new tickets."""
    root = f"{work_dir or new_work_dir(spark, 'tickets')}/tickets"
    append_part(spark, read_table(spark, folder, "tickets"), root)
    return insert_missing_tickets_into(spark, root, silver_tickets(_feed(spark, folder)))
