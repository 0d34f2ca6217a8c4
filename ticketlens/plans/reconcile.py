"""Account for every delivered feed row, and recover the updates that ingestion in order skipped.

A batch that arrives late holds updates older than the watermark, so its run passes them over. The
reconciliation shows how many rows each run quarantined, skipped, staged or found unchanged. The
backfill stages the skipped rows and lists the tickets whose known state they correct.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.plans.ingest import (
    batch_hour,
    feed_outline,
    held_classified,
    ingest_batches_in_order,
    marks_in_force,
    upsert_staged_versions,
    valid_rows,
    with_checksum,
    quarantined_rows,
)
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import read_table, stored
from ticketlens.sources.versioned import read_current, write_version


class CountsDisagree(RuntimeError):
    """A run's stored quarantine records or staged rows do not add up to what was delivered."""


def ingest_reconciliation(spark: SparkSession, feed: DataFrame, state_dir: str) -> DataFrame:
    """Replay the feed into ``state_dir`` and account for each batch's rows; raise when a run does not add up.

    Every delivered row is quarantined, skipped at the watermark, inserted, an update of the version staged
    before it in the batch, or unchanged from that version.
    """
    classified = held_classified(feed)
    runs = ingest_batches_in_order(spark, feed, state_dir, classified=classified)
    outline = classified.select("batch_id", "rule_name", "_ts_updated_at")
    marks = runs.select("batch_id", "watermark_before", "inserted_count", "updated_count", "quarantined_count")
    delivered = (outline.join(marks.select("batch_id", "watermark_before"), "batch_id").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.count_if(F.col("rule_name").isNotNull()).alias("rejected"),
        F.count_if(F.col("rule_name").isNull() & (F.col("_ts_updated_at") <= F.col("watermark_before"))).alias("skipped_rows")))
    records = quarantined_rows(spark, state_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    unchanged = F.col("delivered_rows") - F.col("rejected") - F.col("skipped_rows") - F.col("inserted_count") - F.col("updated_count")
    counted = stored(delivered.join(marks, "batch_id").join(records, "batch_id", "left").select(
        "batch_id", "delivered_rows", F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"), "skipped_rows",
        F.col("inserted_count").cast("long").alias("inserted_rows"), F.col("updated_count").cast("long").alias("updated_rows"),
        unchanged.cast("long").alias("unchanged_rows"), "rejected", "quarantined_count"), "reconciliation")
    classified.unpersist()
    wrong = counted.where((F.col("quarantined_rows") != F.col("quarantined_count")) | (F.col("quarantined_rows") != F.col("rejected"))
                          | (F.col("unchanged_rows") < 0))
    if example := wrong.first():
        raise CountsDisagree(f"{wrong.count()} runs do not add up, one of them {example.asDict()}")
    return counted.drop("rejected", "quarantined_count")


def recovered_tickets(tickets: DataFrame, outline: DataFrame) -> DataFrame:
    """Tickets whose newest skipped row is newer than all that was known of them, with that row.

    ``outline`` has every valid feed row with ``late``. Known are the ticket table and the rows that were not
    late. Both sides are aggregates, so a ticket with very many versions reaches the shuffle as one row per task. Only
    the late rows carry their batch and status; of the others the newest time is enough, which needs no sorting.
    """
    order = F.struct((-F.unix_micros("updated_at")).alias("newest"), batch_hour().alias("hour"), "batch_id", "line_no", "updated_at", "status")
    skipped = outline.where("late").groupBy("ticket_id").agg(F.min(order).alias("r"))
    known = (outline.where("not late").select("ticket_id", "updated_at").unionByName(tickets.select("ticket_id", "updated_at"))
             .groupBy("ticket_id").agg(F.max("updated_at").alias("known_updated_at"), F.lit(True).alias("known")))
    return (skipped.join(known, "ticket_id", "left").where(F.col("known").isNull() | (F.col("r.updated_at") > F.col("known_updated_at")))
            .select("ticket_id", "r.batch_id", "r.line_no", "r.updated_at", "r.status", "known_updated_at"))


def late_row_backfill(spark: SparkSession, tickets: DataFrame, feed: DataFrame, state_dir: str) -> DataFrame:
    """Stage all skipped rows by batch and ticket in ``state_dir`` and list the tickets they bring up to date.

    They go to a staging table of their own, so the watermark and what the runs staged stay as they are. A
    repeated backfill finds every row staged with the same checksum and changes none.
    """
    outline = stored(feed_outline(feed).where("rule_name is null").withColumnRenamed("_ts_updated_at", "updated_at"), "feed-outline")
    marks = stored(marks_in_force(outline.withColumnRenamed("updated_at", "_ts_updated_at")), "batch-marks")
    late = F.coalesce(F.col("updated_at") <= F.col("watermark_at"), F.lit(False))
    skipped = with_checksum(valid_rows(feed).join(marks, "batch_id").where(late).drop("watermark_at"))
    staging = f"{state_dir}/late_staging"
    write_version(spark, upsert_staged_versions(read_current(spark, staging), skipped, datetime.now(timezone.utc)), staging)
    return recovered_tickets(tickets, outline.join(marks, "batch_id").withColumn("late", late))


def ingest_reconciliation_job(spark, folder, state_dir=None):
    return ingest_reconciliation(spark, read_table(spark, folder, "ticket_feed"), state_dir or new_work_dir(spark, "ingest"))


def late_row_backfill_job(spark, folder, state_dir=None):
    return late_row_backfill(spark, read_table(spark, folder, "tickets"), read_table(spark, folder, "ticket_feed"),
                             state_dir or new_work_dir(spark, "backfill"))
