"""Refine the ticket feed as a stream into a current ticket table.

Each micro-batch is split by the silver rules: rejects go to quarantine with
their rule, clean rows merge into the current table keyed by ticket_id
(newest update wins; ties: earlier batch hour, then lower line number).

The current table is split into a fixed number of buckets by a hash of
ticket_id, one folder per bucket. A micro-batch reads and rewrites only the
buckets its tickets fall in, so its cost follows the batch, not the table.
It then records where every bucket lies now. The next micro-batch reads just
that record, however long the stream has run, and a replayed one (after a crash
between write and checkpoint) finds its own record and does nothing: the
result is the same whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlens.operators.dedup import newest_first, pick_per_key
from ticketlens.plans.ingest import batch_hour
from ticketlens.plans.refine import silver_split
from ticketlens.schemas import TICKET_COLUMNS, TICKET_FEED, TICKETS
from ticketlens.sources.tables import stream_source
from ticketlens.sources.versioned import all_step_paths, commit_step, earlier_step_paths, step_folder, step_paths

# Buckets of the current table. Fixed for the life of a table; choose about
# one bucket per gigabyte of the table expected at full size.
BUCKETS = 256
BUCKET = "_bucket"
CLEAN = StructType([*TICKET_FEED.fields[:2], *TICKETS.fields])
# Name under which a micro-batch records its rejected rows, beside its buckets.
REJECTS = "rejects"


def _bucket_of(buckets: int):
    # xxhash64 is stable across runs and Spark versions, so a ticket keeps its bucket.
    return F.pmod(F.xxhash64("ticket_id"), F.lit(buckets)).cast("int")


def _tickets_of(spark: SparkSession, paths: dict[str, str], buckets: list[str] | None = None) -> DataFrame | None:
    """The current rows of the given buckets (default: all) as a micro-batch recorded them."""
    found = [path for name, path in paths.items() if name != REJECTS and (buckets is None or name in buckets)]
    return spark.read.schema(CLEAN).parquet(*found) if found else None


def read_current_tickets(spark: SparkSession, lake: str) -> DataFrame | None:
    """The current ticket table at ``lake``."""
    steps = all_step_paths(spark, lake)
    current = _tickets_of(spark, steps[-1]) if steps else None
    return None if current is None else current.select(*TICKET_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lake: str, buckets: int = BUCKETS) -> None:
    """Apply one micro-batch: quarantine rejects, merge clean rows into the touched buckets of the table at ``lake``."""
    if step_paths(spark, lake, batch_id) is not None:
        return
    paths, folder = earlier_step_paths(spark, lake, batch_id), step_folder(lake, batch_id)
    split = silver_split(batch).cache()
    split.filter(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule_name").withColumn("stream_batch_id", F.lit(batch_id)) \
        .write.parquet(f"{folder}/{REJECTS}")
    clean = split.filter(F.col("_rule").isNull()).select(*CLEAN.fieldNames())
    # At most ``buckets`` small integers reach the driver.
    touched = [str(r[0]) for r in clean.select(_bucket_of(buckets)).distinct().collect()]
    if touched:
        previous = _tickets_of(spark, paths, touched)
        rows = clean if previous is None else previous.unionByName(clean)
        merged = pick_per_key(rows, ["ticket_id"], [newest_first("updated_at"), batch_hour(), F.col("batch_id"), F.col("line_no")])
        # Merged rows hold each ticket once, so buckets are even: one file per touched bucket.
        merged.withColumn(BUCKET, _bucket_of(buckets)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{folder}/current")
    split.unpersist()
    commit_step(spark, lake, batch_id, paths | {b: f"{folder}/current/{BUCKET}={b}" for b in touched} | {REJECTS: f"{folder}/{REJECTS}"})


def stream_silver_refine(spark: SparkSession, source: str, lake: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, file_glob: str | None = None,
                         buckets: int = BUCKETS) -> DataFrame:
    """Run the refinement stream over everything available and return the current tickets."""
    reader = spark.readStream.schema(TICKET_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(spark, df, batch_id, lake, buckets))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current_tickets(spark, lake)


def quarantined(spark: SparkSession, lake: str) -> DataFrame | None:
    """The rejected rows of all micro-batches, with the rule that each breaks."""
    paths = [parts[REJECTS] for parts in all_step_paths(spark, lake)]
    return spark.read.parquet(*paths) if paths else None


def stream_silver_refine_job(spark, folder, work_dir=None):
    from ticketlens.session import new_work_dir
    work = work_dir or new_work_dir(spark, "silver-stream")
    return stream_silver_refine(spark, stream_source(folder, "ticket_feed"), f"{work}/lake", f"{work}/checkpoint")
