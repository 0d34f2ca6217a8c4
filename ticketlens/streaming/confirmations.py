"""Match announced status changes with the feed rows that confirm them, as both arrive.

Status messages announce a change at once; the ticket feed delivers it hours earlier or later, or never. Two streams
are joined on ticket and status with a bound on the time between them, so Spark only keeps the announcements and feed
rows that can still match. A second sink keeps the announcements themselves, so those without a match are known too,
without waiting for their time to run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.plans.ingest import batch_hour, valid_rows
from ticketlens.schemas import EVENT_LANDING, TICKET_FEED
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import stream_source
from ticketlens.streaming.status import usable_messages

#: Statuses whose changes the feed should confirm, and how far from the announcement it may do so.
CONFIRMED = ("in_progress", "resolved", "closed")
WITHIN = "INTERVAL 24 HOURS"
#: How much later than the newest one a message or a feed batch may come in.
LATE = "24 hours"
ANNOUNCEMENT = "ticket_id string, status string, changed_at timestamp, announced_at timestamp"


def announcements(messages: DataFrame) -> DataFrame:
    """Every delivery of a usable message that announces one of the statuses to confirm."""
    return usable_messages(messages, CONFIRMED).select("ticket_id", "status", "changed_at", F.col("arrived_at").alias("announced_at"))


def deliveries(feed: DataFrame) -> DataFrame:
    """Valid feed rows with the hour of their batch; rows without a readable hour confirm nothing."""
    hour = F.when(F.rlike(batch_hour(), F.lit("^[0-9]{8}T[0-9]{2}$")), F.try_to_timestamp(batch_hour(), F.lit("yyyyMMdd'T'HH")))
    return (valid_rows(feed).select(F.col("ticket_id").alias("_ticket"), F.lower("status").alias("_status"), "batch_id", hour.alias("delivered_at"))
            .where("delivered_at IS NOT NULL"))


def matches(announced: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each announcement with each delivery that confirms it; works on streams and on tables."""
    near = F.expr(f"ticket_id = _ticket AND status = _status AND delivered_at BETWEEN announced_at - {WITHIN} AND announced_at + {WITHIN}")
    return announced.join(delivered, near).select("ticket_id", "status", "changed_at", "announced_at", "delivered_at", "batch_id")


def confirmations(announced: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per announced change with its first announcement and the earliest batch that confirms it, if any.

    Repeated announcements are one change, and only what lies near enough to the first of them confirms it.
    """
    order = F.struct("announced_at", F.col("batch_id").isNull().alias("open"), "delivered_at", "batch_id")
    return (announced.unionByName(matched, allowMissingColumns=True).groupBy("ticket_id", "status", "changed_at").agg(F.min(order).alias("_first"))
            .select("ticket_id", "status", "changed_at", "_first.announced_at", F.col("_first.batch_id").alias("confirmed_batch_id")))


def stream_change_confirmation(spark: SparkSession, messages: str, feed: str, root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams over everything available; return every announced change with its confirmation."""
    def read(schema, source: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)

    announced = announcements(read(EVENT_LANDING, messages))
    matched = matches(announced.withWatermark("announced_at", LATE), deliveries(read(TICKET_FEED, feed)).withWatermark("delivered_at", LATE))
    queries = [rows.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
               .trigger(availableNow=True).start() for name, rows in (("announcements", announced), ("matches", matched))]
    for query in queries:
        query.awaitTermination()
    schema = f"{ANNOUNCEMENT}, delivered_at timestamp, batch_id string"
    return confirmations(spark.read.schema(ANNOUNCEMENT).parquet(f"{root}/announcements"), spark.read.schema(schema).parquet(f"{root}/matches"))


def stream_change_confirmation_job(spark, folder, work_dir=None):
    work = work_dir or new_work_dir(spark, "confirmations")
    return stream_change_confirmation(spark, stream_source(folder, "event_landing"), stream_source(folder, "ticket_feed"), f"{work}/tables", f"{work}/checkpoint")
