"""Latest known status per ticket, maintained from landed status messages as a stream.

Usable messages are valid JSON objects with a non-empty ticket_id, a status,
a changed_at in ISO-8601 with a zone and an integer sequence. Per ticket the
message with the highest sequence wins (ties: later changed_at, then later
arrival), so repeated deliveries count once for the status while
``message_count`` counts every usable message. Spark keeps the per-ticket
aggregate in its checkpointed state store; late messages still update it
when they win. Each trigger appends only the tickets it changed, tagged with the
micro-batch id, so a replay changes nothing; readers take each ticket's newest
row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.timestamps import parse_iso_instant
from ticketlens.schemas import EVENT_LANDING
from ticketlens.sources.versioned import all_step_paths, commit_step, step_folder, step_paths
from ticketlens.sources.tables import stream_source

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def usable_messages(messages: DataFrame, statuses: tuple[str, ...] = ()) -> DataFrame:
    """Parsed usable messages: ticket_id, lower-cased status, sequence, priority, changed_at (UTC), arrived_at.

    With ``statuses`` only messages that tell one of them.
    """
    v = F.try_parse_json("payload")
    parsed = messages.select(v.alias("v"), "arrived_at")
    ticket = F.try_variant_get("v", "$.ticket_id", "string")
    status = F.try_variant_get("v", "$.status", "string")
    changed_text = F.try_variant_get("v", "$.changed_at", "string")
    seq_type = F.schema_of_variant(F.try_variant_get("v", "$.sequence", "variant"))
    rows = parsed.select(
        ticket.alias("ticket_id"), F.lower(status).alias("status"),
        F.try_variant_get("v", "$.sequence", "int").alias("sequence"),
        F.try_variant_get("v", "$.priority", "string").alias("priority"),
        parse_iso_instant(changed_text).alias("changed_at"), "arrived_at", seq_type.alias("_seq_type"))
    # Spark parses the payload anew for each of these conditions until one fails, so there are few, and the one that
    # rejects most comes first. Only an object has a ticket_id, and a null one equals nothing.
    told = F.col("status").isin(*statuses) if statuses else F.col("status").isNotNull()
    return rows.filter(told & (F.col("ticket_id") != "") & F.col("_seq_type").isin(*INTEGER_TYPES) & F.col("sequence").isNotNull()
                       & F.col("changed_at").isNotNull()).drop("_seq_type")


def latest_status(usable: DataFrame) -> DataFrame:
    """Per ticket: the winning message's status, sequence and time, and the usable message count."""
    best = F.max_by(F.struct("status", "sequence", "changed_at"), F.struct("sequence", "changed_at", "arrived_at"))
    return usable.groupBy("ticket_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("message_count")) \
        .select("ticket_id", "_b.status", "_b.sequence", "_b.changed_at", "message_count")


def _append_changes(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    if step_paths(spark, out, batch_id) is None:
        path = step_folder(out, batch_id)
        batch.withColumn("_trigger", F.lit(batch_id).cast("long")).write.parquet(path)
        commit_step(spark, out, batch_id, {"rows": path})


def keep_per_ticket(spark: SparkSession, source: str, summary: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run ``summary``, one row per ``ticket_id`` of the messages, over everything available in ``source``; return its rows.

    A trigger writes only the tickets it changed, so its cost follows the new messages and not the table.
    """
    reader = spark.readStream.schema(EVENT_LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = summary(reader.parquet(source))
    query = (rows.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: _append_changes(spark, df, batch_id, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    paths = [parts["rows"] for parts in all_step_paths(spark, out)]
    if not paths:
        return spark.createDataFrame([], rows.schema)
    kept = spark.read.parquet(*paths)
    values = [c for c in rows.columns if c != "ticket_id"]
    return kept.groupBy("ticket_id").agg(F.max_by(F.struct(*values), "_trigger").alias("_v")).select("ticket_id", "_v.*")


def stream_latest_ticket_status(spark: SparkSession, source: str, out: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available in ``source``; return the latest status table."""
    return keep_per_ticket(spark, source, lambda m: latest_status(usable_messages(m)), out, checkpoint, max_files_per_trigger)


def stream_latest_ticket_status_job(spark, folder, work_dir=None):
    from ticketlens.session import new_work_dir
    work = work_dir or new_work_dir(spark, "status-stream")
    return stream_latest_ticket_status(spark, stream_source(folder, "event_landing"), f"{work}/status", f"{work}/checkpoint")
