"""Drop repeated deliveries of status messages as they arrive.

A message is a repeat if the same text arrived before. Remembering every message for ever would cost more with every
day, so a message is only remembered for as long as a repeat is expected, and for as long as files may land out of
order. Each micro-batch reads the memory that the one before it left, and leaves a new one, so its cost follows the
messages of the last days and not the table.

A copy that lands late although it arrived first takes the place of the one that was kept: that one is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.schemas import EVENT_LANDING
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import stream_source
from ticketlens.sources.versioned import all_step_paths, commit_step, earlier_step_paths, step_folder, step_paths

#: Hours for which a repeat is expected, and by which files may land out of order.
REPEAT_HOURS, LATE_HOURS = 24, 24
CHANGES = "payload string, arrived_at timestamp, withdrawn boolean"


def _hours_later(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9


def drop_repeats(batch: DataFrame, memory: DataFrame | None, repeat_hours: int = REPEAT_HOURS) -> DataFrame:
    """What a micro-batch changes: ``payload, arrived_at, withdrawn`` for each message that stays, and each earlier one that goes.

    Copies within the batch meet in an aggregate that keeps the first, so a message with very many copies is no burden.
    """
    first = batch.groupBy("payload").agg(F.min("arrived_at").alias("arrived_at"))
    if memory is None:
        return first.withColumn("withdrawn", F.lit(False))
    known = memory.select(F.col("payload").alias("_payload"), F.col("arrived_at").alias("_kept"))
    seen = first.join(known, F.col("payload").eqNullSafe(F.col("_payload")), "left")
    stays = seen.groupBy("payload", "arrived_at").agg(
        F.bool_or(F.coalesce(_hours_later("arrived_at", "_kept").between(0, repeat_hours), F.lit(False))).alias("_repeat"),
        F.collect_list(F.when((F.col("_kept") > F.col("arrived_at")) & (_hours_later("_kept", "arrived_at") <= repeat_hours), F.col("_kept"))).alias("_later"))
    changes = F.concat(F.array(F.struct("arrived_at", F.lit(False).alias("withdrawn"))),
                       F.transform("_later", lambda t: F.struct(t.alias("arrived_at"), F.lit(True).alias("withdrawn"))))
    return stays.where("NOT _repeat").select("payload", F.explode(changes).alias("_c")).select("payload", "_c.*")


def kept_messages(changes: DataFrame) -> DataFrame:
    """The messages that stayed and were not withdrawn since."""
    gone = changes.where("withdrawn").select("payload", "arrived_at")
    return changes.where("NOT withdrawn").select("payload", "arrived_at").join(gone, ["payload", "arrived_at"], "left_anti")


def _apply(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    if step_paths(spark, root, batch_id):
        return  # a replay of a micro-batch that was finished
    before = earlier_step_paths(spark, root, batch_id)
    memory = spark.read.schema(EVENT_LANDING).parquet(before["memory"]) if before else None
    folder = step_folder(root, batch_id)
    paths = {"changes": f"{folder}/changes", "memory": f"{folder}/memory"}
    drop_repeats(batch, memory).write.parquet(paths["changes"])
    known = spark.read.schema(CHANGES).parquet(paths["changes"])
    if memory is not None:
        known = known.unionByName(memory.withColumn("withdrawn", F.lit(False)))
    newest = known.agg(F.max("arrived_at")).first()[0]
    expected = F.timestamp_add("HOUR", F.lit(REPEAT_HOURS + LATE_HOURS), "arrived_at") >= F.lit(newest)
    kept_messages(known).where(expected).write.parquet(paths["memory"])
    commit_step(spark, root, batch_id, paths)


def stream_drop_repeats(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available in ``source``; return all messages without their repeats."""
    reader = spark.readStream.schema(EVENT_LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(lambda df, batch_id: _apply(spark, df, batch_id, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    parts = [paths["changes"] for paths in all_step_paths(spark, root)]
    return kept_messages(spark.read.schema(CHANGES).parquet(*parts)) if parts else spark.createDataFrame([], EVENT_LANDING)


def stream_drop_repeats_job(spark, folder, work_dir=None):
    work = work_dir or new_work_dir(spark, "repeats")
    return stream_drop_repeats(spark, stream_source(folder, "event_landing"), f"{work}/messages", f"{work}/checkpoint")
