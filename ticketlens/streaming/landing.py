"""Land semi-structured status messages as they arrive.

Each message is kept as parsed semi-structured data (``VARIANT``; null when
the text is not valid JSON) next to its raw text and arrival time. Nothing is
dropped or de-duplicated. The file sink records committed files in its own
log and the checkpoint records consumed input, so a restart or a rerun with
no new input never lands a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.schemas import EVENT_LANDING
from ticketlens.sources.tables import stream_source


def landed(messages: DataFrame) -> DataFrame:
    """Landing rows: parsed payload, raw text and arrival time."""
    return messages.select(F.try_parse_json("payload").alias("payload"), F.col("payload").alias("raw_payload"),
                           F.col("arrived_at").alias("ingested_at"))


def event_stream_landing(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Run the landing stream over everything available in ``source`` and return the landing table."""
    reader = spark.readStream.schema(EVENT_LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (landed(reader.parquet(source)).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)


def event_stream_landing_job(spark, folder, work_dir=None):
    from ticketlens.session import new_work_dir
    work = work_dir or new_work_dir(spark, "landing")
    return event_stream_landing(spark, stream_source(folder, "event_landing"), f"{work}/landing", f"{work}/checkpoint")


def append_with_new_columns_job(spark, folder, work_dir=None):
    from ticketlens.session import new_work_dir
    from ticketlens.sources.evolving import append_with_new_columns
    from ticketlens.sources.tables import read_table
    work = work_dir or new_work_dir(spark, "evolving")
    return append_with_new_columns(spark, read_table(spark, folder, "event_landing"), f"{work}/messages")
