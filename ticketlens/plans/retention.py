"""Remove tickets closed long ago from every table that holds them.

A ticket counts as expired by its current state, so one that was reopened or updated after its first closing is judged by
the newest version. Its rows then go everywhere: from the extract, the history, the routing log, the raw feed with the rows
that ingestion would reject, and the raw messages. The purged tables replace the earlier ones in one commit. Earlier
versions stay on disk for readers that still use them; storage rules of the folder decide when those files go.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit, parse_instant
from ticketlens.plans.refine import merge_current_tickets
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import FILE_ORDER, read_table, stored
from ticketlens.sources.versioned import replace_group

PURGED_TABLES = ("tickets", "ticket_status_history", "ticket_feed", "ticket_routing", "event_landing")


def expired_tickets(current: DataFrame, as_of, retention: timedelta) -> DataFrame:
    """Ids of tickets closed more than ``retention`` before ``as_of``."""
    return current.where(F.col("closed_at") < instant_lit(parse_instant(as_of) - retention)).select("ticket_id")


def ticket_of(table: str) -> Column:
    """The ticket that a row of ``table`` is about: a column, or the top-level ``ticket_id`` of a message in JSON."""
    return F.try_variant_get(F.try_parse_json("payload"), "$.ticket_id", "string") if table == "event_landing" else F.col("ticket_id")


def without_tickets(rows: DataFrame, ticket: Column, gone: DataFrame) -> DataFrame:
    """``rows`` except those whose ``ticket`` is among the ids of ``gone``; rows without a ticket stay."""
    return (rows.withColumn("_ticket", ticket).join(gone.select(F.col("ticket_id").alias("_ticket")), "_ticket", "left_anti")
            .select(*rows.columns))


def purge_expired_tickets(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, as_of="2025-01-01T00:00:00Z",
                          retention: timedelta = timedelta(days=90)) -> DataFrame:
    """Replace the tables at ``warehouse`` by ``tables`` without expired tickets; return purged and kept rows per table.

    ``tables`` has all of ``PURGED_TABLES``; ``tickets`` comes with its file order. Purging the result again with the same
    parameters removes nothing.
    """
    gone = stored(expired_tickets(merge_current_tickets(tables["tickets"], tables["ticket_feed"]), as_of, retention), "expired")
    kept_rows = {name: without_tickets(tables[name], ticket_of(name), gone) for name in PURGED_TABLES}
    # Which of several equally new copies of a ticket counts depends on their order in the file, so that order stays.
    kept_rows["tickets"] = kept_rows["tickets"].orderBy(FILE_ORDER).drop(FILE_ORDER)
    path = replace_group(spark, kept_rows, warehouse)
    counts = []
    for name in PURGED_TABLES:
        df = tables[name]
        kept = spark.read.schema(kept_rows[name].schema).parquet(f"{path}/{name}").count()
        counts.append((name, df.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, purged_rows long, kept_rows long")


def retention_purge_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    tables = {name: read_table(spark, folder, name, file_order=name == "tickets") for name in PURGED_TABLES}
    return purge_expired_tickets(spark, tables, warehouse or new_work_dir(spark, "retention"))
