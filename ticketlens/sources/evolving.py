"""Append rows whose schema gained columns, keeping every file readable.

Landed status messages come in two schema versions; version 2 adds
``agent_id``. Version-1 messages are written with the old columns, version-2
messages are appended as new files with the extra column, and the table is
read back with Parquet schema merging: old rows read null in the new column.
No existing file is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.versioned import append_part, current_paths

MESSAGE_FIELDS = [
    ("event_id", "string"), ("ticket_id", "string"), ("status", "string"), ("changed_at", "string"),
    ("sequence", "bigint"), ("priority", "string"), ("assigned_team_id", "string"), ("customer_id", "string"),
]
OUTPUT_COLUMNS = [name for name, _ in MESSAGE_FIELDS] + ["agent_id", "schema_version", "arrived_at"]


def parsed_messages(landing: DataFrame) -> DataFrame:
    """Messages that are JSON objects, with their fields (text as given) and schema version."""
    v = landing.select(F.try_parse_json("payload").alias("v"), "arrived_at")
    objects = v.filter(F.schema_of_variant("v").startswith("OBJECT"))
    return objects.select(
        *[F.try_variant_get("v", f"$.{name}", dtype).alias(name) for name, dtype in MESSAGE_FIELDS],
        F.try_variant_get("v", "$.agent_id", "string").alias("agent_id"),
        F.try_variant_get("v", "$.meta.schema", "int").alias("schema_version"),
        "arrived_at")


def append_with_new_columns(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Write schema-1 messages, append schema-2 messages with ``agent_id``, read the table back."""
    msgs = parsed_messages(landing)
    old = [name for name, _ in MESSAGE_FIELDS] + ["schema_version", "arrived_at"]
    append_part(spark, msgs.filter(F.col("schema_version") == 1).select(*old), root)
    append_part(spark, msgs.filter(F.col("schema_version") == 2).select(*OUTPUT_COLUMNS), root)
    return read_evolved(spark, root)


def read_evolved(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.option("mergeSchema", "true").parquet(*current_paths(spark, root))
    if "agent_id" not in table.columns:
        table = table.withColumn("agent_id", F.lit(None).cast("string"))
    return table.select(*OUTPUT_COLUMNS)


APPEND_WITH_NEW_COLUMNS_SQL = """
WITH m AS (
  SELECT payload, arrived_at, TRY_CAST(json_extract(payload, '$.meta.schema') AS INTEGER) AS schema_version
  FROM event_landing WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT json_extract_string(payload, '$.event_id') AS event_id, json_extract_string(payload, '$.ticket_id') AS ticket_id,
       json_extract_string(payload, '$.status') AS status, json_extract_string(payload, '$.changed_at') AS changed_at,
       TRY_CAST(json_extract_string(payload, '$.sequence') AS BIGINT) AS sequence,
       json_extract_string(payload, '$.priority') AS priority,
       json_extract_string(payload, '$.assigned_team_id') AS assigned_team_id,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       CASE WHEN schema_version = 2 THEN json_extract_string(payload, '$.agent_id') END AS agent_id,
       schema_version, arrived_at
FROM m WHERE schema_version IN (1, 2)
"""
