"""The reporting model: tickets with exactly one member in each dimension.

Lookups repeat keys, disagree with themselves and lack keys that tickets use. A report that joins them as they are loses or
doubles tickets. Here each key becomes one member, each dimension has a member for unknown values, and every fact names its
members by key columns that always match. Facts and dimensions are replaced together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.plans.refine import merge_current_tickets
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import read_extract, read_table, stored
from ticketlens.sources.versioned import replace_group

#: Member key of values that a dimension doesn't know. Keys of known members start with ``id:``, so none can equal it.
UNKNOWN = "unknown"
#: Dimension -> the fact's own value for it.
FACT_VALUES = {"date": F.to_date, "team": "assigned_team_id", "agent": "assigned_agent_id", "customer": "customer_id",
               "subcategory": "subcategory_id", "priority": "priority"}


def _value(dimension: str) -> Column:
    source = FACT_VALUES[dimension]
    return (F.col(source) if isinstance(source, str) else source("created_at")).cast("string")


def one_member_per_key(lookup: DataFrame, key: str) -> DataFrame:
    """One row per known key of ``lookup``, with ``member_key``; of copies that disagree, the one with the smallest values.

    A last row with nulls stands for unknown values.
    """
    rest = [F.col(c) for c in lookup.columns if c != key]
    members = lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(F.lit(0), *rest)).alias("_row"))
    members = members.select(F.concat(F.lit("id:"), F.col(key).cast("string")).alias("member_key"), key,
                             *[F.col("_row")[c].alias(c) for c in lookup.columns if c != key])
    unknown = lookup.sparkSession.createDataFrame([(UNKNOWN,)], "member_key string")
    return members.unionByName(unknown, allowMissingColumns=True)


def days_of(facts: DataFrame) -> DataFrame:
    """Every day from the first creation to the last."""
    day = F.to_date("created_at")
    return (facts.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("date_key")))


def dimensions(lookups: dict[str, DataFrame], facts: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions; a subcategory has its category's name, if that category exists."""
    categories = lookups["categories"].groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    return {
        "date": one_member_per_key(days_of(facts), "date_key"),
        "team": one_member_per_key(lookups["teams"], "team_id"),
        "agent": one_member_per_key(lookups["agents"], "agent_id"),
        "customer": one_member_per_key(lookups["customers"], "customer_id"),
        "subcategory": one_member_per_key(lookups["subcategories"].join(categories, "category_id", "left"), "subcategory_id"),
        "priority": one_member_per_key(lookups["sla_rules"], "priority"),
    }


def with_members(facts: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """``facts`` plus ``<dimension>_key`` for each dimension: the member with the fact's own value, or the unknown one."""
    for name, dimension in members.items():
        known = dimension.select(F.col("member_key").alias(f"{name}_key"))
        own = F.concat(F.lit("id:"), _value(name))
        facts = facts.join(known, own == known[f"{name}_key"], "left").fillna(UNKNOWN, subset=[f"{name}_key"])
    return facts


def publish_report_model(spark: SparkSession, lookups: dict[str, DataFrame], current: DataFrame, root: str) -> DataFrame:
    """Replace the model at ``root``; return each dimension's members and how many facts it knows and doesn't know.

    Tables: ``ticket_fact`` and one ``<dimension>_dimension`` each. Dimensions are stored before the facts look them up, so
    that the planner knows their sizes and sends only small ones to every task.
    """
    facts = stored(current, "report-facts")
    members = {name: stored(df, f"report-{name}") for name, df in dimensions(lookups, facts).items()}
    path = replace_group(spark, {"ticket_fact": with_members(facts, members)} | {f"{name}_dimension": df for name, df in members.items()}, root)
    unknown = [F.count_if(F.col(f"{name}_key") == UNKNOWN).alias(name) for name in members]
    found = spark.read.parquet(f"{path}/ticket_fact").agg(F.count(F.lit(1)).alias("facts"), *unknown).first()
    rows = [(name, df.count(), found["facts"] - found[name], found[name]) for name, df in members.items()]
    return spark.createDataFrame(rows, "dimension string, member_count long, known_facts long, unknown_facts long")


def report_model_publish_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    current = merge_current_tickets(read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed"))
    return publish_report_model(spark, read_extract(spark, folder), current, root or new_work_dir(spark, "report-model"))
