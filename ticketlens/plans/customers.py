"""Find customers that were entered twice, and bring their tickets together.

Names are compared without case, accents, spaces and punctuation, and may differ by one character. Comparing
all pairs would not scale, so each name is filed under what is left when one character is dropped. Two names of the
same length differ in one place exactly when they leave the same rest at the same place; a name that is one character
longer leaves the shorter name itself. Names that meet need no further comparison, and a place in a name can only
hold so many different characters, so no group grows with the table.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketlens.operators.components import connected_components
from ticketlens.plans.refine import merge_current_tickets
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import read_table, stored
from ticketlens.sources.versioned import write_version

# Spark has no function for Unicode decomposition. The Python code travels with the job; executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shorter names must be equal.
SHORTEST = 5


def plain_name(name: str | None) -> str:
    """A name's letters and decimal digits in lower case, without accents."""
    decomposed = unicodedata.normalize("NFD", (name or "").lower())
    return "".join(c for c in decomposed if c.isalpha() or c.isdecimal())


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def similar_names(names: DataFrame) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``name`` that one inserted, removed or replaced character makes equal.

    Names that differ in the same place are all linked to the first of them, not with each other.
    """
    rests = (names.where(F.length("name") >= SHORTEST).select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
             .select("name", "at", F.concat(F.expr("left(name, at - 1)"), F.expr("substring(name, at + 1)")).alias("rest")))
    replaced = (rests.groupBy("at", "rest").agg(F.min("name").alias("a"), F.collect_set("name").alias("all"))  # one name per possible character
                .where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b"))
    removed = (rests.where(F.length("rest") >= SHORTEST).select(F.col("name").alias("a"), F.col("rest").alias("b")).distinct()
               .join(names.select(F.col("name").alias("b")), "b").select("a", "b"))
    return replaced.unionByName(removed)


def customer_groups(customers: DataFrame) -> DataFrame:
    """``customer_id, surviving_customer_id, group_size`` for every customer with an id.

    A customer has all names that its rows give. Customers with similar names form a group, also through others; its
    first id survives.
    """
    rows = stored(customers.where(F.col("customer_id").isNotNull()).select("customer_id", _plain("customer_name").alias("name")).distinct(), "customer-names")
    named = rows.where("name <> ''")
    names = named.select("name").distinct()
    # Ids sort before names, so a group is known by its first id.
    edges = (named.select(F.concat(F.lit("0"), "customer_id").alias("a"), F.concat(F.lit("1"), "name").alias("b"))
             .unionByName(similar_names(names).select(F.concat(F.lit("1"), "a").alias("a"), F.concat(F.lit("1"), "b").alias("b"))))
    found = (connected_components(edges, "customer-groups").where(F.col("node").startswith("0"))
             .select(F.expr("substring(node, 2)").alias("customer_id"), F.expr("substring(component, 2)").alias("surviving_customer_id")))
    sizes = found.groupBy("surviving_customer_id").agg(F.count(F.lit(1)).alias("group_size"))
    alone = F.coalesce("surviving_customer_id", "customer_id")
    return (rows.select("customer_id").distinct().join(found.join(sizes, "surviving_customer_id"), "customer_id", "left")
            .select("customer_id", alone.alias("surviving_customer_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")))


def customer_merge(spark: SparkSession, customers: DataFrame, current: DataFrame, root: str) -> DataFrame:
    """Merge customers entered twice, and return those in groups of two or more with their numbers of tickets.

    Under ``root``, ``customer_mapping`` names each customer's surviving one, and ``current`` has the tickets with the
    surviving customer's id.
    """
    mapping = spark.read.parquet(write_version(spark, customer_groups(customers), f"{root}/customer_mapping"))
    merged = mapping.where("group_size > 1")
    moves = merged.select("customer_id", "surviving_customer_id").hint("rebalance")  # lets the join split a customer with very many tickets
    tickets = (current.join(moves, "customer_id", "left").withColumn("customer_id", F.coalesce("surviving_customer_id", "customer_id"))
               .select(*current.columns))
    write_version(spark, tickets, f"{root}/current")
    counts = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    return (merged.join(counts, "customer_id", "left")
            .select("customer_id", "surviving_customer_id", "group_size", F.coalesce("ticket_count", F.lit(0)).alias("ticket_count")))


def customer_merge_job(spark, folder, work_dir=None):
    current = stored(merge_current_tickets(read_table(spark, folder, "tickets", file_order=True), read_table(spark, folder, "ticket_feed")), "current")
    return customer_merge(spark, read_table(spark, folder, "customers"), current, work_dir or new_work_dir(spark, "customers"))
