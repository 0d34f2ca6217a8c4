"""Load an extract although some of its rows are bad.

Rows that break a declared constraint are set apart with the rules they break, and so are rows below
them: a ticket of a rejected customer has no customer in the warehouse, and its events have no ticket.
Tables are therefore checked parents first, each against the accepted rows of the tables it refers to.
Tables that don't depend on each other are checked side by side. What is accepted and not yet held is
inserted into all tables by one commit.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit
from ticketlens.plans.dataset import LEDGER
from ticketlens.plans.quality import RELATIONSHIPS, UNIQUE_KEYS, violations, with_broken_rules
from ticketlens.schemas import EXTRACT_TABLES, SCHEMAS
from ticketlens.session import run_concurrently
from ticketlens.sources.tables import stored
from ticketlens.sources.versioned import append_group, append_part, read_current, read_group

#: Folder below a warehouse in which rejected rows are kept.
REJECTED = "rejected_rows"


def _levels() -> list[list[str]]:
    """The extract's tables in groups, each of which refers to earlier groups only."""
    depth: dict[str, int] = {}
    for name in EXTRACT_TABLES:
        depth[name] = 1 + max((depth[parent] for child, _, parent, _ in RELATIONSHIPS if child == name), default=-1)
    return [[n for n in EXTRACT_TABLES if depth[n] == level] for level in range(max(depth.values()) + 1)]


def accepted(checked: DataFrame) -> DataFrame:
    """The rows without a broken rule, in their table's columns."""
    return checked.where(F.size("_rules") == 0).drop("_rules", "_copies")


def check_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's distinct rows plus ``_copies`` (how often a row stands there) and ``_rules`` (what it breaks).

    A row whose parent is missing or itself rejected breaks the relationship rule.
    """
    done: dict[str, DataFrame] = {}

    def check(name: str) -> DataFrame:
        rows = tables[name].groupBy(*SCHEMAS[name].fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))
        parents = {parent: accepted(done[parent]) for child, _, parent, _ in RELATIONSHIPS if child == name}
        return stored(with_broken_rules(name, rows, parents), f"checked-{name}")

    for level in _levels():
        done |= dict(zip(level, run_concurrently([partial(check, name) for name in level]), strict=True))
    return done


def _not_held(name: str, rows: DataFrame, held: DataFrame | None) -> DataFrame:
    """The ``rows`` none of whose unique keys is held."""
    for cols in [cols for table, cols in UNIQUE_KEYS if table == name] if held is not None else []:
        rows = rows.join(held.select(*cols).distinct().hint("rebalance"), cols, "left_anti")
    return rows


def clean_extract_load(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, loaded_at: datetime | None = None) -> DataFrame:
    """Load the accepted rows of ``tables`` that ``warehouse`` lacks; report per table what became of its rows.

    Each source row is either a repeat of an identical one, rejected, existing or inserted. Rejected rows are kept
    under the warehouse with each rule they break, once however often they are delivered. One commit publishes the
    inserted rows of all eight tables, stamped with ``loaded_at``, and the ledger, which has one row per batch id.
    Loading the same extract again inserts nothing.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    checked = check_rows(tables)

    bad = reduce(DataFrame.unionByName, [violations(name, checked[name]) for name in EXTRACT_TABLES])
    known = read_current(spark, f"{warehouse}/{REJECTED}")
    if known is not None:
        bad = bad.join(known, ["table_name", "rule_name", "row_json"], "left_anti").select(*bad.columns)
    append_part(spark, bad.withColumn("rejected_at", instant_lit(loaded_at)), f"{warehouse}/{REJECTED}")

    new = {name: _not_held(name, accepted(checked[name]), read_group(spark, warehouse, name)).withColumn("loaded_at", instant_lit(loaded_at))
           for name in EXTRACT_TABLES}
    batches, ledger = accepted(checked["tickets"]).select("generated_batch_id").distinct(), read_group(spark, warehouse, LEDGER)
    if ledger is not None:
        batches = batches.join(ledger, "generated_batch_id", "left_anti")
    new[LEDGER] = batches.select(F.expr("uuid()").alias("load_id"), "generated_batch_id", instant_lit(loaded_at).alias("loaded_at"))
    part = append_group(spark, new, warehouse)

    def report(name: str) -> DataFrame:
        inserted = F.lit(spark.read.parquet(f"{part}/{name}").count())
        total, rejected = F.coalesce(F.sum("_copies"), F.lit(0)), F.count_if(F.size("_rules") > 0)
        return checked[name].agg(total.alias("source_rows"), (total - F.count(F.lit(1))).alias("repeated_rows"), rejected.alias("rejected_rows"),
                                 (F.count(F.lit(1)) - rejected - inserted).alias("existing_rows"), inserted.alias("inserted_rows")) \
            .select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(report, EXTRACT_TABLES))
