"""Star schema: staging views, dimensions, facts and marts over the loaded tables.

Dimensions copy their lookup rows unchanged; facts keep one row per source
row; marts aggregate the ticket fact. Every model is a lazy DataFrame, and
``star_schema_build`` writes them all as Parquet tables in dependency order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.rules import breach_flag, is_breached, rate
from ticketlens.schemas import TICKET_COLUMNS
from ticketlens.sources.tables import read_extract, read_table
from ticketlens.sources.versioned import write_version

# --------------------------------------------------------------------------
# Staging and intermediate models
# --------------------------------------------------------------------------


def stg_status_history(history: DataFrame) -> DataFrame:
    """History with ``sequence`` renamed to ``status_sequence``."""
    return history.select("status_event_id", "ticket_id", "status", "changed_at",
                          F.col("sequence").alias("status_sequence"))


def ticket_lifecycle_model(tickets: DataFrame) -> DataFrame:
    """Each ticket's milestones, status and the two durations, unchanged."""
    return tickets.select("ticket_id", "created_at", "first_response_at", "in_progress_at",
                          "resolved_at", "closed_at", "status", "first_response_minutes",
                          "resolution_minutes")


def ticket_sla_model(tickets: DataFrame) -> DataFrame:
    """SLA inputs and the breach flag; unresolved tickets get a null flag, never true."""
    return tickets.select("ticket_id", "assigned_team_id", "priority", "resolution_minutes",
                          "sla_target_hours", breach_flag().alias("is_sla_breached"))


def team_daily_performance(tickets: DataFrame) -> DataFrame:
    """Per creation date and team: tickets, mean resolution minutes, breached tickets."""
    return tickets.groupBy(F.to_date("created_at").alias("activity_date"), "assigned_team_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg("resolution_minutes").cast("double").alias("average_resolution_minutes"),
        F.count_if(is_breached()).alias("breached_ticket_count"),
    )


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------


def dim_team(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team_name", "region")


def dim_agent(agents: DataFrame) -> DataFrame:
    return agents.select("agent_id", "agent_name", "team_id")


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "business_unit", "region")


def dim_category(subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per matching (subcategory, category) pair; orphans drop out, repeats multiply."""
    # Categories are a fixed lookup of a few rows.
    return (subcategories.join(F.broadcast(categories.select("category_id", "category_name")), "category_id")
            .select("subcategory_id", "subcategory_name", "category_id", "category_name"))


def dim_priority(sla_rules: DataFrame) -> DataFrame:
    return sla_rules.select("priority", F.col("target_hours").alias("sla_target_hours"))


def dim_date(tickets: DataFrame) -> DataFrame:
    """Distinct UTC creation dates; days without tickets are not filled."""
    return tickets.select(F.to_date("created_at").alias("date_key")).distinct()


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------


def fct_tickets(tickets: DataFrame) -> DataFrame:
    """Every ticket row with its 29 columns and the SLA breach flag (no self-join)."""
    return tickets.select(*TICKET_COLUMNS, breach_flag().alias("is_sla_breached"))


def fct_ticket_status_events(history: DataFrame) -> DataFrame:
    return stg_status_history(history)


# --------------------------------------------------------------------------
# Marts
# --------------------------------------------------------------------------


def daily_operations(tickets: DataFrame) -> DataFrame:
    """Per creation date: summed team counts and the unweighted mean of team mean resolution times."""
    return team_daily_performance(tickets).groupBy("activity_date").agg(
        F.sum("ticket_count").cast("long").alias("ticket_count"),
        F.avg("average_resolution_minutes").cast("double").alias("average_resolution_minutes"),
        F.sum("breached_ticket_count").cast("long").alias("breached_ticket_count"),
    )


def team_performance_mart(tickets: DataFrame) -> DataFrame:
    """Per team: tickets, mean resolution minutes and the breach rate over all its tickets."""
    n = F.count(F.lit(1))
    return tickets.groupBy("assigned_team_id").agg(
        n.alias("ticket_count"),
        F.avg("resolution_minutes").cast("double").alias("average_resolution_minutes"),
        rate(F.count_if(is_breached()), n).alias("sla_breach_rate"),
    )


def sla_analysis_mart(tickets: DataFrame) -> DataFrame:
    """Per priority: tickets, breached tickets and the breach rate over all tickets."""
    n = F.count(F.lit(1))
    breached = F.count_if(is_breached())
    return tickets.groupBy("priority").agg(
        n.alias("ticket_count"), breached.alias("breached_ticket_count"),
        rate(breached, n).alias("sla_breach_rate"))


def category_recurrence_mart(tickets: DataFrame) -> DataFrame:
    """Tickets per (category_id, subcategory_id) as written on the ticket."""
    return tickets.groupBy("category_id", "subcategory_id").agg(F.count(F.lit(1)).alias("ticket_count"))


def gold_priority_metrics(tickets: DataFrame) -> DataFrame:
    """Tickets and breached tickets per priority (gold layer)."""
    return tickets.groupBy("priority").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(is_breached()).alias("breached_ticket_count"))


# --------------------------------------------------------------------------
# Whole build
# --------------------------------------------------------------------------

STAR_MODELS = [
    "dim_team", "dim_agent", "dim_customer", "dim_category", "dim_priority", "dim_date",
    "fct_tickets", "fct_ticket_status_events", "team_daily_performance", "daily_operations",
    "team_performance_mart", "sla_analysis_mart", "category_recurrence_mart",
]


def star_models(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every model of the star schema as a lazy frame, in dependency order."""
    t, h = tables["tickets"], tables["ticket_status_history"]
    return {
        "dim_team": dim_team(tables["teams"]),
        "dim_agent": dim_agent(tables["agents"]),
        "dim_customer": dim_customer(tables["customers"]),
        "dim_category": dim_category(tables["subcategories"], tables["categories"]),
        "dim_priority": dim_priority(tables["sla_rules"]),
        "dim_date": dim_date(t),
        "fct_tickets": fct_tickets(t),
        "fct_ticket_status_events": fct_ticket_status_events(h),
        "team_daily_performance": team_daily_performance(t),
        "daily_operations": daily_operations(t),
        "team_performance_mart": team_performance_mart(t),
        "sla_analysis_mart": sla_analysis_mart(t),
        "category_recurrence_mart": category_recurrence_mart(t),
    }


def star_schema_build(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Write every model under ``warehouse`` as a new committed version and report row counts.

    A rebuild commits a fresh version of every model; readers of
    ``sources.versioned.read_current`` then see only the new build. Row counts
    come from the written files' footers, not from a second pass over the data.
    After the build the model tests run over the written facts and mart and
    the build fails if any test fails to execute.
    """
    from ticketlens.plans.quality import model_tests_from_models
    from ticketlens.session import run_concurrently
    from ticketlens.sources.versioned import append_part, read_current

    def build(name: str, frame: DataFrame):
        def write():
            path = write_version(spark, frame, f"{warehouse}/{name}")
            return name, spark.read.parquet(path).count()
        return write

    # The models are independent once their inputs are read: write them side by side.
    counts = run_concurrently([build(n, f) for n, f in star_models(tables).items()])
    tests = model_tests_from_models(
        read_current(spark, f"{warehouse}/fct_tickets"),
        read_current(spark, f"{warehouse}/fct_ticket_status_events"),
        read_current(spark, f"{warehouse}/daily_operations"),
    )
    append_part(spark, tests.withColumn("tested_at", F.current_timestamp()), f"{warehouse}/_model_tests")
    return spark.createDataFrame(counts, "model_name string, row_count bigint")


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def _t(spark, folder):
    return read_table(spark, folder, "tickets")


def ticket_lifecycle_model_job(spark, folder):
    return ticket_lifecycle_model(_t(spark, folder))


def ticket_sla_model_job(spark, folder):
    return ticket_sla_model(_t(spark, folder))


def team_daily_performance_job(spark, folder):
    return team_daily_performance(_t(spark, folder))


def dim_category_job(spark, folder):
    return dim_category(read_table(spark, folder, "subcategories"), read_table(spark, folder, "categories"))


def dim_date_job(spark, folder):
    return dim_date(_t(spark, folder))


def fct_tickets_job(spark, folder):
    return fct_tickets(_t(spark, folder))


def fct_ticket_status_events_job(spark, folder):
    return fct_ticket_status_events(read_table(spark, folder, "ticket_status_history"))


def daily_operations_job(spark, folder):
    return daily_operations(_t(spark, folder))


def team_performance_mart_job(spark, folder):
    return team_performance_mart(_t(spark, folder))


def sla_analysis_mart_job(spark, folder):
    return sla_analysis_mart(_t(spark, folder))


def category_recurrence_mart_job(spark, folder):
    return category_recurrence_mart(_t(spark, folder))


def gold_priority_metrics_job(spark, folder):
    return gold_priority_metrics(_t(spark, folder))


def star_schema_build_job(spark, folder, warehouse=None):
    from ticketlens.session import new_work_dir
    return star_schema_build(spark, read_extract(spark, folder), warehouse or new_work_dir(spark, "star"))


# Reference SQL for the models, over tables named as the inputs.
TEAM_DAILY_PERFORMANCE_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS activity_date, assigned_team_id,
       count(*) AS ticket_count, avg(resolution_minutes)::DOUBLE AS average_resolution_minutes,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_ticket_count
FROM tickets GROUP BY 1, 2
"""

DAILY_OPERATIONS_SQL = """
WITH d AS (""" + TEAM_DAILY_PERFORMANCE_SQL + """)
SELECT activity_date, sum(ticket_count)::BIGINT AS ticket_count,
       avg(average_resolution_minutes)::DOUBLE AS average_resolution_minutes,
       sum(breached_ticket_count)::BIGINT AS breached_ticket_count
FROM d GROUP BY activity_date
"""

TEAM_PERFORMANCE_MART_SQL = """
SELECT assigned_team_id, count(*) AS ticket_count, avg(resolution_minutes)::DOUBLE AS average_resolution_minutes,
       (count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60))::DOUBLE / count(*) AS sla_breach_rate
FROM tickets GROUP BY assigned_team_id
"""

SLA_ANALYSIS_MART_SQL = """
SELECT priority, count(*) AS ticket_count,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_ticket_count,
       (count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60))::DOUBLE / count(*) AS sla_breach_rate
FROM tickets GROUP BY priority
"""

GOLD_PRIORITY_METRICS_SQL = """
SELECT priority, count(*) AS ticket_count,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_ticket_count
FROM tickets GROUP BY priority
"""

CATEGORY_RECURRENCE_MART_SQL = """
SELECT category_id, subcategory_id, count(*) AS ticket_count FROM tickets GROUP BY 1, 2
"""

DIM_CATEGORY_SQL = """
SELECT s.subcategory_id, s.subcategory_name, s.category_id, c.category_name
FROM subcategories s JOIN categories c ON s.category_id = c.category_id
"""

DIM_DATE_SQL = """
SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date_key FROM tickets
"""

FCT_TICKETS_SQL = """
SELECT *, resolution_minutes > sla_target_hours * 60 AS is_sla_breached FROM tickets
"""

FCT_TICKET_STATUS_EVENTS_SQL = """
SELECT status_event_id, ticket_id, status, changed_at, sequence AS status_sequence FROM ticket_status_history
"""

TICKET_LIFECYCLE_MODEL_SQL = """
SELECT ticket_id, created_at, first_response_at, in_progress_at, resolved_at, closed_at, status,
       first_response_minutes, resolution_minutes
FROM tickets
"""

TICKET_SLA_MODEL_SQL = """
SELECT ticket_id, assigned_team_id, priority, resolution_minutes, sla_target_hours,
       resolution_minutes > sla_target_hours * 60 AS is_sla_breached
FROM tickets
"""
