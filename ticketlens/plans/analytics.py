"""Service-desk analytics over the ticket table: volume, backlog, SLA, resolution, teams.

Every function takes the ticket frame and returns a lazy DataFrame. Each
counts every ticket row, repeated rows and repeated ids included, and treats
a null grouping value as its own group. Aggregates run map-side first
(partial aggregation), so a hot priority, team or customer never gathers its
raw rows in one task; windows only run over small per-month, per-team or
per-hour aggregates, or per ticket.

The ``*_SQL`` constants state the same results in plain SQL over tables named
as the inputs; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.rules import (
    DEFAULT_AS_OF,
    instant_lit,
    is_breached,
    is_open,
    month_start,
    rate,
    seconds_between,
)
from ticketlens.operators.neighbours import with_next
from ticketlens.operators.numbering import number_rows
from ticketlens.plans.marts import dim_category
from ticketlens.sources.tables import read_table


def _share(cond) -> F.Column:
    return F.avg(F.when(F.coalesce(cond, F.lit(False)), 1.0).otherwise(0.0))


# --------------------------------------------------------------------------
# Headline KPIs
# --------------------------------------------------------------------------

def ticket_kpis(tickets: DataFrame) -> DataFrame:
    """One row of headline KPIs. The breach rate divides by resolved tickets only."""
    breached = F.count_if(is_breached())
    return tickets.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(is_open()).alias("current_backlog"),
        breached.alias("breached_tickets"),
        rate(breached, F.count("resolution_minutes")).alias("sla_breach_rate"),
        F.avg("resolution_minutes").cast("double").alias("average_resolution_minutes"),
        F.median("resolution_minutes").cast("double").alias("median_resolution_minutes"),
        F.avg("first_response_minutes").cast("double").alias("average_first_response_minutes"),
        _share(F.col("reopened_count") > 0).alias("reopen_rate"),
        _share(F.col("escalation_count") > 0).alias("escalation_rate"),
    )


TICKET_KPIS_SQL = """
SELECT count(*) AS total_tickets,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed')) AS current_backlog,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_tickets,
       (count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60))::DOUBLE
           / nullif(count(resolution_minutes), 0) AS sla_breach_rate,
       avg(resolution_minutes)::DOUBLE AS average_resolution_minutes,
       quantile_cont(resolution_minutes, 0.5)::DOUBLE AS median_resolution_minutes,
       avg(first_response_minutes)::DOUBLE AS average_first_response_minutes,
       avg(CASE WHEN reopened_count > 0 THEN 1.0 ELSE 0.0 END) AS reopen_rate,
       avg(CASE WHEN escalation_count > 0 THEN 1.0 ELSE 0.0 END) AS escalation_rate
FROM tickets
"""


# --------------------------------------------------------------------------
# Monthly volume
# --------------------------------------------------------------------------

def created_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets created per UTC calendar month; months without tickets are absent."""
    return (tickets.groupBy(month_start("created_at").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("created_tickets")))


CREATED_BY_MONTH_SQL = """
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS month_start, count(*) AS created_tickets
FROM tickets GROUP BY 1
"""


def resolved_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets resolved per UTC calendar month, whatever their status."""
    return (tickets.filter(F.col("resolved_at").isNotNull())
            .groupBy(month_start("resolved_at").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("resolved_tickets")))


RESOLVED_BY_MONTH_SQL = """
SELECT date_trunc('month', resolved_at AT TIME ZONE 'UTC') AS month_start, count(*) AS resolved_tickets
FROM tickets WHERE resolved_at IS NOT NULL GROUP BY 1
"""


def monthly_volume_change(tickets: DataFrame) -> DataFrame:
    """Tickets per creation month and the change from the previous month present."""
    monthly = created_by_month(tickets).withColumnRenamed("created_tickets", "ticket_volume")
    # The window runs over one row per month: a bounded, tiny input.
    w = Window.orderBy("month_start")
    return monthly.withColumn("volume_change", F.col("ticket_volume") - F.lag("ticket_volume").over(w))


MONTHLY_VOLUME_CHANGE_SQL = """
WITH m AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS month_start, count(*) AS ticket_volume
  FROM tickets GROUP BY 1)
SELECT month_start, ticket_volume,
       ticket_volume - lag(ticket_volume) OVER (ORDER BY month_start) AS volume_change
FROM m
"""


def monthly_backlog_change(tickets: DataFrame) -> DataFrame:
    """Today's open tickets by creation month (zero months kept) and the change between months."""
    monthly = (tickets.groupBy(month_start("created_at").alias("month_start"))
               .agg(F.count_if(is_open()).alias("backlog")))
    w = Window.orderBy("month_start")
    return monthly.withColumn("backlog_change", F.col("backlog") - F.lag("backlog").over(w))


MONTHLY_BACKLOG_CHANGE_SQL = """
WITH m AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS month_start,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed')) AS backlog
  FROM tickets GROUP BY 1)
SELECT month_start, backlog, backlog - lag(backlog) OVER (ORDER BY month_start) AS backlog_change
FROM m
"""


# --------------------------------------------------------------------------
# Backlog
# --------------------------------------------------------------------------

def backlog_by_priority(tickets: DataFrame) -> DataFrame:
    """Open tickets per priority (exact text, null its own group)."""
    return tickets.filter(is_open()).groupBy("priority").agg(F.count(F.lit(1)).alias("backlog"))


BACKLOG_BY_PRIORITY_SQL = """
SELECT priority, count(*) AS backlog FROM tickets
WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed') GROUP BY priority
"""


def backlog_by_team(tickets: DataFrame) -> DataFrame:
    """Open tickets per assigned team (null its own group)."""
    return tickets.filter(is_open()).groupBy("assigned_team_id").agg(F.count(F.lit(1)).alias("backlog"))


BACKLOG_BY_TEAM_SQL = """
SELECT assigned_team_id, count(*) AS backlog FROM tickets
WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed') GROUP BY assigned_team_id
"""


def backlog_age_by_priority(tickets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean age in seconds of open tickets per priority at ``as_of`` (negative if created later)."""
    age = seconds_between(instant_lit(as_of), "created_at")
    return (tickets.filter(is_open()).groupBy("priority")
            .agg(F.avg(age).alias("average_backlog_age_seconds")))


BACKLOG_AGE_BY_PRIORITY_SQL = """
SELECT priority,
       avg((epoch_us(TIMESTAMPTZ '2023-10-01 00:00:00+00') - epoch_us(created_at)) / 1e6) AS average_backlog_age_seconds
FROM tickets WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed') GROUP BY priority
"""


def aged_backlog(tickets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open tickets per priority and how many are older than 7 and 30 days at ``as_of``."""
    age = seconds_between(instant_lit(as_of), "created_at")
    return (tickets.filter(is_open()).groupBy("priority").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.count_if(age > 7 * 86400).alias("aged_over_7_days"),
        F.count_if(age > 30 * 86400).alias("aged_over_30_days"),
    ))


AGED_BACKLOG_SQL = """
SELECT priority, count(*) AS open_tickets,
       count(*) FILTER (WHERE epoch_us(TIMESTAMPTZ '2023-10-01 00:00:00+00') - epoch_us(created_at) > 7 * 86400 * 1000000::BIGINT) AS aged_over_7_days,
       count(*) FILTER (WHERE epoch_us(TIMESTAMPTZ '2023-10-01 00:00:00+00') - epoch_us(created_at) > 30 * 86400 * 1000000::BIGINT) AS aged_over_30_days
FROM tickets WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed') GROUP BY priority
"""


def breach_risk_open_tickets(tickets: DataFrame, as_of=DEFAULT_AS_OF, threshold: float = 0.75) -> DataFrame:
    """Open tickets scored by the share of their SLA target already elapsed at ``as_of``."""
    share = seconds_between(instant_lit(as_of), "created_at") / (F.col("sla_target_hours") * 3600.0)
    return (tickets.filter(is_open() & (F.col("sla_target_hours") > 0))
            .select("ticket_id", "priority", "assigned_team_id", share.alias("elapsed_share"))
            .withColumn("risk_band",
                        F.when(F.col("elapsed_share") > 1, "breached")
                        .when(F.col("elapsed_share") >= threshold, "at_risk")
                        .otherwise("on_track")))


BREACH_RISK_OPEN_TICKETS_SQL = """
WITH s AS (
  SELECT ticket_id, priority, assigned_team_id,
         ((epoch_us(TIMESTAMPTZ '2023-10-01 00:00:00+00') - epoch_us(created_at)) / 1e6) / (sla_target_hours * 3600.0) AS elapsed_share
  FROM tickets
  WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed') AND sla_target_hours > 0)
SELECT *, CASE WHEN elapsed_share > 1 THEN 'breached' WHEN elapsed_share >= 0.75 THEN 'at_risk'
               ELSE 'on_track' END AS risk_band
FROM s
"""


# --------------------------------------------------------------------------
# Teams, categories, channels
# --------------------------------------------------------------------------

def team_satisfaction_rank(tickets: DataFrame) -> DataFrame:
    """Mean satisfaction per team and the rank by it (highest first, null means last, gaps after ties)."""
    per_team = tickets.groupBy("assigned_team_id").agg(
        F.avg("satisfaction_score").cast("double").alias("average_satisfaction"))
    # One row per team value: a small, bounded input for the global rank.
    w = Window.orderBy(F.col("average_satisfaction").desc_nulls_last())
    return per_team.withColumn("team_rank", F.rank().over(w).cast("int"))


TEAM_SATISFACTION_RANK_SQL = """
WITH t AS (SELECT assigned_team_id, avg(satisfaction_score)::DOUBLE AS average_satisfaction
           FROM tickets GROUP BY assigned_team_id)
SELECT assigned_team_id, average_satisfaction,
       (rank() OVER (ORDER BY average_satisfaction DESC NULLS LAST))::INTEGER AS team_rank
FROM t
"""


def category_recurrence(tickets: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Tickets per category name, reached through the ticket's subcategory."""
    dim = dim_category(subcategories, categories)
    # The category dimension is a fixed lookup (tens of rows): broadcasting it
    # keeps the ticket side unshuffled.
    return (tickets.select("subcategory_id").join(F.broadcast(dim), "subcategory_id")
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("ticket_count"))
            .orderBy(F.desc("ticket_count"), "category_name"))


CATEGORY_RECURRENCE_SQL = """
SELECT c.category_name, count(*) AS ticket_count
FROM tickets t
JOIN subcategories s ON t.subcategory_id = s.subcategory_id
JOIN categories c ON s.category_id = c.category_id
GROUP BY c.category_name
"""


def category_quality(tickets: DataFrame) -> DataFrame:
    """Per category as written on the ticket: volume, reopen and breach counts and rates."""
    n = F.count(F.lit(1))
    reopened = F.count_if(F.col("reopened_count") > 0)
    breached = F.count_if(is_breached())
    return tickets.groupBy("category_id").agg(
        n.alias("ticket_count"),
        reopened.alias("reopened_tickets"),
        rate(reopened, n).alias("reopen_rate"),
        breached.alias("breached_tickets"),
        rate(breached, n).alias("breach_rate"),
    )


CATEGORY_QUALITY_SQL = """
SELECT category_id, count(*) AS ticket_count,
       count(*) FILTER (WHERE reopened_count > 0) AS reopened_tickets,
       (count(*) FILTER (WHERE reopened_count > 0))::DOUBLE / count(*) AS reopen_rate,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_tickets,
       (count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60))::DOUBLE / count(*) AS breach_rate
FROM tickets GROUP BY category_id
"""


def channel_risk(tickets: DataFrame) -> DataFrame:
    """Per intake channel: volume, high-priority share, breach and escalation rates, satisfaction."""
    return tickets.groupBy("channel").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        _share(F.col("priority").isin("P1", "P2")).alias("high_priority_share"),
        rate(F.count_if(is_breached()), F.count("resolution_minutes")).alias("breach_rate"),
        _share(F.col("escalation_count") > 0).alias("escalation_rate"),
        F.avg("satisfaction_score").cast("double").alias("average_satisfaction"),
    )


CHANNEL_RISK_SQL = """
SELECT channel, count(*) AS ticket_count,
       avg(CASE WHEN priority IN ('P1', 'P2') THEN 1.0 ELSE 0.0 END) AS high_priority_share,
       (count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60))::DOUBLE
           / nullif(count(resolution_minutes), 0) AS breach_rate,
       avg(CASE WHEN escalation_count > 0 THEN 1.0 ELSE 0.0 END) AS escalation_rate,
       avg(satisfaction_score)::DOUBLE AS average_satisfaction
FROM tickets GROUP BY channel
"""


# --------------------------------------------------------------------------
# Resolution time
# --------------------------------------------------------------------------

def resolution_by_priority(tickets: DataFrame) -> DataFrame:
    """Count, mean, exact median and 90th percentile of resolution minutes per priority.

    The exact percentile keeps one counter per distinct minute value, so its
    memory follows the value range, not the row count.
    """
    return (tickets.filter(F.col("resolution_minutes").isNotNull()).groupBy("priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.avg("resolution_minutes").cast("double").alias("average_minutes"),
        F.percentile("resolution_minutes", 0.5).cast("double").alias("median_minutes"),
        F.percentile("resolution_minutes", 0.9).cast("double").alias("p90_minutes"),
    ))


RESOLUTION_BY_PRIORITY_SQL = """
SELECT priority, count(*) AS resolved_tickets, avg(resolution_minutes)::DOUBLE AS average_minutes,
       quantile_cont(resolution_minutes, 0.5)::DOUBLE AS median_minutes,
       quantile_cont(resolution_minutes, 0.9)::DOUBLE AS p90_minutes
FROM tickets WHERE resolution_minutes IS NOT NULL GROUP BY priority
"""

WEEK_MINUTES = 7 * 24 * 60


def resolution_cohorts(tickets: DataFrame) -> DataFrame:
    """Per creation month, tickets resolved within each week band and their share of the cohort."""
    m = F.col("resolution_minutes")
    band = (F.when(m.isNull(), "unresolved")
            .when(m < WEEK_MINUTES, "week_0")
            .when(m < 2 * WEEK_MINUTES, "week_1")
            .when(m < 3 * WEEK_MINUTES, "week_2")
            .when(m < 4 * WEEK_MINUTES, "week_3")
            .otherwise("week_4_plus"))
    cells = (tickets.groupBy(month_start("created_at").alias("month_start"), band.alias("band"))
             .agg(F.count(F.lit(1)).alias("tickets")))
    # Cohort sizes come from the small (month x band) aggregate.
    cohort = Window.partitionBy("month_start")
    return cells.withColumn("cohort_share", F.col("tickets") / F.sum("tickets").over(cohort))


RESOLUTION_COHORTS_SQL = """
WITH c AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS month_start,
         CASE WHEN resolution_minutes IS NULL THEN 'unresolved'
              WHEN resolution_minutes < 10080 THEN 'week_0'
              WHEN resolution_minutes < 20160 THEN 'week_1'
              WHEN resolution_minutes < 30240 THEN 'week_2'
              WHEN resolution_minutes < 40320 THEN 'week_3'
              ELSE 'week_4_plus' END AS band,
         count(*) AS tickets
  FROM tickets GROUP BY 1, 2)
SELECT month_start, band, tickets,
       tickets::DOUBLE / sum(tickets) OVER (PARTITION BY month_start) AS cohort_share
FROM c
"""


# --------------------------------------------------------------------------
# Ordering and time in status
# --------------------------------------------------------------------------

def running_ticket_count(tickets: DataFrame) -> DataFrame:
    """Number every ticket in creation order and count the tickets created so far.

    Rows are numbered by ``operators.numbering.number_rows``, which deals them into ranges, so no task
    grows with an hour's or a day's tickets. Rows created at the same instant share the highest of their
    numbers as running count.
    """
    order = [F.col("created_at").asc_nulls_first(), F.col("ticket_id").asc(), F.col("updated_at").asc()]
    numbered = number_rows(tickets.select("ticket_id", "created_at", "updated_at"), order, "ticket_order")
    instants = (numbered.groupBy(F.col("created_at").alias("_at")).agg(F.max("ticket_order").alias("running_tickets"))
                .hint("rebalance"))  # lets a skewed join split an instant that very many rows share
    return (numbered.join(instants, numbered["created_at"].eqNullSafe(instants["_at"]))
            .select("ticket_id", "created_at", "ticket_order", "running_tickets"))


RUNNING_TICKET_COUNT_SQL = """
SELECT ticket_id, created_at,
       row_number() OVER (ORDER BY created_at NULLS FIRST, ticket_id, updated_at) AS ticket_order,
       count(*) OVER (ORDER BY created_at NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_tickets
FROM tickets
"""


def time_in_status(history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long each event's status lasted: to the next event of the ticket, or to ``as_of``.

    Events are ordered per ticket by sequence, changed_at and event id. The
    successor comes from ``operators.neighbours.with_next``, which splits a
    ticket with very many events across tasks instead of one window per ticket.
    """
    e = history.select("ticket_id", "status", "changed_at", "sequence", "status_event_id")
    nxt = with_next(e, "ticket_id", ["sequence", "changed_at", "status_event_id"], "changed_at", "_next")
    end = F.when(F.col("_next_exists"), F.col("_next")).otherwise(instant_lit(as_of))
    return nxt.select(
        "ticket_id", "status", "changed_at", "sequence",
        seconds_between(end, "changed_at").alias("time_in_status_seconds"))


TIME_IN_STATUS_SQL = """
SELECT ticket_id, status, changed_at, sequence,
       (epoch_us(coalesce(lead(changed_at) OVER w, CASE WHEN row_number() OVER w = count(*) OVER (PARTITION BY ticket_id)
                                                        THEN TIMESTAMPTZ '2023-10-01 00:00:00+00' END))
        - epoch_us(changed_at)) / 1e6 AS time_in_status_seconds
FROM ticket_status_history
WINDOW w AS (PARTITION BY ticket_id ORDER BY sequence NULLS FIRST, changed_at NULLS FIRST, status_event_id NULLS FIRST)
"""


# --------------------------------------------------------------------------
# Keywords
# --------------------------------------------------------------------------

WORD_SPLIT = r"[^\p{L}\p{Nd}]+"


def description_keywords(tickets: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words found in the most tickets of each category.

    Words are the lower-cased description split on anything that is not a
    letter or digit, at least three characters long, counted once per ticket.
    The (category, word) counts are aggregated map-side before the top-k,
    which Spark evaluates as a per-partition group limit ahead of the shuffle.
    """
    words = (tickets.select("category_id",
                            F.array_distinct(F.split(F.lower("short_description"), WORD_SPLIT)).alias("_w"))
             .select("category_id", F.explode("_w").alias("word"))
             .filter(F.length("word") >= 3))
    counts = words.groupBy("category_id", "word").agg(F.count(F.lit(1)).alias("ticket_count"))
    w = Window.partitionBy("category_id").orderBy(F.col("ticket_count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("category_id", "rank", "word", "ticket_count"))


DESCRIPTION_KEYWORDS_SQL = r"""
WITH w AS (
  SELECT category_id, unnest(list_distinct(regexp_split_to_array(lower(short_description), '[^\p{L}\p{Nd}]+'))) AS word
  FROM tickets),
c AS (SELECT category_id, word, count(*) AS ticket_count FROM w WHERE length(word) >= 3 GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY category_id ORDER BY ticket_count DESC, word COLLATE "C" ASC))::INTEGER AS rank FROM c)
SELECT category_id, rank, word, ticket_count FROM r WHERE rank <= 10
"""


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------

def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickets")


def ticket_kpis_job(spark, folder):
    return ticket_kpis(_tickets(spark, folder))


def created_by_month_job(spark, folder):
    return created_by_month(_tickets(spark, folder))


def resolved_by_month_job(spark, folder):
    return resolved_by_month(_tickets(spark, folder))


def monthly_volume_change_job(spark, folder):
    return monthly_volume_change(_tickets(spark, folder))


def monthly_backlog_change_job(spark, folder):
    return monthly_backlog_change(_tickets(spark, folder))


def backlog_by_priority_job(spark, folder):
    return backlog_by_priority(_tickets(spark, folder))


def backlog_by_team_job(spark, folder):
    return backlog_by_team(_tickets(spark, folder))


def backlog_age_by_priority_job(spark, folder, as_of=DEFAULT_AS_OF):
    return backlog_age_by_priority(_tickets(spark, folder), as_of)


def aged_backlog_job(spark, folder, as_of=DEFAULT_AS_OF):
    return aged_backlog(_tickets(spark, folder), as_of)


def breach_risk_open_tickets_job(spark, folder, as_of=DEFAULT_AS_OF, threshold=0.75):
    return breach_risk_open_tickets(_tickets(spark, folder), as_of, threshold)


def team_satisfaction_rank_job(spark, folder):
    return team_satisfaction_rank(_tickets(spark, folder))


def category_recurrence_job(spark, folder):
    return category_recurrence(_tickets(spark, folder), read_table(spark, folder, "subcategories"),
                               read_table(spark, folder, "categories"))


def category_quality_job(spark, folder):
    return category_quality(_tickets(spark, folder))


def channel_risk_job(spark, folder):
    return channel_risk(_tickets(spark, folder))


def resolution_by_priority_job(spark, folder):
    return resolution_by_priority(_tickets(spark, folder))


def resolution_cohorts_job(spark, folder):
    return resolution_cohorts(_tickets(spark, folder))


def running_ticket_count_job(spark, folder):
    return running_ticket_count(_tickets(spark, folder))


def time_in_status_job(spark, folder, as_of=DEFAULT_AS_OF):
    return time_in_status(read_table(spark, folder, "ticket_status_history"), as_of)


def description_keywords_job(spark, folder):
    return description_keywords(_tickets(spark, folder))



# --------------------------------------------------------------------------
# Operational drill-downs
# --------------------------------------------------------------------------

def first_response_by_channel(tickets: DataFrame) -> DataFrame:
    """Per channel and priority: tickets with a first response, mean, exact median and 90th percentile minutes."""
    return (tickets.filter(F.col("first_response_minutes").isNotNull()).groupBy("channel", "priority").agg(
        F.count(F.lit(1)).alias("responded_tickets"),
        F.avg("first_response_minutes").cast("double").alias("average_minutes"),
        F.percentile("first_response_minutes", 0.5).cast("double").alias("median_minutes"),
        F.percentile("first_response_minutes", 0.9).cast("double").alias("p90_minutes"),
    ))


FIRST_RESPONSE_BY_CHANNEL_SQL = """
SELECT channel, priority, count(*) AS responded_tickets, avg(first_response_minutes)::DOUBLE AS average_minutes,
       quantile_cont(first_response_minutes, 0.5)::DOUBLE AS median_minutes,
       quantile_cont(first_response_minutes, 0.9)::DOUBLE AS p90_minutes
FROM tickets WHERE first_response_minutes IS NOT NULL GROUP BY channel, priority
"""


def sla_breach_by_hour(tickets: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday) and hour of creation: tickets, resolved, breached and breach rate."""
    weekday = ((F.dayofweek("created_at") + 5) % 7 + 1).cast("int")
    breached = F.count_if(is_breached())
    return tickets.groupBy(weekday.alias("weekday"), F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count("resolution_minutes").alias("resolved_tickets"),
        breached.alias("breached_tickets"),
        rate(breached, F.count("resolution_minutes")).alias("breach_rate"))


SLA_BREACH_BY_HOUR_SQL = """
SELECT isodow(created_at AT TIME ZONE 'UTC')::INTEGER AS weekday, hour(created_at AT TIME ZONE 'UTC')::INTEGER AS hour,
       count(*) AS ticket_count, count(resolution_minutes) AS resolved_tickets,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_tickets,
       (count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60))::DOUBLE
           / nullif(count(resolution_minutes), 0) AS breach_rate
FROM tickets GROUP BY 1, 2
"""


def agent_workload(tickets: DataFrame) -> DataFrame:
    """Per agent and creation week (Monday start): tickets assigned, resolved, breached and still open."""
    return tickets.groupBy("assigned_agent_id", F.date_trunc("week", "created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("assigned_tickets"),
        F.count_if(F.col("resolved_at").isNotNull()).alias("resolved_tickets"),
        F.count_if(is_breached()).alias("breached_tickets"),
        F.count_if(is_open()).alias("open_tickets"))


AGENT_WORKLOAD_SQL = """
SELECT assigned_agent_id, date_trunc('week', created_at AT TIME ZONE 'UTC') AS week_start,
       count(*) AS assigned_tickets, count(*) FILTER (WHERE resolved_at IS NOT NULL) AS resolved_tickets,
       count(*) FILTER (WHERE resolution_minutes > sla_target_hours * 60) AS breached_tickets,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('resolved', 'closed')) AS open_tickets
FROM tickets GROUP BY 1, 2
"""


def reopen_drivers(tickets: DataFrame) -> DataFrame:
    """Per category, team and priority: resolved tickets, reopened ones and their share."""
    resolved = tickets.filter(F.col("resolved_at").isNotNull())
    reopened = F.count_if(F.col("reopened_count") > 0)
    return resolved.groupBy("category_id", "assigned_team_id", "priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"), reopened.alias("reopened_tickets"),
        rate(reopened, F.count(F.lit(1))).alias("reopen_share"))


REOPEN_DRIVERS_SQL = """
SELECT category_id, assigned_team_id, priority, count(*) AS resolved_tickets,
       count(*) FILTER (WHERE reopened_count > 0) AS reopened_tickets,
       (count(*) FILTER (WHERE reopened_count > 0))::DOUBLE / count(*) AS reopen_share
FROM tickets WHERE resolved_at IS NOT NULL GROUP BY 1, 2, 3
"""


# Resolution-time bands: (label, upper bound in minutes, exclusive), shortest first.
RESOLUTION_BANDS = [("under_4h", 240), ("4h_to_1d", 1440), ("1d_to_3d", 4320), ("3d_to_7d", 10080)]
LONGEST_BAND = "over_7d"
UNKNOWN_BAND = "unknown"


def resolution_band(minutes: str = "resolution_minutes") -> F.Column:
    """Band of a resolution time; a missing or negative time is ``unknown``."""
    m = F.col(minutes)
    band = F.when(m.isNull() | (m < 0), F.lit(UNKNOWN_BAND))
    for label, upper in RESOLUTION_BANDS:
        band = band.when(m < upper, F.lit(label))
    return band.otherwise(F.lit(LONGEST_BAND))


def satisfaction_drivers(tickets: DataFrame) -> DataFrame:
    """Satisfaction of resolved tickets per resolution band, priority and reopen state.

    Only valid scores (1 to 5) count. Low scores are 1 or 2. Shows whether
    slow resolutions or reopened tickets are what lowers satisfaction.
    """
    rated = tickets.filter(F.col("resolved_at").isNotNull() & F.col("satisfaction_score").between(1, 5))
    low = F.count_if(F.col("satisfaction_score") <= 2)
    return (rated.groupBy(resolution_band().alias("resolution_band"), F.col("priority"),
                          F.coalesce(F.col("reopened_count") > 0, F.lit(False)).alias("reopened"))
            .agg(F.count(F.lit(1)).alias("rated_tickets"),
                 F.avg("satisfaction_score").alias("mean_satisfaction"),
                 low.alias("low_scores"), rate(low, F.count(F.lit(1))).alias("low_score_share")))


SATISFACTION_DRIVERS_SQL = """
SELECT CASE WHEN resolution_minutes IS NULL OR resolution_minutes < 0 THEN 'unknown'
            WHEN resolution_minutes < 240 THEN 'under_4h'
            WHEN resolution_minutes < 1440 THEN '4h_to_1d'
            WHEN resolution_minutes < 4320 THEN '1d_to_3d'
            WHEN resolution_minutes < 10080 THEN '3d_to_7d'
            ELSE 'over_7d' END AS resolution_band,
       priority, coalesce(reopened_count > 0, false) AS reopened,
       count(*) AS rated_tickets, avg(satisfaction_score) AS mean_satisfaction,
       count(*) FILTER (WHERE satisfaction_score <= 2) AS low_scores,
       (count(*) FILTER (WHERE satisfaction_score <= 2))::DOUBLE / count(*) AS low_score_share
FROM tickets WHERE resolved_at IS NOT NULL AND satisfaction_score BETWEEN 1 AND 5 GROUP BY 1, 2, 3
"""


def first_response_by_channel_job(spark, folder):
    return first_response_by_channel(_tickets(spark, folder))


def sla_breach_by_hour_job(spark, folder):
    return sla_breach_by_hour(_tickets(spark, folder))


def agent_workload_job(spark, folder):
    return agent_workload(_tickets(spark, folder))


def reopen_drivers_job(spark, folder):
    return reopen_drivers(_tickets(spark, folder))


def satisfaction_drivers_job(spark, folder):
    return satisfaction_drivers(_tickets(spark, folder))
