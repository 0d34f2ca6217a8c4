"""Data-quality suites over the ticket extract.

Three suites count differently on purpose, because they serve different gates:

* dataset validation (before loading): per-table row, surplus-key, value,
  timestamp and reference counters, pass only if all are zero;
* warehouse checks (after loading): sixteen named violation counts;
* model tests over the built facts and the daily mart.

Plus ``constraint_violation_rows``, which lists each row breaking a declared
constraint so a load can be gated and the rows inspected.

History rules need events in ticket order. One ordered scan per ordering
(``operators.neighbours.with_previous``) numbers the events of each ticket
and looks one event back, splitting a ticket with very many events across
tasks; everything else is map-side aggregation and joins against
de-duplicated key sets, so no group of events is ever collected into a
single value or a single task.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.operators.neighbours import with_previous
from ticketlens.plans.marts import daily_operations, fct_ticket_status_events, fct_tickets
from ticketlens.schemas import (
    EXTRACT_TABLES,
    PRIMARY_KEYS,
    PRIORITIES,
    SCHEMAS,
    STATUSES,
)
from ticketlens.session import new_work_dir
from ticketlens.sources.tables import FILE_ORDER, read_extract, read_table
from ticketlens.sources.versioned import append_part

LIFECYCLE_PATH = ["new", "assigned", "in_progress", "resolved", "closed"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``column`` with a marker, for existence probes."""
    return df.select(F.col(column).alias(alias)).filter(F.col(alias).isNotNull()).distinct() \
        .withColumn(alias + "_found", F.lit(True))


def _last_in_file(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, ``value`` of the key's last row in file order (as a dict lookup would give)."""
    return df.groupBy(key).agg(F.max_by(value, FILE_ORDER).alias(alias))


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def key_duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and surplus rows per primary key (a key seen three times adds 2; null is a key)."""
    frames = []
    for name in EXTRACT_TABLES:
        per_key = tables[name].groupBy(PRIMARY_KEYS[name]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("record_count"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_count"),
        ).select(F.lit(name).alias("table_name"), "record_count", "duplicate_count"))
    return _union(frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in every column of every extract table (empty strings are not null)."""
    frames = []
    for name in EXTRACT_TABLES:
        columns = SCHEMAS[name].fieldNames()
        wide = tables[name].agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
        stacked = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(columns))
        frames.append(wide.selectExpr(
            f"'{name}' AS table_name", f"stack({len(columns)}, {stacked}) AS (column_name, null_count)",
            "_rows AS row_count"))
    return _union(frames).select("table_name", "column_name", F.col("null_count").cast("long"),
                                 F.col("row_count").cast("long"))


# --------------------------------------------------------------------------
# Dataset validation counters
# --------------------------------------------------------------------------


def lookup_reference_failures(agents: DataFrame, teams: DataFrame,
                              subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Agents whose team does not exist; subcategories whose category does not exist."""
    bad_agents = agents.join(teams.select("team_id").distinct(), "team_id", "left_anti")
    bad_subs = subcategories.join(categories.select("category_id").distinct(), "category_id", "left_anti")
    return (bad_agents.agg(F.count(F.lit(1)).alias("failures")).select(F.lit("agents").alias("table_name"), "failures")
            .unionByName(bad_subs.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit("subcategories").alias("table_name"), "failures")))


def ticket_value_failures(tickets: DataFrame, sla_rules: DataFrame) -> DataFrame:
    """Invalid priority or status; target differing from its rule; satisfaction outside 1-5."""
    # sla_rules is a fixed four-row lookup; a repeated priority keeps its last row.
    rules = _last_in_file(sla_rules, "priority", "target_hours", "_rule_target")
    t = tickets.join(F.broadcast(rules), "priority", "left")
    value = ~(F.coalesce(F.col("priority").isin(*PRIORITIES), F.lit(False))
              & F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)))
    target = ~F.coalesce(F.col("_rule_target").isNotNull()
                         & F.col("sla_target_hours").eqNullSafe(F.col("_rule_target")), F.lit(False))
    score = F.col("satisfaction_score").isNotNull() & ~F.col("satisfaction_score").between(1, 5)
    return t.agg(F.count_if(value).alias("value_failures"),
                 F.count_if(target).alias("target_failures"),
                 F.count_if(score).alias("satisfaction_failures")) \
        .withColumn("failures", F.col("value_failures") + F.col("target_failures") + F.col("satisfaction_failures"))


def ticket_reference_failures(tickets: DataFrame, teams: DataFrame, agents: DataFrame,
                              customers: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Tickets failing (at most once) the team, agent-team, customer or subcategory-category rules.

    ``agents`` and ``subcategories`` need ``_file_order``: a repeated key takes
    its last row in file order.
    """
    agent_team = _last_in_file(agents, "agent_id", "team_id", "_agent_team") \
        .withColumnRenamed("agent_id", "assigned_agent_id")
    sub_cat = _last_in_file(subcategories, "subcategory_id", "category_id", "_sub_category")
    t = (tickets
         .join(F.broadcast(_keys(teams, "team_id", "assigned_team_id")), "assigned_team_id", "left")
         .join(agent_team, "assigned_agent_id", "left")
         .join(_keys(customers, "customer_id", "customer_id").hint("rebalance"), "customer_id", "left")
         .join(F.broadcast(sub_cat), "subcategory_id", "left"))
    ok = (F.coalesce(F.col("assigned_team_id_found"), F.lit(False))
          & F.coalesce(F.col("_agent_team") == F.col("assigned_team_id"), F.lit(False))
          & F.coalesce(F.col("customer_id_found"), F.lit(False))
          & F.coalesce(F.col("_sub_category") == F.col("category_id"), F.lit(False)))
    return t.agg(F.count_if(~ok).alias("failures"))


def _lifecycle_valid() -> F.Column:
    c = F.col
    created, fr, ip, upd = c("created_at"), c("first_response_at"), c("in_progress_at"), c("updated_at")
    resolved, closed = c("resolved_at"), c("closed_at")
    latest = F.greatest(closed, resolved, ip)
    return (created.isNotNull() & fr.isNotNull() & ip.isNotNull() & upd.isNotNull()
            & (created <= fr) & (fr <= ip)
            & (resolved.isNull() | (ip <= resolved))
            & (closed.isNull() | (resolved.isNotNull() & (resolved <= closed)))
            & (upd >= latest)
            & (resolved.isNotNull() | (closed.isNull() & c("resolution_minutes").isNull()
                                       & c("satisfaction_score").isNull()))
            & (c("resolution_minutes").isNull() | (c("resolution_minutes") >= 0)))


def ticket_lifecycle_failures(tickets: DataFrame) -> DataFrame:
    """Tickets whose milestones are missing, out of order, inconsistent or with a negative duration."""
    return tickets.agg(F.count_if(~F.coalesce(_lifecycle_valid(), F.lit(False))).alias("failures"))


def event_failures(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Events of unknown tickets (orphan) and events with a bad status or missing time (invalid)."""
    h = history.join(_keys(tickets, "ticket_id", "ticket_id"), "ticket_id", "left")
    orphan = ~F.coalesce(F.col("ticket_id_found"), F.lit(False))
    invalid = ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)) | F.col("changed_at").isNull()
    return h.agg(F.count_if(orphan).alias("orphan_events"), F.count_if(invalid).alias("invalid_events"))


def _history_by_ticket_file_order(history: DataFrame) -> DataFrame:
    """Per ticket_id: facts about its events in (sequence, file order).

    One window numbers the events and looks back one event. The per-ticket
    aggregate then holds, for each possible lifecycle path (3, 4 with
    resolved, 4 with closed, 5 events), whether the events follow it, so the
    path check needs no collected list.
    """
    e = with_previous(history.select("ticket_id", "status", "sequence", "changed_at", FILE_ORDER),
                      ["ticket_id"], ["sequence", FILE_ORDER], ["changed_at"]) \
        .withColumnRenamed("_prev_changed_at", "_prev_changed")
    path_3 = LIFECYCLE_PATH[:3]
    paths = {
        "p3": path_3,
        "p4r": path_3 + ["resolved"],
        "p4c": path_3 + ["closed"],
        "p5": LIFECYCLE_PATH,
    }

    def follows(path: list[str]) -> F.Column:
        expected = F.try_element_at(F.array(*[F.lit(s) for s in path]), F.col("_pos").cast("int"))
        step_ok = (F.col("_pos") <= len(path)) & F.coalesce(F.col("status") == expected, F.lit(False))
        return F.bool_and(step_ok)

    return e.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.bool_and(F.coalesce(F.col("sequence") == F.col("_pos"), F.lit(False))).alias("_numbered"),
        *[follows(p).alias("_" + k) for k, p in paths.items()],
        F.max_by("status", F.struct(F.col("sequence"), F.col(FILE_ORDER))).alias("_last_status"),
        F.bool_or(F.col("changed_at").isNull()
                  | F.coalesce(F.col("changed_at") < F.col("_prev_changed"), F.lit(False))).alias("_time_broken"),
    )


def _history_counters(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """One row: ``path`` (history path failures) and ``time`` (history time failures).

    Both come from one window pass over the history and one join to the
    ticket rows. ``history`` needs ``_file_order`` (equal sequences keep file order).
    """
    per_ticket = _history_by_ticket_file_order(history)
    t = tickets.select("ticket_id", "status", "resolved_at", "closed_at").join(per_ticket, "ticket_id", "left")
    has_events = F.col("_events").isNotNull()
    resolved, closed = F.col("resolved_at").isNotNull(), F.col("closed_at").isNotNull()
    path_ok = (F.when(resolved & closed, F.col("_p5") & (F.col("_events") == 5))
               .when(resolved, F.col("_p4r") & (F.col("_events") == 4))
               .when(closed, F.col("_p4c") & (F.col("_events") == 4))
               .otherwise(F.col("_p3") & (F.col("_events") == 3)))
    misnumbered = has_events & ~F.col("_numbered")
    wrong_path = ~F.coalesce(path_ok, F.lit(False))
    wrong_last = ~has_events | ~F.coalesce(F.col("_last_status") == F.col("status"), F.lit(False))
    score = misnumbered.cast("long") + wrong_path.cast("long") + wrong_last.cast("long")
    return t.agg(F.coalesce(F.sum(score), F.lit(0)).cast("long").alias("path"),
                 F.count_if(F.coalesce(F.col("_time_broken"), F.lit(False))).alias("time"))


def history_path_failures(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Per ticket row, up to three: misnumbered events, wrong status path, missing or wrong last status.

    ``history`` needs ``_file_order`` (equal sequences keep file order).
    """
    return _history_counters(tickets, history).select(F.col("path").alias("failures"))


def history_time_failures(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Ticket rows whose events have a missing time or go back in time (no events: no failure)."""
    return _history_counters(tickets, history).select(F.col("time").alias("failures"))


def dataset_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per extract table: rows, surplus keys, invalid values, timestamp and reference failures, pass flag.

    ``tables`` must carry ``_file_order`` (see ``read_extract(file_order=True)``).
    """
    t, h = tables["tickets"], tables["ticket_status_history"]
    profile = key_duplicate_profile(tables)
    value = ticket_value_failures(t, tables["sla_rules"]).select(F.col("failures").alias("v"))
    events = event_failures(h, t)
    history_counts = _history_counters(t, h)
    path = history_counts.select(F.col("path").alias("p"))
    lifecycle = ticket_lifecycle_failures(t).select(F.col("failures").alias("l"))
    time = history_counts.select(F.col("time").alias("ht"))
    refs = ticket_reference_failures(t, tables["teams"], tables["agents"], tables["customers"],
                                     tables["subcategories"]).select(F.col("failures").alias("r"))
    lookups = lookup_reference_failures(tables["agents"], tables["teams"], tables["subcategories"],
                                        tables["categories"])
    metrics = _union([
        value.select(F.lit("v").alias("m"), F.col("v").alias("x")),
        events.select(F.lit("orphan").alias("m"), F.col("orphan_events").alias("x")),
        events.select(F.lit("invalid").alias("m"), F.col("invalid_events").alias("x")),
        path.select(F.lit("p").alias("m"), F.col("p").alias("x")),
        lifecycle.select(F.lit("l").alias("m"), F.col("l").alias("x")),
        time.select(F.lit("ht").alias("m"), F.col("ht").alias("x")),
        refs.select(F.lit("r").alias("m"), F.col("r").alias("x")),
    ])

    def metric(name: str) -> F.Column:
        return F.sum(F.when(F.col("m") == name, F.col("x")))

    scalars = metrics.agg(*[metric(n).alias(n) for n in ("v", "orphan", "invalid", "p", "l", "ht", "r")])
    counters = scalars.select(
        F.lit("tickets").alias("table_name"), F.col("v").alias("invalid_value_count"),
        F.col("l").alias("timestamp_failure_count"), F.col("r").alias("referential_failure_count")
    ).unionByName(scalars.select(
        F.lit("ticket_status_history").alias("table_name"),
        (F.col("invalid") + F.col("p")).alias("invalid_value_count"),
        F.col("ht").alias("timestamp_failure_count"), F.col("orphan").alias("referential_failure_count")))
    lookup_counters = lookups.select("table_name", F.lit(0).cast("long").alias("invalid_value_count"),
                                     F.lit(0).cast("long").alias("timestamp_failure_count"),
                                     F.col("failures").alias("referential_failure_count"))
    report = (profile.join(counters.unionByName(lookup_counters), "table_name", "left")
              .select("table_name", "record_count", "duplicate_count",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("invalid_value_count", "timestamp_failure_count", "referential_failure_count")]))
    everything_zero = F.bool_and(
        (F.col("duplicate_count") + F.col("invalid_value_count") + F.col("timestamp_failure_count")
         + F.col("referential_failure_count")) == 0).over(Window.partitionBy(F.lit(1)))
    return report.withColumn("passed", everything_zero)


# --------------------------------------------------------------------------
# Warehouse checks
# --------------------------------------------------------------------------

TRANSITIONS = {"new": "assigned", "assigned": "in_progress", "in_progress": "resolved", "resolved": "closed"}


def _history_in_check_order(history: DataFrame) -> DataFrame:
    """Events numbered per ticket by (sequence, changed_at nulls first, status_event_id), with the previous event."""
    e = with_previous(history.select("ticket_id", "status", "sequence", "changed_at", "status_event_id"),
                      ["ticket_id"], ["sequence", "changed_at", "status_event_id"],
                      ["sequence", "changed_at", "status"])
    return e.select("ticket_id", "status", "sequence", "changed_at", "_pos",
                    F.col("_prev_sequence").alias("_prev_seq"), F.col("_prev_changed_at").alias("_prev_changed"),
                    "_prev_status")


def history_checks(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """The four history violations of the warehouse checks, one row each."""
    e = _history_in_check_order(history)
    first = F.col("_pos") == 1
    seq_break = F.when(first, F.col("sequence") != 1).otherwise(F.col("sequence") != F.col("_prev_seq") + 1)
    time_back = F.col("changed_at") < F.col("_prev_changed")
    expected_next = F.create_map(*[F.lit(x) for kv in TRANSITIONS.items() for x in kv])[F.col("_prev_status")]
    bad_step = (F.when(first, F.col("status") != "new")
                .when(F.col("_prev_status") == "closed", F.lit(True))
                .when(expected_next.isNotNull(), F.col("status") != expected_next)
                .otherwise(F.lit(False)))
    event_counts = e.agg(
        F.count_if(F.coalesce(seq_break, F.lit(False)) | F.coalesce(time_back, F.lit(False))).alias("invalid_history"),
        F.count_if(F.coalesce(bad_step, F.lit(False))).alias("invalid_history_transitions"))
    last = (e.groupBy("ticket_id")
            .agg(F.max_by("status", "_pos").alias("_last_status"))
            .withColumn("_has_events", F.lit(True)))
    t = tickets.select("ticket_id", "status").join(last, "ticket_id", "left")
    ticket_counts = t.agg(
        F.count_if(F.col("_has_events") & F.coalesce(F.col("status") != F.col("_last_status"), F.lit(False)))
        .alias("history_final_status_mismatch"),
        F.count_if(F.col("_has_events").isNull()).alias("missing_ticket_history"))
    return _stack(event_counts, ["invalid_history", "invalid_history_transitions"]).unionByName(
        _stack(ticket_counts, ["history_final_status_mismatch", "missing_ticket_history"]))


def _stack(one_row: DataFrame, names: list[str], name_col: str = "check_name",
           value_col: str = "violations") -> DataFrame:
    """Turn a one-row frame of counters into (name, value) rows."""
    return one_row.selectExpr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        + f") AS ({name_col}, {value_col})")


def warehouse_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The sixteen warehouse checks (``check_name``, ``violations``, ``passed``).

    Row-level ticket checks share one aggregate; key probes are anti joins
    against de-duplicated parent keys; history checks share one window.
    """
    t, h = tables["tickets"], tables["ticket_status_history"]
    agents, teams = tables["agents"], tables["teams"]
    c = F.col
    row_checks = t.agg(
        F.count_if(~c("priority").isin(*PRIORITIES)).alias("invalid_priority"),
        F.count_if(~c("status").isin(*STATUSES)).alias("invalid_status"),
        F.count_if((c("created_at") > c("first_response_at")) | (c("first_response_at") > c("in_progress_at"))
                   | (c("resolved_at") < c("in_progress_at")) | (c("closed_at") < c("resolved_at"))
                   | (c("updated_at") < F.coalesce(c("closed_at"), c("resolved_at"), c("in_progress_at"))))
        .alias("invalid_timestamps"),
        F.count_if((c("resolution_minutes") < 0) | (c("reopened_count") < 0) | (c("escalation_count") < 0))
        .alias("negative_durations"),
        F.count_if(~c("satisfaction_score").between(1, 5)).alias("invalid_satisfaction"),
        F.count_if(c("resolved_at").isNull() & (c("closed_at").isNotNull() | c("resolution_minutes").isNotNull()
                                               | c("satisfaction_score").isNotNull())).alias("invalid_unresolved"),
    )
    duplicate_ids = (t.filter(c("ticket_id").isNotNull()).groupBy("ticket_id").count()
                     .agg(F.count_if(c("count") > 1).alias("duplicate_ticket_ids")))
    orphan_agents = agents.join(teams.select("team_id").distinct(), "team_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orphan_agents"))
    orphan_subs = tables["subcategories"].join(tables["categories"].select("category_id").distinct(),
                                               "category_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orphan_subcategories"))
    orphan_tickets = t.select("customer_id").join(tables["customers"].select("customer_id").distinct().hint("rebalance"),
                                                  "customer_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orphan_tickets"))
    a = agents.select(F.col("agent_id").alias("_agent_id"), F.col("team_id").alias("_agent_team"))
    mismatch = (t.select("assigned_agent_id", "assigned_team_id")
                .join(a, t["assigned_agent_id"] == a["_agent_id"])
                .agg(F.count_if(c("assigned_team_id") != c("_agent_team")).alias("agent_team_mismatch")))
    missing_sla = (t.select("priority").join(F.broadcast(tables["sla_rules"].select("priority").distinct()),
                                             "priority", "left_anti")
                   .agg(F.count(F.lit(1)).alias("missing_sla_mapping")))
    row_names = ["invalid_priority", "invalid_status", "invalid_timestamps", "negative_durations",
                 "invalid_satisfaction", "invalid_unresolved"]
    first_twelve = _union([
        _stack(duplicate_ids, ["duplicate_ticket_ids"]), _stack(orphan_agents, ["orphan_agents"]),
        _stack(orphan_subs, ["orphan_subcategories"]), _stack(orphan_tickets, ["orphan_tickets"]),
        _stack(row_checks, row_names), _stack(mismatch, ["agent_team_mismatch"]),
        _stack(missing_sla, ["missing_sla_mapping"])])
    allc = first_twelve.unionByName(history_checks(t, h))
    return allc.withColumn("passed", F.bool_and(c("violations") == 0).over(Window.partitionBy(F.lit(1))))


CHECK_RUN = "run_id string, started_at timestamp, finished_at timestamp, status string, violations map<string, bigint>"


class ChecksFailed(RuntimeError):
    """Raised by gating runs when a suite reports violations."""


def run_warehouse_checks(spark: SparkSession, tables: dict[str, DataFrame], runs: str, fail: bool = True) -> DataFrame:
    """Run the sixteen checks and store the run under ``runs``: its times, ``succeeded`` or ``failed``, and the failed checks.

    The run fails when any check finds a violation; with ``fail`` that is raised too, after the run is stored.
    """
    started = datetime.now(timezone.utc)
    result = warehouse_checks(tables)
    rows = result.collect()  # sixteen
    bad = {r["check_name"]: r["violations"] for r in rows if r["violations"]}
    run = (str(uuid.uuid4()), started, datetime.now(timezone.utc), "failed" if bad else "succeeded", bad)
    append_part(spark, spark.createDataFrame([run], CHECK_RUN), runs)
    if fail and bad:
        raise ChecksFailed(f"warehouse checks failed: {bad}")
    return spark.createDataFrame(rows, result.schema)


# --------------------------------------------------------------------------
# Model tests
# --------------------------------------------------------------------------


def model_tests_from_models(fct: DataFrame, events: DataFrame, daily: DataFrame) -> DataFrame:
    """The model tests over built models; failures = offending rows, passed = no failure."""
    c = F.col

    def repeated_rows(df: DataFrame, column: str, alias: str) -> DataFrame:
        keyed = df.filter(c(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        return keyed.agg(F.coalesce(F.sum(F.when(c("n") > 1, c("n"))), F.lit(0)).cast("long").alias(alias))

    fct_rows = fct.agg(
        F.count_if(c("ticket_id").isNull()).alias("t_id_null"),
        F.count_if(c("priority").isNotNull() & ~c("priority").isin(*PRIORITIES)).alias("t_priority"),
        F.count_if(c("resolution_minutes") < 0).alias("t_negative"))
    ev_rows = events.agg(F.count_if(c("status_event_id").isNull()).alias("e_id_null"))
    rel = (events.select("ticket_id").filter(c("ticket_id").isNotNull())
           .join(fct.select("ticket_id").distinct(), "ticket_id", "left_anti")
           .agg(F.count(F.lit(1)).alias("e_rel")))
    daily_rows = daily.agg(F.count_if(c("activity_date").isNull()).alias("d_null"))
    tests = [
        (fct_rows, "t_id_null", "fct_tickets.ticket_id not_null"),
        (repeated_rows(fct, "ticket_id", "t_unique"), "t_unique", "fct_tickets.ticket_id unique"),
        (fct_rows, "t_priority", "fct_tickets.priority accepted_values"),
        (ev_rows, "e_id_null", "fct_ticket_status_events.status_event_id not_null"),
        (repeated_rows(events, "status_event_id", "e_unique"), "e_unique",
         "fct_ticket_status_events.status_event_id unique"),
        (rel, "e_rel", "fct_ticket_status_events.ticket_id relationships"),
        (daily_rows, "d_null", "daily_operations.activity_date not_null"),
        (repeated_rows(daily, "activity_date", "d_unique"), "d_unique", "daily_operations.activity_date unique"),
        (fct_rows, "t_negative", "assert_nonnegative_resolution"),
    ]
    return _union([df.select(F.lit(name).alias("test_name"), F.col(col).cast("long").alias("failures"))
                   for df, col, name in tests]).withColumn("passed", c("failures") == 0)


def model_tests_run(tickets: DataFrame, history: DataFrame) -> DataFrame:
    return model_tests_from_models(fct_tickets(tickets), fct_ticket_status_events(history),
                                   daily_operations(tickets))


# --------------------------------------------------------------------------
# Constraint violation rows
# --------------------------------------------------------------------------

NULLABLE_TICKET_COLUMNS = {"resolved_at", "closed_at", "resolution_minutes", "satisfaction_score"}
# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("agents", "team_id", "teams", "team_id"),
    ("subcategories", "category_id", "categories", "category_id"),
    ("tickets", "category_id", "categories", "category_id"),
    ("tickets", "subcategory_id", "subcategories", "subcategory_id"),
    ("tickets", "assigned_team_id", "teams", "team_id"),
    ("tickets", "assigned_agent_id", "agents", "agent_id"),
    ("tickets", "customer_id", "customers", "customer_id"),
    ("ticket_status_history", "ticket_id", "tickets", "ticket_id"),
]
UNIQUE_KEYS = [(name, [PRIMARY_KEYS[name]]) for name in EXTRACT_TABLES] + [
    ("sla_rules", ["priority"]),
    ("ticket_status_history", ["ticket_id", "sequence"]),
]
ACCEPTED_VALUES = [
    ("sla_rules", "priority", PRIORITIES),
    ("tickets", "priority", PRIORITIES),
    ("tickets", "status", STATUSES),
    ("ticket_status_history", "status", STATUSES),
]


def _check_rules() -> dict[str, list[tuple[str, F.Column]]]:
    """Row predicates per table; a row breaks a rule only when the predicate is false (null passes)."""
    c = F.col
    ticket_checks = [
        ("check_first_response_minutes_nonnegative", c("first_response_minutes") >= 0),
        ("check_resolution_minutes_nonnegative", c("resolution_minutes") >= 0),
        ("check_reopened_count_nonnegative", c("reopened_count") >= 0),
        ("check_escalation_count_nonnegative", c("escalation_count") >= 0),
        ("check_satisfaction_score_range", c("satisfaction_score").between(1, 5)),
        ("check_created_before_first_response", c("created_at") <= c("first_response_at")),
        ("check_first_response_before_in_progress", c("first_response_at") <= c("in_progress_at")),
        ("check_in_progress_before_resolved", c("in_progress_at") <= c("resolved_at")),
        ("check_resolved_before_closed", c("resolved_at") <= c("closed_at")),
        ("check_closed_requires_resolved", c("closed_at").isNull() | c("resolved_at").isNotNull()),
        ("check_updated_after_created", c("updated_at") >= c("created_at")),
    ]
    return {
        "sla_rules": [("check_target_hours_positive", c("target_hours") > 0)],
        "tickets": ticket_checks,
        "ticket_status_history": [("check_sequence_positive", c("sequence") > 0)],
    }


def _flagged(rows: DataFrame, columns: list[str], keys: DataFrame, flag: str) -> DataFrame:
    """``rows`` plus ``flag``: whether ``keys`` has their values of ``columns`` (false if one is null)."""
    keys = keys.select(*[F.col(c).alias(f"_{flag}{i}") for i, c in enumerate(keys.columns)]).hint("rebalance")  # lets the join split a hot key
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{flag}{i}") for i, c in enumerate(columns)])
    return (rows.join(keys, same, "left").withColumn(flag, F.col(f"_{flag}0").isNotNull())
            .drop(*[f"_{flag}{i}" for i in range(len(columns))]))


def with_broken_rules(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` plus ``_rules``: the declared constraints that each breaks.

    ``parents`` holds the tables that ``name`` refers to. The wide rows are read once; repeated keys and
    parents are attached as flags.
    """
    columns = SCHEMAS[name].fieldNames()
    required = [x for x in columns if not (name == "tickets" and x in NULLABLE_TICKET_COLUMNS)]
    checks = [(f"not_null_{x}", F.col(x).isNull()) for x in required]
    checks += [(f"accepted_values_{col}", F.col(col).isNotNull() & ~F.col(col).isin(*values))
               for tname, col, values in ACCEPTED_VALUES if tname == name]
    checks += [(rule, ~F.coalesce(pred, F.lit(True))) for rule, pred in _check_rules().get(name, [])]
    out = rows
    for i, cols in enumerate(cols for tname, cols in UNIQUE_KEYS if tname == name):
        repeated = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n").dropna()
        out = _flagged(out, cols, repeated, f"_unique{i}")
        checks.append(("unique_" + "_".join(cols), F.col(f"_unique{i}")))
    for i, (col, parent, pcol) in enumerate((col, parent, pcol) for child, col, parent, pcol in RELATIONSHIPS if child == name):
        out = _flagged(out, [col], parents[parent].select(pcol).distinct().dropna(), f"_parent{i}")
        checks.append((f"relationship_{col}", F.col(col).isNotNull() & ~F.col(f"_parent{i}")))
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    return out.select(*rows.columns, broken.alias("_rules"))


def violations(name: str, flagged: DataFrame) -> DataFrame:
    """One row per row of table ``name`` and rule in its ``_rules``: rule name, the row's first column and its JSON."""
    return flagged.select(F.lit(name).alias("table_name"), F.explode("_rules").alias("rule_name"),
                          F.col(PRIMARY_KEYS[name]).cast("string").alias("record_key"),
                          F.to_json(F.struct(*SCHEMAS[name].fieldNames()), {"ignoreNullFields": "false"}).alias("row_json"))


def constraint_violation_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, broken rule): rule name, the row's first column and its JSON."""
    return _union([violations(name, with_broken_rules(name, tables[name].select(*SCHEMAS[name].fieldNames()), tables))
                   for name in EXTRACT_TABLES])


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def key_duplicate_profile_job(spark, folder):
    return key_duplicate_profile(read_extract(spark, folder))


def null_profile_job(spark, folder):
    return null_profile(read_extract(spark, folder))


def lookup_reference_failures_job(spark, folder):
    return lookup_reference_failures(*[read_table(spark, folder, n)
                                       for n in ("agents", "teams", "subcategories", "categories")])


def ticket_value_failures_job(spark, folder):
    return ticket_value_failures(read_table(spark, folder, "tickets"),
                                 read_table(spark, folder, "sla_rules", file_order=True))


def ticket_reference_failures_job(spark, folder):
    return ticket_reference_failures(
        read_table(spark, folder, "tickets"), read_table(spark, folder, "teams"),
        read_table(spark, folder, "agents", file_order=True), read_table(spark, folder, "customers"),
        read_table(spark, folder, "subcategories", file_order=True))


def ticket_lifecycle_failures_job(spark, folder):
    return ticket_lifecycle_failures(read_table(spark, folder, "tickets"))


def event_failures_job(spark, folder):
    return event_failures(read_table(spark, folder, "ticket_status_history"), read_table(spark, folder, "tickets"))


def history_path_failures_job(spark, folder):
    return history_path_failures(read_table(spark, folder, "tickets"),
                                 read_table(spark, folder, "ticket_status_history", file_order=True))


def history_time_failures_job(spark, folder):
    return history_time_failures(read_table(spark, folder, "tickets"),
                                 read_table(spark, folder, "ticket_status_history", file_order=True))


def dataset_validation_report_job(spark, folder):
    return dataset_validation_report(read_extract(spark, folder, file_order=True))


def warehouse_checks_run_job(spark, folder, work_dir=None):
    """Run the checks and store the run, which fails on any violation; return the sixteen results either way."""
    return run_warehouse_checks(spark, read_extract(spark, folder), f"{work_dir or new_work_dir(spark, 'checks')}/runs", fail=False)


def history_checks_job(spark, folder):
    return history_checks(read_table(spark, folder, "tickets"), read_table(spark, folder, "ticket_status_history"))


def model_tests_run_job(spark, folder):
    return model_tests_run(read_table(spark, folder, "tickets"), read_table(spark, folder, "ticket_status_history"))


def constraint_violation_rows_job(spark, folder):
    return constraint_violation_rows(read_extract(spark, folder))



# --------------------------------------------------------------------------
# Reference SQL, over tables named as the inputs
# --------------------------------------------------------------------------

def _duplicate_sql(name: str) -> str:
    key = PRIMARY_KEYS[name]
    return (f"SELECT '{name}' AS table_name, count(*) AS record_count, "
            f"(count(*) - count(DISTINCT {key}) - CASE WHEN count(*) FILTER (WHERE {key} IS NULL) > 0 "
            f"THEN 1 ELSE 0 END)::BIGINT AS duplicate_count FROM {name}")


KEY_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(_duplicate_sql(n) for n in EXTRACT_TABLES)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {n}"
    for n in EXTRACT_TABLES for c in SCHEMAS[n].fieldNames())

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in EXTRACT_TABLES)

LOOKUP_REFERENCE_FAILURES_SQL = """
SELECT 'agents' AS table_name, count(*) AS failures FROM agents a
WHERE a.team_id IS NULL OR a.team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
UNION ALL
SELECT 'subcategories', count(*) FROM subcategories s
WHERE s.category_id IS NULL OR s.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
"""

TICKET_LIFECYCLE_FAILURES_SQL = """
SELECT count(*) FILTER (WHERE NOT coalesce(
    created_at IS NOT NULL AND first_response_at IS NOT NULL AND in_progress_at IS NOT NULL AND updated_at IS NOT NULL
    AND created_at <= first_response_at AND first_response_at <= in_progress_at
    AND (resolved_at IS NULL OR in_progress_at <= resolved_at)
    AND (closed_at IS NULL OR (resolved_at IS NOT NULL AND resolved_at <= closed_at))
    AND updated_at >= coalesce(closed_at, resolved_at, in_progress_at)
    AND (resolved_at IS NOT NULL OR (closed_at IS NULL AND resolution_minutes IS NULL AND satisfaction_score IS NULL))
    AND (resolution_minutes IS NULL OR resolution_minutes >= 0), false)) AS failures
FROM tickets
"""

EVENT_FAILURES_SQL = """
SELECT count(*) FILTER (WHERE h.ticket_id IS NULL
                        OR h.ticket_id NOT IN (SELECT ticket_id FROM tickets WHERE ticket_id IS NOT NULL)) AS orphan_events,
       count(*) FILTER (WHERE h.status IS NULL OR h.status NOT IN ('new', 'assigned', 'in_progress', 'resolved', 'closed')
                        OR h.changed_at IS NULL) AS invalid_events
FROM ticket_status_history h
"""

_HISTORY_EVENTS_SQL = """
e AS (
  SELECT ticket_id, status, sequence, changed_at,
         row_number() OVER w AS pos, lag(sequence) OVER w AS prev_seq,
         lag(changed_at) OVER w AS prev_changed, lag(status) OVER w AS prev_status
  FROM ticket_status_history
  WINDOW w AS (PARTITION BY ticket_id ORDER BY sequence NULLS FIRST, changed_at NULLS FIRST, status_event_id NULLS FIRST)),
last_event AS (SELECT ticket_id, arg_max(status, pos) AS last_status FROM e GROUP BY ticket_id)
"""

_HISTORY_CHECK_ROWS_SQL = """
SELECT 'invalid_history' AS check_name,
       count(*) FILTER (WHERE coalesce(CASE WHEN pos = 1 THEN sequence <> 1 ELSE sequence <> prev_seq + 1 END, false)
                        OR coalesce(changed_at < prev_changed, false)) AS violations FROM e
UNION ALL
SELECT 'invalid_history_transitions',
       count(*) FILTER (WHERE coalesce(CASE WHEN pos = 1 THEN status <> 'new'
                                            WHEN prev_status = 'closed' THEN true
                                            WHEN prev_status = 'new' THEN status <> 'assigned'
                                            WHEN prev_status = 'assigned' THEN status <> 'in_progress'
                                            WHEN prev_status = 'in_progress' THEN status <> 'resolved'
                                            WHEN prev_status = 'resolved' THEN status <> 'closed'
                                            ELSE false END, false)) FROM e
UNION ALL
SELECT 'history_final_status_mismatch', count(*) FROM tickets t JOIN last_event l ON t.ticket_id = l.ticket_id
WHERE t.status <> l.last_status
UNION ALL
SELECT 'missing_ticket_history', count(*) FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM ticket_status_history h WHERE h.ticket_id = t.ticket_id)
"""

HISTORY_CHECKS_SQL = "WITH " + _HISTORY_EVENTS_SQL + _HISTORY_CHECK_ROWS_SQL

WAREHOUSE_CHECKS_RUN_SQL = "WITH " + _HISTORY_EVENTS_SQL + """,
checks AS (
  SELECT 'duplicate_ticket_ids' AS check_name,
         (SELECT count(*) FROM (SELECT ticket_id FROM tickets WHERE ticket_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'orphan_agents', count(*) FROM agents a WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = a.team_id)
  UNION ALL SELECT 'orphan_subcategories', count(*) FROM subcategories s
            WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = s.category_id)
  UNION ALL SELECT 'orphan_tickets', count(*) FROM tickets t
            WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
  UNION ALL SELECT 'invalid_priority', count(*) FILTER (WHERE priority NOT IN ('P1', 'P2', 'P3', 'P4')) FROM tickets
  UNION ALL SELECT 'invalid_status', count(*) FILTER (WHERE status NOT IN ('new', 'assigned', 'in_progress', 'resolved', 'closed')) FROM tickets
  UNION ALL SELECT 'invalid_timestamps', count(*) FILTER (WHERE created_at > first_response_at OR first_response_at > in_progress_at
            OR resolved_at < in_progress_at OR closed_at < resolved_at
            OR updated_at < coalesce(closed_at, resolved_at, in_progress_at)) FROM tickets
  UNION ALL SELECT 'negative_durations', count(*) FILTER (WHERE resolution_minutes < 0 OR reopened_count < 0 OR escalation_count < 0) FROM tickets
  UNION ALL SELECT 'invalid_satisfaction', count(*) FILTER (WHERE satisfaction_score NOT BETWEEN 1 AND 5) FROM tickets
  UNION ALL SELECT 'agent_team_mismatch', count(*) FROM tickets t JOIN agents a ON t.assigned_agent_id = a.agent_id
            WHERE t.assigned_team_id <> a.team_id
  UNION ALL SELECT 'missing_sla_mapping', count(*) FROM tickets t
            WHERE NOT EXISTS (SELECT 1 FROM sla_rules r WHERE r.priority = t.priority)
  UNION ALL SELECT 'invalid_unresolved', count(*) FILTER (WHERE resolved_at IS NULL AND (closed_at IS NOT NULL
            OR resolution_minutes IS NOT NULL OR satisfaction_score IS NOT NULL)) FROM tickets
  UNION ALL """ + _HISTORY_CHECK_ROWS_SQL.strip() + """)
SELECT check_name, violations::BIGINT AS violations, bool_and(violations = 0) OVER () AS passed FROM checks
"""

MODEL_TESTS_RUN_SQL = """
WITH daily AS (
  SELECT activity_date FROM (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS activity_date, assigned_team_id FROM tickets GROUP BY 1, 2)
  GROUP BY activity_date),
t AS (
  SELECT 'fct_tickets.ticket_id not_null' AS test_name, count(*) FILTER (WHERE ticket_id IS NULL) AS failures FROM tickets
  UNION ALL SELECT 'fct_tickets.ticket_id unique', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1)
  UNION ALL SELECT 'fct_tickets.priority accepted_values',
    count(*) FILTER (WHERE priority IS NOT NULL AND priority NOT IN ('P1', 'P2', 'P3', 'P4')) FROM tickets
  UNION ALL SELECT 'fct_ticket_status_events.status_event_id not_null',
    count(*) FILTER (WHERE status_event_id IS NULL) FROM ticket_status_history
  UNION ALL SELECT 'fct_ticket_status_events.status_event_id unique', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM ticket_status_history WHERE status_event_id IS NOT NULL GROUP BY status_event_id
    HAVING count(*) > 1)
  UNION ALL SELECT 'fct_ticket_status_events.ticket_id relationships', count(*) FROM ticket_status_history h
    WHERE h.ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_id = h.ticket_id)
  UNION ALL SELECT 'daily_operations.activity_date not_null', count(*) FILTER (WHERE activity_date IS NULL) FROM daily
  UNION ALL SELECT 'daily_operations.activity_date unique', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM daily WHERE activity_date IS NOT NULL GROUP BY activity_date HAVING count(*) > 1)
  UNION ALL SELECT 'assert_nonnegative_resolution', count(*) FILTER (WHERE resolution_minutes < 0) FROM tickets)
SELECT test_name, failures::BIGINT AS failures, failures = 0 AS passed FROM t
"""
