"""Each query whose result SQL can state is compared with that SQL (run by DuckDB) on two inputs:
the smallest sample and the odd copy (nulls, repeated rows, repeated keys)."""

import pytest

from helpers import assert_same
from ticketlens.plans import analytics, lifecycle, marts, movements, quality
from ticketlens.sources import evolving
from ticketlens.streaming import landing

CASES = [
    (analytics.ticket_kpis_job, analytics.TICKET_KPIS_SQL),
    (analytics.created_by_month_job, analytics.CREATED_BY_MONTH_SQL),
    (analytics.resolved_by_month_job, analytics.RESOLVED_BY_MONTH_SQL),
    (analytics.backlog_by_priority_job, analytics.BACKLOG_BY_PRIORITY_SQL),
    (analytics.backlog_age_by_priority_job, analytics.BACKLOG_AGE_BY_PRIORITY_SQL),
    (analytics.team_satisfaction_rank_job, analytics.TEAM_SATISFACTION_RANK_SQL),
    (analytics.category_recurrence_job, analytics.CATEGORY_RECURRENCE_SQL),
    (analytics.monthly_volume_change_job, analytics.MONTHLY_VOLUME_CHANGE_SQL),
    (analytics.monthly_backlog_change_job, analytics.MONTHLY_BACKLOG_CHANGE_SQL),
    (analytics.running_ticket_count_job, analytics.RUNNING_TICKET_COUNT_SQL),
    (analytics.time_in_status_job, analytics.TIME_IN_STATUS_SQL),
    (analytics.backlog_by_team_job, analytics.BACKLOG_BY_TEAM_SQL),
    (analytics.resolution_cohorts_job, analytics.RESOLUTION_COHORTS_SQL),
    (analytics.description_keywords_job, analytics.DESCRIPTION_KEYWORDS_SQL),
    (analytics.category_quality_job, analytics.CATEGORY_QUALITY_SQL),
    (analytics.aged_backlog_job, analytics.AGED_BACKLOG_SQL),
    (analytics.breach_risk_open_tickets_job, analytics.BREACH_RISK_OPEN_TICKETS_SQL),
    (analytics.resolution_by_priority_job, analytics.RESOLUTION_BY_PRIORITY_SQL),
    (analytics.channel_risk_job, analytics.CHANNEL_RISK_SQL),
    (analytics.first_response_by_channel_job, analytics.FIRST_RESPONSE_BY_CHANNEL_SQL),
    (analytics.sla_breach_by_hour_job, analytics.SLA_BREACH_BY_HOUR_SQL),
    (analytics.agent_workload_job, analytics.AGENT_WORKLOAD_SQL),
    (analytics.reopen_drivers_job, analytics.REOPEN_DRIVERS_SQL),
    (analytics.satisfaction_drivers_job, analytics.SATISFACTION_DRIVERS_SQL),
    (quality.key_duplicate_profile_job, quality.KEY_DUPLICATE_PROFILE_SQL),
    (quality.null_profile_job, quality.NULL_PROFILE_SQL),
    (quality.lookup_reference_failures_job, quality.LOOKUP_REFERENCE_FAILURES_SQL),
    (quality.ticket_lifecycle_failures_job, quality.TICKET_LIFECYCLE_FAILURES_SQL),
    (quality.event_failures_job, quality.EVENT_FAILURES_SQL),
    (quality.history_checks_job, quality.HISTORY_CHECKS_SQL),
    (quality.warehouse_checks_run_job, quality.WAREHOUSE_CHECKS_RUN_SQL),
    (quality.model_tests_run_job, quality.MODEL_TESTS_RUN_SQL),
    (lifecycle.status_events_from_tickets_job, lifecycle.STATUS_EVENTS_FROM_TICKETS_SQL),
    (marts.ticket_lifecycle_model_job, marts.TICKET_LIFECYCLE_MODEL_SQL),
    (marts.ticket_sla_model_job, marts.TICKET_SLA_MODEL_SQL),
    (marts.team_daily_performance_job, marts.TEAM_DAILY_PERFORMANCE_SQL),
    (marts.dim_category_job, marts.DIM_CATEGORY_SQL),
    (marts.dim_date_job, marts.DIM_DATE_SQL),
    (marts.fct_tickets_job, marts.FCT_TICKETS_SQL),
    (marts.fct_ticket_status_events_job, marts.FCT_TICKET_STATUS_EVENTS_SQL),
    (marts.daily_operations_job, marts.DAILY_OPERATIONS_SQL),
    (marts.team_performance_mart_job, marts.TEAM_PERFORMANCE_MART_SQL),
    (marts.sla_analysis_mart_job, marts.SLA_ANALYSIS_MART_SQL),
    (marts.category_recurrence_mart_job, marts.CATEGORY_RECURRENCE_MART_SQL),
    (marts.gold_priority_metrics_job, marts.GOLD_PRIORITY_METRICS_SQL),
    (movements.ticket_reassignments_job, movements.TICKET_REASSIGNMENTS_SQL),
    (movements.backlog_flow_by_team_job, movements.BACKLOG_FLOW_BY_TEAM_SQL),
    (movements.handoff_routes_job, movements.HANDOFF_ROUTES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    from helpers import data_dir
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_append_with_new_columns_matches_sql(spark, scale, work_dir):
    from helpers import data_dir
    folder = data_dir(scale)
    assert_same(landing.append_with_new_columns_job(spark, folder, work_dir), folder,
                evolving.APPEND_WITH_NEW_COLUMNS_SQL)
