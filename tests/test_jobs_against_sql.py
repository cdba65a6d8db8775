"""Compare every job that has an exact result with its reference SQL query."""

import pytest

from segmentry.analytics import jobs as analytics
from segmentry.analytics import sql as analytics_sql
from segmentry.audiences import jobs as audiences
from segmentry.audiences import sql as audiences_sql
from segmentry.compliance import jobs as compliance
from segmentry.compliance import sql as compliance_sql
from segmentry.operators import jobs as operators
from segmentry.operators import skew
from segmentry.operators import sql as operators_sql
from segmentry.plans import jobs as plans
from segmentry.plans import sql as plans_sql
from segmentry.quality import jobs as quality
from segmentry.quality import sql as quality_sql
from segmentry.sources import jobs as sources
from segmentry.sources import sql as sources_sql
from tests.comparing import assert_same_rows, connect_duckdb

CASES = [
    (sources.landing_load, sources_sql.LINE_VERDICTS),
    (plans.stage_customers, operators_sql.STAGED_CUSTOMERS),
    (plans.stage_events, operators_sql.STAGED_EVENTS),
    (plans.stage_interactions, operators_sql.STAGED_INTERACTIONS),
    (plans.stage_consents, operators_sql.STAGED_CONSENTS),
    (plans.stage_purposes, operators_sql.STAGED_PURPOSES),
    (plans.metrics_as_of, operators_sql.DATED_METRICS),
    (plans.metrics_live, operators_sql.LIVE_METRICS),
    (plans.segments_as_of, operators_sql.DATED_SEGMENTS),
    (plans.segments_live, operators_sql.LIVE_SEGMENTS),
    (plans.mart_upsert, plans_sql.MERGED_DATED_MART),
    (plans.mart_upsert_live, plans_sql.MERGED_LIVE_MART),
    (plans.shared_views, plans_sql.SHARED_VIEW_ROWS),
    (plans.gated_build, plans_sql.GATED_OUTCOMES),
    (plans.dated_build, plans_sql.MONTH_END_MART),
    (quality.dq_report, quality_sql.CHECK_REPORT),
    (quality.dq_freshness, quality_sql.SOURCE_FRESHNESS),
    (quality.dq_unique, quality_sql.DUPLICATE_KEYS),
    (quality.dq_not_null, quality_sql.NULL_ROWS),
    (quality.dq_relationships, quality_sql.ORPHAN_VALUES),
    (quality.dq_accepted_values, quality_sql.INVALID_VALUES),
    (quality.dq_metric_ranges, quality_sql.METRICS_OUT_OF_RANGE),
    (quality.dq_quarantine, quality_sql.VALIDATION_OUTCOMES),
    (operators.metrics_preview, operators_sql.PREVIEW_METRICS),
    (operators.segments_preview, operators_sql.PREVIEW_SEGMENTS),
    (audiences.export_or_compute, audiences_sql.PREVIEW_THEN_EXPORT),
    (audiences.audience_export_csv, audiences_sql.UPGRADE_CAMPAIGN_EXPORT),
    (audiences.audience_records, audiences_sql.AUDIENCE_RECORDS),
    (audiences.audience_kpis, audiences_sql.AUDIENCE_KPIS),
    (audiences.segment_reach, audiences_sql.SEGMENT_REACH),
    (audiences.audience_facets, audiences_sql.FACET_VALUES),
    (operators.segment_winback, operators_sql.WINBACK_TARGETS),
    (audiences.audience_kpi_cube, audiences_sql.KPI_CUBE),
    (plans.mart_sync, plans_sql.SYNC_LOG),
    (plans.stale_mart_audit, plans_sql.STALE_ROWS),
    (quality.variant_reconciliation, quality_sql.FLAG_MISMATCHES),
    (plans.metrics_backfill, plans_sql.METRICS_HISTORY),
    (analytics.segment_spells, analytics_sql.SEGMENT_SPELLS),
    (analytics.segment_overlap, analytics_sql.SEGMENT_OVERLAP),
    (analytics.threshold_sweep, analytics_sql.HIGH_VALUE_SWEEP),
    (analytics.segments_as_intended, analytics_sql.SEGMENTS_AS_DEFINED),
    (operators.profile_changes, operators_sql.PROFILE_CHANGES),
    (compliance.eligibility_reasons, compliance_sql.ELIGIBILITY_REASONS),
    (compliance.consent_id_audit, compliance_sql.CONSENT_ID_MATCHES),
    (compliance.consent_coverage, compliance_sql.CONSENT_COVERAGE),
    (compliance.consent_changes, compliance_sql.CONSENT_CHANGES),
    (compliance.send_compliance_audit, compliance_sql.NONCOMPLIANT_SENDS),
    (audiences.channel_audiences, audiences_sql.CHANNEL_LISTS),
    (audiences.audience_delta_export, audiences_sql.MEMBERSHIP_CHANGES),
    (audiences.audience_holdout, audiences_sql.HOLDOUT_ARMS),
    (compliance.contact_pressure, compliance_sql.CONTACT_PRESSURE),
    (analytics.campaign_funnel, analytics_sql.CAMPAIGN_FUNNEL),
    (analytics.matched_open_rate, analytics_sql.MATCHED_OPEN_RATES),
    (analytics.click_attribution, analytics_sql.LAST_CLICK_ATTRIBUTION),
    (analytics.segment_response, analytics_sql.SEGMENT_RESPONSE),
    (analytics.weekly_activity_flows, analytics_sql.WEEKLY_ACTIVITY_FLOWS),
    (analytics.cohort_retention, analytics_sql.COHORT_RETENTION),
    (analytics.feature_usage, analytics_sql.FEATURE_USAGE),
    (audiences.contact_clusters, audiences_sql.CONTACT_CLUSTERS),
    (analytics.campaign_reach_cover, analytics_sql.GREEDY_REACH_COVER),
    (analytics.approx_heavy_customers, analytics_sql.HEAVY_CUSTOMERS),
    (operators.segment_flags, operators_sql.ALL_CUSTOMERS_FLAGGED),
    (operators.campaign_counts, operators_sql.CAMPAIGN_COUNTS),
    (operators.stage_consents_padded, operators_sql.PADDED_CONSENTS),
    (operators.consent_any_purpose, operators_sql.ANY_CONSENT),
    (operators.consent_marketing, operators_sql.PADDED_MARKETING_CONSENT),
    (operators.rejected_customers, operators_sql.REJECTED_CUSTOMERS),
    (audiences.household_audience, audiences_sql.HOUSEHOLD_AUDIENCE),
    (audiences.send_plan, audiences_sql.SEND_PLAN),
    (plans.subscription_history, plans_sql.SUBSCRIPTION_HISTORY),
    (plans.landing_to_mart, plans_sql.MART_AFTER_DAILY_RUN),
    (plans.mart_rule_change, plans_sql.MART_UNDER_MARKETING_RULES),
    (compliance.customer_erasure, compliance_sql.ERASURE_RECEIPT),
    (analytics.holdout_lift, analytics_sql.CAMPAIGN_LIFT),
    (quality.metric_drift, quality_sql.METRIC_DRIFT),
    (analytics.subscription_survival, analytics_sql.SURVIVAL_CURVES),
]
parametrize_jobs = pytest.mark.parametrize(
    "job, query", CASES, ids=[job.__name__ for job, _ in CASES]
)


@parametrize_jobs
def test_job_matches_sql_on_sample_data(spark, data_root, job, query):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(job(spark, data_dir).toArrow(), connect_duckdb(data_dir), query)


@parametrize_jobs
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, monkeypatch, job, query):
    """Lower the skew threshold so the high-volume account and duplicate IDs are split and salted."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 25)
    result = job(spark, awkward_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, connect_duckdb(awkward_dir), query)
