"""Test every query that has a SQL equivalent against DuckDB results on the same tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import DATASETS, STRESS_CONFIG
from thermocline.analytics import queries as analytics
from thermocline.analytics import sql as analytics_sql
from thermocline.models import queries as models
from thermocline.models import sql as models_sql
from thermocline.plans import queries as plans
from thermocline.plans import sql as plans_sql
from thermocline.plans import step_queries as steps
from thermocline.quality import queries as quality
from thermocline.quality import sql as quality_sql
from thermocline.streaming import queries as streaming
from thermocline.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.bronze_ingest: plans_sql.BRONZE_WITH_DELIVERY,
    plans.silver_clean: plans_sql.CLEANED_BRONZE,
    plans.gold_hourly_metrics: plans_sql.HOURLY_METRICS,
    plans.full_refresh: plans_sql.REFRESHED_GOLD,
    plans.bronze_compaction: plans_sql.INGEST_DAY_COUNTS,
    plans.incremental_refresh: plans_sql.REFRESHED_GOLD,
    plans.refresh_rerun_counts: plans_sql.RERUN_COUNTS,
    plans.silver_schema_widening: plans_sql.WIDENED_SILVER,
    plans.silver_upsert: plans_sql.MERGED_SILVER,
    plans.silver_change_feed: plans_sql.SILVER_CHANGES,
    plans.gold_incremental_update: plans_sql.UPDATED_GOLD,
    plans.gold_day_backfill: plans_sql.BACKFILLED_GOLD,
    plans.gold_restatements: plans_sql.RESTATED_HOURS,
    plans.reading_versions: plans_sql.READING_VERSIONS,
    plans.silver_as_of: plans_sql.POINT_IN_TIME_SILVER,
    plans.silver_retention: plans_sql.RETENTION_COUNTS,
    plans.lake_outside_read: plans_sql.PUBLISHED_COUNTS,
    plans.lake_format_migration: plans_sql.MIGRATED_GOLD,
    plans.delivery_rollback: plans_sql.ROLLED_BACK_SILVER,
    plans.machine_id_repair: plans_sql.REPAIRED_SILVER,
    steps.csv_scan: plans_sql.DELIVERED_TEXT,
    steps.layer_scan: plans_sql.STORED_SILVER,
    steps.layer_append: plans_sql.BOTH_DELIVERIES,
    steps.layer_overwrite: plans_sql.PADDED_DELIVERY,
    steps.layer_replace_schema: plans_sql.WIDE_DELIVERY,
    steps.layer_counts: plans_sql.LAYER_COUNTS,
    steps.cast_measures: plans_sql.TYPED_MEASURES,
    steps.parse_event_time: plans_sql.TYPED_TIMES,
    steps.require_key: plans_sql.BRONZE_WITH_MACHINE_ID,
    steps.require_measure: plans_sql.BRONZE_WITH_TEMPERATURE,
    steps.dedup_readings: plans_sql.DEDUPLICATED_BRONZE,
    steps.hour_bucket: plans_sql.READING_HOURS,
    steps.hourly_rollup: plans_sql.HOURLY_ROLLUP,
    steps.hourly_means: plans_sql.HOURLY_MEANS,
    steps.hourly_peak: plans_sql.HOURLY_PEAKS,
    steps.hourly_counts: plans_sql.HOURLY_COUNTS,
    steps.hourly_errors: plans_sql.HOURLY_ERRORS,
    steps.anomaly_flag: plans_sql.HOURLY_FLAGS,
    quality.silver_quarantine: quality_sql.DISCARDED_ROWS,
    quality.delivery_reconciliation: quality_sql.FILE_ROW_OUTCOMES,
    quality.duplicate_conflicts: quality_sql.CONFLICTING_KEYS,
    quality.file_quality_gate: quality_sql.FILE_VALIDATION_RESULTS,
    quality.csv_file_audit: quality_sql.LINE_FINDINGS,
    quality.bronze_column_profile: quality_sql.COLUMN_PROFILES,
    quality.arrival_lateness: quality_sql.ARRIVAL_LAGS,
    quality.machine_id_audit: quality_sql.SENDER_FINDINGS,
    quality.daily_completeness: quality_sql.FILLED_SLOTS,
    quality.stuck_sensors: quality_sql.FLATLINE_RUNS,
    analytics.multi_grain_rollup: analytics_sql.PERIOD_ROLLUP,
    analytics.site_hourly_overview: analytics_sql.SITE_HOURS,
    analytics.machine_limit_breaches: analytics_sql.LIMIT_BREACHES,
    analytics.worst_machines_daily: analytics_sql.TROUBLED_MACHINES,
    analytics.peer_deviation: analytics_sql.PEER_DEVIATIONS,
    analytics.daily_percentiles: analytics_sql.DAILY_SPREAD,
    analytics.measure_correlations: analytics_sql.MEASURE_PAIRS,
    analytics.daily_distribution_shift: analytics_sql.DISTRIBUTION_SHIFTS,
    analytics.correlated_machines: analytics_sql.PEAK_CORRELATIONS,
    analytics.overheat_clusters: analytics_sql.OVERHEATING_GROUPS,
    analytics.overheat_episodes: analytics_sql.OVERHEATING_EPISODES,
    analytics.reporting_gaps: analytics_sql.READING_GAPS,
    analytics.status_durations: analytics_sql.TIME_IN_STATUS,
    analytics.error_reliability: analytics_sql.RELIABILITY,
    analytics.pre_error_context: analytics_sql.PRE_ERROR_SUMMARY,
    analytics.rolling_outliers: analytics_sql.TEMPERATURE_OUTLIERS,
    analytics.despiked_hourly_metrics: analytics_sql.DESPIKED_HOURS,
    analytics.resample_five_minutes: analytics_sql.FIVE_MINUTE_GRID,
    analytics.fill_missing_measures: analytics_sql.FILLED_MEASURES,
    analytics.smoothed_temperature: analytics_sql.SMOOTHED_TEMPERATURES,
    models.vibration_wear_trend: models_sql.WEAR_TRENDS,
    models.temperature_imputation: models_sql.IMPUTED_TEMPERATURES,
    streaming.stream_silver_upsert: plans_sql.CLEANED_BRONZE,
    streaming.stream_gold_hourly: plans_sql.GOLD_FROM_BRONZE,
    streaming.stream_full_refresh: streaming_sql.GOLD_FROM_LANDING,
    streaming.stream_closed_hours: streaming_sql.HOURS_WITHIN_GRACE,
    streaming.stream_overheat_alerts: streaming_sql.ALERTS,
    streaming.stream_sliding_metrics: streaming_sql.SLIDING_WINDOWS,
    streaming.stream_run_sessions: streaming_sql.OPERATING_RUNS,
    streaming.stream_machine_state: streaming_sql.MACHINE_STATES,
    streaming.csv_landing_ingest: streaming_sql.LANDED_ROWS,
    streaming.stream_bronze_ingest: plans_sql.DELIVERED_TEXT,
}

# Columns that depend on execution time or on how rows are partitioned into files.
NONDETERMINISTIC_COLUMNS = {
    plans.bronze_ingest: ["ingested_at"],
    plans.silver_clean: ["processed_at"],
    plans.gold_hourly_metrics: ["aggregated_at"],
    plans.full_refresh: ["aggregated_at"],
    plans.bronze_compaction: ["files_before", "files_after"],
    streaming.csv_landing_ingest: ["ingested_at"],
    streaming.stream_bronze_ingest: ["ingested_at", "source_file"],
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    sessions = {dataset: spark.newSession() for dataset in DATASETS}
    for key, value in STRESS_CONFIG.items():
        sessions["awkward"].conf.set(key, value)
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir") for dataset in DATASETS
    }
    callspecs = (
        item.callspec for item in request.session.items if item.module is request.module
    )
    cases = [
        (callspec.params["query"], callspec.params["dataset"]) for callspec in callspecs
    ]

    def run_query(query, dataset):
        return query(sessions[dataset], data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(request, results, query, dataset):
    expected = run_sql(request.getfixturevalue(f"{dataset}_dir"), REFERENCE_SQL[query])
    actual = results[query, dataset].result()
    nondeterministic_columns = NONDETERMINISTIC_COLUMNS.get(query, [])
    assert all(actual[name].null_count == 0 for name in nondeterministic_columns)
    assert_same_rows(actual.drop_columns(nondeterministic_columns), expected)
