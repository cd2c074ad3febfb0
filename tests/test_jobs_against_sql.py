"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

from __future__ import annotations

import pytest

from hazeline.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    index,
    index_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
)
from hazeline.streaming import jobs as streaming
from hazeline.streaming import jobs_sql as streaming_sql
from tests.helpers import assert_same_rows, connect_duckdb

SQL_BY_JOB = {
    ingest.report_calendar: ingest_sql.REPORT_CALENDAR,
    ingest.load_raw_csv: ingest_sql.VALIDATED_LINES,
    ingest.recover_rejected_lines: ingest_sql.RETRIED_LINES,
    incremental.merge_reading_corrections: incremental_sql.CURRENT_READINGS,
    incremental.refresh_aqi_incrementally: incremental_sql.INDEX_BEFORE_AND_AFTER,
    exploration.explore_readings: exploration_sql.READINGS_PROFILE,
    exploration.network_hourly_means: exploration_sql.NETWORK_MEANS,
    exploration.station_hour_pivot: exploration_sql.STATION_HOURS,
    exploration.latest_per_station: exploration_sql.LAST_KNOWN_VALUES,
    exploration.daily_mean_series: exploration_sql.DAILY_MEANS,
    exploration.hour_month_profile: exploration_sql.CYCLE_PROFILE,
    exploration.year_over_year: exploration_sql.YEAR_OVER_YEAR,
    quality.outlier_fences: quality_sql.OUTLIER_COUNTS,
    quality.clean_readings: quality_sql.CLEAN_READINGS,
    quality.cleaning_audit: quality_sql.ROWS_PER_STAGE,
    quality.repeated_readings: quality_sql.DUPLICATE_READINGS,
    quality.station_completeness: quality_sql.MONTHLY_COMPLETENESS,
    quality.station_outages: quality_sql.OUTAGES,
    quality.stuck_sensor_runs: quality_sql.STUCK_SENSOR_RUNS,
    quality.neighbour_gap_fill: quality_sql.NEIGHBOUR_ESTIMATES,
    features.build_features: features_sql.FEATURE_TABLE,
    features.build_labelled_table: features_sql.LABELLED_TABLE,
    features.scaler_statistics: features_sql.SCALER_STATISTICS,
    features.feature_preview: features_sql.FIRST_FEATURE_ROWS,
    features.feature_drift: features_sql.MONTHLY_DRIFT,
    features.design_matrix: features_sql.DESIGN_MATRIX,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS,
    index.compute_aqi: index_sql.INDEX_TABLE,
    index.category_distribution: index_sql.CATEGORY_COUNTS,
    index.corrected_aqi: index_sql.CORRECTED_INDEX,
    index.aqi_rule_impact: index_sql.CATEGORY_CHANGES,
    index.aqi_by_custom_bands: index_sql.INDEX_BY_SCHEME,
    index.dominant_pollutant: index_sql.DOMINANT_POLLUTANTS,
    evaluation.predict_categories: evaluation_sql.STORED_MODEL_PREDICTIONS,
    evaluation.score_new_readings: evaluation_sql.PREDICTED_VS_COMPUTED,
    evaluation.boosting_loss_curve: evaluation_sql.LOSS_CURVE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_report: evaluation_sql.CATEGORY_REPORTS,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.station_month_metrics: evaluation_sql.STATION_MONTH_METRICS,
    streaming.stream_station_hours: streaming_sql.STATION_HOURS_WITH_ARRIVALS,
    streaming.stream_daily_means: streaming_sql.REVISED_DAILY_MEANS,
    streaming.stream_sliding_exposures: streaming_sql.SLIDING_EXPOSURES,
    streaming.stream_aqi: streaming_sql.CURRENT_INDEX,
    streaming.stream_station_status: streaming_sql.SENSOR_STATUS,
    streaming.stream_unhealthy_alerts: streaming_sql.ALERTS,
    streaming.stream_scoring: streaming_sql.LIVE_PREDICTIONS,
    streaming.stream_model_quality: streaming_sql.DAILY_MODEL_QUALITY,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_job_matches_reference_sql(spark, request, tables, job):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        job(spark, folder), connect_duckdb(folder).sql(SQL_BY_JOB[job]).to_arrow_table()
    )
