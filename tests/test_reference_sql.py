"""Each job's rows equal its DuckDB reference SQL on the small and the odd data."""

import pytest

from compare import assert_same_rows
from ontrack.plans import audits, feed_sql, flights, flights_sql, loads, network, reports, reports_sql, retention, table_reports

CASES = {
    "monthly_mean": (reports.monthly_mean, reports_sql.MONTHLY_MEAN_SQL),
    "monthly_delay_wide": (reports.monthly_delay_wide, reports_sql.MONTHLY_DELAY_WIDE_SQL),
    "carrier_year_vector": (reports.carrier_year_vector, reports_sql.CARRIER_YEAR_VECTOR_SQL),
    "monthly_delay_from_csv": (reports.monthly_delay_from_csv, reports_sql.MONTHLY_DELAY_FROM_CSV_SQL),
    "shard_balance": (reports.shard_balance, reports_sql.SHARD_BALANCE_SQL),
    "hops_from_hub": (network.hops_from_hub, reports_sql.HOPS_FROM_HUB_SQL),
    "airport_components": (network.airport_components, reports_sql.AIRPORT_COMPONENTS_SQL),
    "monthly_delay_all_years": (reports.monthly_delay_all_years, reports_sql.MONTHLY_DELAY_ALL_YEARS_SQL),
    "monthly_delay_by_origin": (reports.monthly_delay_by_origin, reports_sql.MONTHLY_DELAY_BY_ORIGIN_SQL),
    "daily_carrier_delay": (reports.daily_carrier_delay, reports_sql.DAILY_CARRIER_DELAY_SQL),
    "year_over_year_delay": (reports.year_over_year_delay, reports_sql.YEAR_OVER_YEAR_DELAY_SQL),
    "cancellation_rate_monthly": (reports.cancellation_rate_monthly, reports_sql.CANCELLATION_RATE_MONTHLY_SQL),
    "on_time_rate_monthly": (reports.on_time_rate_monthly, reports_sql.ON_TIME_RATE_MONTHLY_SQL),
    "delay_group_histogram": (reports.delay_group_histogram, reports_sql.DELAY_GROUP_HISTOGRAM_SQL),
    "delay_cause_breakdown": (reports.delay_cause_breakdown, reports_sql.DELAY_CAUSE_BREAKDOWN_SQL),
    "tail_daily_rotations": (reports.tail_daily_rotations, reports_sql.TAIL_DAILY_ROTATIONS_SQL),
    "route_monthly_delay": (reports.route_monthly_delay, reports_sql.ROUTE_MONTHLY_DELAY_SQL),
    "carrier_month_rank": (reports.carrier_month_rank, reports_sql.CARRIER_MONTH_RANK_SQL),
    "origin_delay_outlier_days": (reports.origin_delay_outlier_days, reports_sql.ORIGIN_DELAY_OUTLIER_DAYS_SQL),
    "departure_hour_delay": (reports.departure_hour_delay, reports_sql.DEPARTURE_HOUR_DELAY_SQL),
    "eligible_flights": (reports.eligible_flights, reports_sql.ELIGIBLE_FLIGHTS_SQL),
    "typed_flights": (reports.typed_flight_rows, reports_sql.TYPED_FLIGHTS_SQL),
    "lossy_key_impact": (reports.lossy_key_impact, reports_sql.LOSSY_KEY_IMPACT_SQL),
    "carrier_delay_trend": (reports.carrier_delay_trend, reports_sql.CARRIER_DELAY_TREND_SQL),
    "cancellation_peak_days": (reports.cancellation_peak_days, reports_sql.CANCELLATION_PEAK_DAYS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)

FEED_CASES = {
    "check_loadable_lines": (loads.check_loadable_lines, feed_sql.CHECK_LOADABLE_LINES_SQL),
    "quarantine_malformed_lines": (audits.quarantine_malformed_lines, feed_sql.QUARANTINE_MALFORMED_LINES_SQL),
    "flight_table_rows": (loads.flight_table_rows, feed_sql.FLIGHT_TABLE_ROWS_SQL),
    "latest_flight_per_key": (loads.latest_flight_per_key, feed_sql.LATEST_FLIGHT_PER_KEY_SQL),
    "flight_table_diff": (loads.flight_table_diff, feed_sql.FLIGHT_TABLE_DIFF_SQL),
    "upsert_flight_table": (loads.upsert_flight_table, feed_sql.UPSERT_FLIGHT_TABLE_SQL),
    "load_flight_table": (loads.load_flight_table, feed_sql.LOAD_FLIGHT_TABLE_REFUSED_SQL),
    "pending_deliveries": (loads.pending_deliveries, feed_sql.PENDING_DELIVERIES_SQL),
    "resume_flight_load": (loads.resume_flight_load, feed_sql.RESUME_FLIGHT_LOAD_SQL),
    "load_log_anomalies": (audits.load_log_anomalies, feed_sql.LOAD_LOG_ANOMALIES_SQL),
    "validate_landed_files": (audits.validate_landed_files, feed_sql.VALIDATE_LANDED_FILES_SQL),
    "exact_duplicate_lines": (audits.exact_duplicate_lines, feed_sql.EXACT_DUPLICATE_LINES_SQL),
    "file_quality_report": (audits.file_quality_report, feed_sql.FILE_QUALITY_REPORT_SQL),
    "redelivery_diff": (audits.redelivery_diff, feed_sql.REDELIVERY_DIFF_SQL),
    "carrier_code_variants": (audits.carrier_code_variants, feed_sql.CARRIER_CODE_VARIANTS_SQL),
    "late_lines_report": (audits.late_lines_report, feed_sql.LATE_LINES_REPORT_SQL),
    "delivery_lag_report": (audits.delivery_lag_report, feed_sql.DELIVERY_LAG_REPORT_SQL),
    "scan_flight_table": (table_reports.scan_flight_table, feed_sql.SCAN_FLIGHT_TABLE_SQL),
    "key_range_balance": (table_reports.key_range_balance, feed_sql.KEY_RANGE_BALANCE_SQL),
    "key_range_assign": (table_reports.key_range_assign, feed_sql.KEY_RANGE_ASSIGN_SQL),
    "stored_key_months": (table_reports.stored_key_months, feed_sql.STORED_KEY_MONTHS_SQL),
    "reparse_stored_rows": (table_reports.reparse_stored_rows, feed_sql.REPARSE_STORED_ROWS_SQL),
    "monthly_mean_from_table": (table_reports.monthly_mean_from_table, feed_sql.MONTHLY_MEAN_FROM_TABLE_SQL),
    "verify_flight_cells": (table_reports.verify_flight_cells, feed_sql.VERIFY_FLIGHT_CELLS_SQL),
    "mean_by_text_key": (table_reports.mean_by_text_key, feed_sql.MEAN_BY_TEXT_KEY_SQL),
    "monthly_delay_from_table": (table_reports.monthly_delay_from_table, feed_sql.MONTHLY_DELAY_FROM_TABLE_SQL),
    "carrier_shards": (audits.carrier_shards, feed_sql.CARRIER_SHARDS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feed_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = FEED_CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


FLIGHT_CASES = {
    "flight_table_history": (flights.flight_table_history, flights_sql.FLIGHT_TABLE_HISTORY_SQL),
    "two_leg_delay": (flights.two_leg_delay, flights_sql.TWO_LEG_DELAY_SQL),
    "flight_archive": (flights.flight_archive, flights_sql.FLIGHT_ARCHIVE_SQL),
    "flight_table_retention": (retention.flight_table_retention, flights_sql.FLIGHT_TABLE_RETENTION_SQL),
    "csv_field_profile": (flights.csv_field_profile, flights_sql.CSV_FIELD_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FLIGHT_CASES))
def test_flight_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = FLIGHT_CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
