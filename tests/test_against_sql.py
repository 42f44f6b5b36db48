"""Each query's Spark plan against its plain-SQL restatement, on regular and deliberately dirty data."""

import pytest

from cardmetrics.plans import analyst, deliveries, duckdb_sql, models, payments, publish, quality, streams
from tests.frames import assert_same, duck, to_pandas

CASES = {
    "stage_acceptance": (models.stage_acceptance, duckdb_sql.STAGE_ACCEPTANCE),
    "stage_chargebacks": (models.stage_chargebacks, duckdb_sql.STAGE_CHARGEBACKS),
    "payment_transactions": (models.payment_transactions, duckdb_sql.PAYMENT_TRANSACTIONS),
    "daily_metrics": (models.daily_metrics, duckdb_sql.DAILY_METRICS),
    "country_metrics": (models.country_metrics, duckdb_sql.COUNTRY_METRICS),
    "payment_summary": (models.payment_summary, duckdb_sql.PAYMENT_SUMMARY),
    "own_currency_conversion": (models.own_currency_conversion, duckdb_sql.OWN_CURRENCY_CONVERSION),
    "acceptance_rate_over_time": (analyst.acceptance_rate_over_time, duckdb_sql.ACCEPTANCE_RATE_OVER_TIME),
    "declined_over_threshold": (analyst.declined_over_threshold, duckdb_sql.DECLINED_OVER_THRESHOLD),
    "missing_chargebacks": (analyst.missing_chargebacks, duckdb_sql.MISSING_CHARGEBACKS),
    "top_countries_by_revenue": (analyst.top_countries_by_revenue, duckdb_sql.TOP_COUNTRIES_BY_REVENUE),
    "recent_daily_trend": (analyst.recent_daily_trend, duckdb_sql.RECENT_DAILY_TREND),
    "top_chargeback_countries": (analyst.top_chargeback_countries, duckdb_sql.TOP_CHARGEBACK_COUNTRIES),
    "summary_between": (analyst.summary_between, duckdb_sql.SUMMARY_BETWEEN),
    "currency_performance": (analyst.currency_performance, duckdb_sql.CURRENCY_PERFORMANCE),
    "weekly_metrics": (analyst.weekly_metrics, duckdb_sql.WEEKLY_METRICS),
    "monthly_metrics": (analyst.monthly_metrics, duckdb_sql.MONTHLY_METRICS),
    "accepted_transactions": (analyst.accepted_transactions, duckdb_sql.ACCEPTED_TRANSACTIONS),
    "cvv_impact": (analyst.cvv_impact, duckdb_sql.CVV_IMPACT),
    "acceptance_rate_summary": (analyst.acceptance_rate_summary, duckdb_sql.ACCEPTANCE_RATE_SUMMARY),
    "day_of_week_acceptance": (analyst.day_of_week_acceptance, duckdb_sql.DAY_OF_WEEK_ACCEPTANCE),
    "rolling_acceptance_rate": (analyst.rolling_acceptance_rate, duckdb_sql.ROLLING_ACCEPTANCE_RATE),
    "mart_rollup_consistency": (analyst.mart_rollup_consistency, duckdb_sql.MART_ROLLUP_CONSISTENCY),
    "metrics_rollup": (analyst.metrics_rollup, duckdb_sql.METRICS_ROLLUP),
    "top_transactions_per_country": (analyst.top_transactions_per_country, duckdb_sql.TOP_TRANSACTIONS_PER_COUNTRY),
    "currency_mix_by_country": (analyst.currency_mix_by_country, duckdb_sql.CURRENCY_MIX_BY_COUNTRY),
    "missing_chargeback_summary": (analyst.missing_chargeback_summary, duckdb_sql.MISSING_CHARGEBACK_SUMMARY),
    "daily_rate_stats": (analyst.daily_rate_stats, duckdb_sql.DAILY_RATE_STATS),
    "monthly_country_metrics": (analyst.monthly_country_metrics, duckdb_sql.MONTHLY_COUNTRY_METRICS),
    "chargebacks_on_unaccepted": (analyst.chargebacks_on_unaccepted, duckdb_sql.CHARGEBACKS_ON_UNACCEPTED),
    "net_exceeds_gross": (analyst.net_exceeds_gross, duckdb_sql.NET_EXCEEDS_GROSS),
    "unmatched_transactions": (analyst.unmatched_transactions, duckdb_sql.UNMATCHED_TRANSACTIONS),
    "conversion_discrepancy": (models.conversion_discrepancy, duckdb_sql.CONVERSION_DISCREPANCY),
    "check_unique": (quality.check_unique, duckdb_sql.CHECK_UNIQUE),
    "check_not_null": (quality.check_not_null, duckdb_sql.CHECK_NOT_NULL),
    "check_accepted_values": (quality.check_accepted_values, duckdb_sql.CHECK_ACCEPTED_VALUES),
    "check_accepted_range": (quality.check_accepted_range, duckdb_sql.CHECK_ACCEPTED_RANGE),
    "run_data_tests": (quality.run_data_tests, duckdb_sql.RUN_DATA_TESTS),
    "validate_acceptance_report": (quality.validate_acceptance_report, duckdb_sql.VALIDATE_ACCEPTANCE_REPORT),
    "invalid_rates": (quality.invalid_rates, duckdb_sql.INVALID_RATES),
    "chargeback_coverage": (quality.chargeback_coverage, duckdb_sql.CHARGEBACK_COVERAGE),
    "orphan_chargebacks": (quality.orphan_chargebacks, duckdb_sql.ORPHAN_CHARGEBACKS),
    "profile_report": (quality.profile_report, duckdb_sql.PROFILE_REPORT),
    "dedupe_acceptance_report": (quality.dedupe_acceptance_report, duckdb_sql.DEDUPE_ACCEPTANCE_REPORT),
    "merge_acceptance_updates": (deliveries.merge_acceptance_updates, duckdb_sql.MERGE_ACCEPTANCE_UPDATES),
    "merge_chargeback_updates": (deliveries.merge_chargeback_updates, duckdb_sql.MERGE_CHARGEBACK_UPDATES),
    "acceptance_as_of": (deliveries.acceptance_as_of, duckdb_sql.ACCEPTANCE_AS_OF),
    "restated_transactions": (deliveries.restated_transactions, duckdb_sql.RESTATED_TRANSACTIONS),
    "delivery_summary": (deliveries.delivery_summary, duckdb_sql.DELIVERY_SUMMARY),
    "chargeback_reversals": (deliveries.chargeback_reversals, duckdb_sql.CHARGEBACK_REVERSALS),
    "load_raw_reports": (publish.load_raw_reports, duckdb_sql.LOAD_RAW_REPORTS),
    "build_all_models": (publish.build_all_models, duckdb_sql.BUILD_ALL_MODELS),
    "incremental_refresh": (publish.incremental_refresh, duckdb_sql.INCREMENTAL_REFRESH),
    "stream_ingest_acceptance_updates": (streams.stream_ingest_acceptance_updates,
                                         duckdb_sql.STREAM_INGEST_ACCEPTANCE_UPDATES),
    "stream_daily_counts": (streams.stream_daily_counts, duckdb_sql.STREAM_DAILY_COUNTS),
    "stream_chargeback_status": (streams.stream_chargeback_status, duckdb_sql.STREAM_CHARGEBACK_STATUS),
    "stream_declined_alerts": (streams.stream_declined_alerts, duckdb_sql.STREAM_DECLINED_ALERTS),
    "processor_comparison": (analyst.processor_comparison, duckdb_sql.PROCESSOR_COMPARISON),
    "weekly_country_metrics": (analyst.weekly_country_metrics, duckdb_sql.WEEKLY_COUNTRY_METRICS),
    "chargeback_latency": (analyst.chargeback_latency, duckdb_sql.CHARGEBACK_LATENCY),
    "clean_transactions": (payments.clean_transactions, duckdb_sql.CLEAN_TRANSACTIONS),
    "currency_effect_on_revenue": (payments.currency_effect_on_revenue, duckdb_sql.CURRENCY_EFFECT_ON_REVENUE),
    "restatement_bridge": (payments.restatement_bridge, duckdb_sql.RESTATEMENT_BRIDGE),
    "acceptance_rate_anomalies": (payments.acceptance_rate_anomalies, duckdb_sql.ACCEPTANCE_RATE_ANOMALIES),
    "acceptance_change_drivers": (payments.acceptance_change_drivers, duckdb_sql.ACCEPTANCE_CHANGE_DRIVERS),
    "missing_chargeback_causes": (payments.missing_chargeback_causes, duckdb_sql.MISSING_CHARGEBACK_CAUSES),
    "outlier_amounts": (payments.outlier_amounts, duckdb_sql.OUTLIER_AMOUNTS),
    "stream_dispute_cases": (streams.stream_dispute_cases, duckdb_sql.STREAM_DISPUTE_CASES),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    actual = to_pandas(job(spark, data_dir))
    expected = duck(sql, data_dir)
    assert_same(actual, expected, rel=1e-7)
