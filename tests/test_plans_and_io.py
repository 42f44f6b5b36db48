"""Plan shape (pruning, pushdown, no Python) and CSV round trips."""

import tempfile

import pytest

from cardmetrics.plans import analyst, models, quality
from cardmetrics.sources import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report_plan(spark, tiny):
    for job in (models.daily_metrics, models.country_metrics, models.payment_summary, analyst.missing_chargebacks,
                analyst.top_transactions_per_country, quality.check_unique, quality.invalid_rates):
        assert "EvalPython" not in plan_text(job(spark, tiny))


def test_counts_only_report_does_not_read_rates(spark, tiny):
    plan = plan_text(analyst.cvv_impact(spark, tiny))
    assert "rates" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "from_json" not in plan


def test_key_checks_read_only_keys(spark, tiny):
    plan = plan_text(quality.chargeback_coverage(spark, tiny))
    for schema in [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]:
        assert schema == "struct<external_ref:string>"


def test_null_keys_bypass_the_join(spark, tiny):
    plan = plan_text(models.payment_transactions(spark, tiny))
    assert "IsNull(external_ref)" in plan and "IsNotNull(external_ref)" in plan


def test_rates_parsed_once_per_row_when_filtering_on_them(spark, tiny):
    plan = plan_text(quality.invalid_rates(spark, tiny))
    assert plan.count("from_json(") == 1


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up rows: quotes, commas and a line break inside the rates object, blanks and NULLs.
    rows = [
        ("TXA", "TRUE", "P", 'say "hi", ok', "2019-01-01T00:00:00Z", "ACCEPTED", "TRUE", "1.50", "US", "USD",
         '{"USD":1,\n "EUR":"0.87"}'),
        (None, " true", "", None, "2019-01-02 10:00:00+01:00", "PENDING", None, "-0.001", "uk ", "gbp", None),
    ]
    df = spark.createDataFrame(rows, reports.ACCEPTANCE_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/acceptance"
    reports.write_csv_report(df, path)
    back = reports.read_csv_report(spark, path, reports.ACCEPTANCE_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_reader_rejects_a_wrong_header(spark):
    df = spark.createDataFrame([("a", "b", "c", "d")], "external_ref string, status string, source string, flag string")
    path = tempfile.mkdtemp(prefix="csv-") + "/chargebacks"
    df.write.option("header", True).csv(path)
    with pytest.raises(Exception):
        reports.read_csv_report(spark, path, reports.CHARGEBACK_SCHEMA).collect()


def test_session_time_zone_does_not_move_dates(spark, tiny):
    before = models.daily_metrics(spark, tiny).select("transaction_date", "total_transactions").collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = models.daily_metrics(spark, tiny).select("transaction_date", "total_transactions").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_load_raw_reports_from_csv_exports_equals_parquet(spark, tiny):
    from cardmetrics.plans import publish
    exports = tempfile.mkdtemp(prefix="exports-")
    for name in publish.RAW_REPORTS:
        reports.write_csv_report(reports.read_report(spark, tiny, name), f"{exports}/{name}.csv")
    target = tempfile.mkdtemp(prefix="raw-")
    counts = sorted(publish.load_raw_reports(spark, exports, target, source_format="csv").collect())
    assert counts == sorted(publish.load_raw_reports(spark, tiny, tempfile.mkdtemp(prefix="raw-")).collect())
    stored = spark.read.parquet(f"{target}/acceptance_report")
    assert stored.exceptAll(reports.read_acceptance(spark, tiny)).count() == 0


def test_reports_from_catalog_views(spark, tiny):
    from cardmetrics.plans import models as job_models
    from cardmetrics.plans.inputs import Reports
    reports.read_acceptance(spark, tiny).createOrReplaceTempView("acceptance_report")
    reports.read_chargebacks(spark, tiny).createOrReplaceTempView("chargeback_report")
    from_views = Reports.from_tables(spark).daily
    direct = job_models.daily_metrics(spark, tiny)
    assert sorted(map(str, from_views.collect())) == sorted(map(str, direct.collect()))


def test_marts_weight_chargeback_repeats_instead_of_generating_rows(spark, tiny):
    for job in (models.daily_metrics, models.country_metrics, models.payment_summary):
        plan = plan_text(job(spark, tiny))
        assert "Generate" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_marts_from_csv_exports_equal_marts_from_parquet(spark, tiny):
    from cardmetrics.plans.inputs import Reports
    from tests.frames import assert_same, to_pandas
    exports = tempfile.mkdtemp(prefix="exports-")
    for name in ("acceptance_report", "chargeback_report"):
        reports.write_csv_report(reports.read_report(spark, tiny, name), f"{exports}/{name}.csv")
    from_csv = Reports.from_csv(spark, f"{exports}/acceptance_report.csv", f"{exports}/chargeback_report.csv")
    assert_same(to_pandas(from_csv.country), to_pandas(Reports(spark, tiny).country))
