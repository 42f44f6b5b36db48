"""Inputs that are malformed, empty, replaced or split into many files; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardmetrics.functions import rates
from cardmetrics.operators import history, learning, reconcile, reports
from cardmetrics.plans import publish, streams
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, ACCEPTANCE_SCHEMA, ACCEPTANCE_UPDATES_SCHEMA, CHARGEBACK_SCHEMA
from cardmetrics.streaming import streams as S
from tests import fixture


@pytest.mark.parametrize("text,good", [('{"USD":1}', True), (' {"USD":1,\n"EUR":"0.8"} ', True), ("{}", True), (None, False),
                                       ('{"USD":1}}', False), ('{"USD":1}{"EUR":2}', False), ('{"USD":1} x }', False),
                                       ('[{"USD":1}]', False), ('{"USD":1},{"EUR":2}', False), ("1", False), ("", False)])
def test_rates_must_be_one_json_object(spark, text, good):
    row = spark.createDataFrame([(text,)], "r string").select(
        rates.parse_one_object(F.col("r")).isNotNull().alias("parsed"), rates.rates_is_object_of_numbers(F.col("r")).alias("valid")).first()
    assert tuple(row) == (good, good)


def test_profile_of_an_empty_report_has_every_column(spark):
    found = {r.column_name: r for r in reconcile.profile(spark.createDataFrame([], ACCEPTANCE_SCHEMA)).collect()}
    assert sorted(found) == sorted(ACCEPTANCE_COLUMNS)
    assert tuple(found["state"])[1:] == (0, 0, 0, None, None, None)


def test_exposure_counts_each_payment_in_the_week_of_its_first_notice(spark):
    staged = spark.createDataFrame([("a", "ACCEPTED", 10.0), ("a", "ACCEPTED", 5.0), ("b", "ACCEPTED", None), ("c", "DECLINED", 9.0),
                                    (None, "ACCEPTED", 7.0)], "external_ref string, state string, amount_usd double")
    at = lambda day: dt.datetime(2019, 1, day)
    notices = spark.createDataFrame([("a", "TRUE", at(13)), ("a", "TRUE", at(20)), ("a", "FALSE", at(21)), ("b", "TRUE", at(14)),
                                     ("c", "TRUE", at(14)), (None, "TRUE", at(14))],
                                    "external_ref string, chargeback string, received_at timestamp_ntz")
    found = sorted(map(tuple, reports.chargeback_exposure_by_week(staged, notices).collect()))
    assert found == [(dt.date(2019, 1, 7), 2, 15.0), (dt.date(2019, 1, 14), 1, None)]


def test_a_repeated_delivery_changes_no_key(spark):
    base = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "1"), ("c", "1"), ("d", None)], "external_ref string, v string")
    winners = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "1"), ("d", None), ("e", "1")], "external_ref string, v string")
    found = history.changed_between(base, winners.limit(0), winners, ("external_ref", "v"))
    assert sorted(r.external_ref for r in found.collect()) == ["b", "c", "e"]


def test_many_files_arrive_in_one_batch_written_by_several_tasks(spark, sf001, tmp_path):
    updates = spark.read.schema(ACCEPTANCE_UPDATES_SCHEMA).parquet(f"{sf001}/acceptance_updates.parquet")
    updates.repartition(6).write.parquet(str(tmp_path / "in"))
    S.ingest_acceptance_deliveries(S.read_stream(spark, str(tmp_path / "in"), ACCEPTANCE_UPDATES_SCHEMA), str(tmp_path / "out"))
    batches = list((tmp_path / "out" / "ingested").glob("batch_id=*"))
    assert len(batches) == 1 and len(list(batches[0].glob("*.parquet"))) > 1


def test_a_replaced_table_starts_the_stream_afresh(spark, tmp_path):
    acceptance, _ = fixture.frames(spark)
    for rows in (acceptance, acceptance.limit(4)):
        rows.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "acceptance_report.parquet"))
        total = sum(r.total_transactions for r in streams.stream_daily_counts(spark, str(tmp_path)).collect())
        assert total == rows.count()
    assert sum(r.total_transactions for r in streams.stream_daily_counts(spark, str(tmp_path)).collect()) == 4


def test_a_clear_signal_is_learned_and_unknown_outcomes_are_scored(spark):
    draw = random.Random(1)
    rows = []
    for k in range(1500):
        country = draw.choice(["US", "FR"])
        state = "PENDING" if k % 50 == 0 else "ACCEPTED" if (country == "US") == (draw.random() < 0.95) else "DECLINED"
        rows.append((f"t{k}", dt.date(2019, 1, 1), dt.datetime(2019, 1, 1), 2, country, "USD", True, 5.0, state))
    staged = spark.createDataFrame(rows, "external_ref string, transaction_date date, transaction_timestamp timestamp_ntz, "
                                   "transaction_day_of_week int, country string, currency string, cvv_provided boolean, "
                                   "amount_usd double, state string")
    scored, auc = learning.decline_propensity(staged)
    assert scored.count() == 1500 and auc > 0.8 and scored.where("acceptance_probability is null").count() == 0


def test_marts_answer_queries_by_name_and_follow_a_rebuild(spark, tmp_path):
    acceptance, chargebacks = fixture.frames(spark)
    for rows in (acceptance, acceptance.where("external_ref != 't1'")):
        rows.write.mode("overwrite").parquet(str(tmp_path / "acceptance_report.parquet"))
        chargebacks.write.mode("overwrite").parquet(str(tmp_path / "chargeback_report.parquet"))
        totals = publish.query_marts_by_name(spark, str(tmp_path), str(tmp_path / "marts")).collect()
        assert {r.total_transactions for r in totals} == {rows.count()} and len({tuple(r)[3:5] for r in totals}) == 1
        assert len({round(r.net_revenue_usd, 6) for r in totals}) == 1 and len(totals) == 4
        assert spark.sql("SELECT sum(total_transactions) FROM mart_daily_metrics").first()[0] == rows.count()
    assert CHARGEBACK_SCHEMA == chargebacks.schema
