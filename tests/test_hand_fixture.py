"""Business rules checked on hand-computed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmetrics.operators import marts, reports, staging, transactions
from cardmetrics.plans.inputs import Reports
from tests import fixture


@pytest.fixture(scope="module")
def built(spark):
    acc, cb = fixture.frames(spark)
    return Reports(spark, "unused", acceptance=acc, chargebacks=cb)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_staging_converts_with_row_rates(built):
    rows = by_key(built.staged_acceptance, "external_ref")
    assert [round(rows[k]["amount_usd"], 9) for k in ("t1", "t2", "t3", "t4", "t5")] == [100.0] * 5
    # The EUR rate is rounded to three places before dividing: 877 / 0.877.
    assert rows["t6"]["amount_usd"] == pytest.approx(1000.0)
    assert float(rows["t6"]["eur_rate"]) == 0.877
    # A rate that rounds to 0.000 leaves the amount unconverted (NULL).
    assert rows["t7"]["amount_usd"] is None
    # An unlisted currency is divided by the USD rate.
    assert rows["t8"]["amount_usd"] == pytest.approx(140.0)
    # GBP needs the GBP rate, which t9 lacks.
    assert rows["t9"]["amount_usd"] is None
    # Only the exact text TRUE is true; NULL is false.
    assert rows["t4"]["cvv_provided"] is False and rows["t5"]["cvv_provided"] is False
    assert rows["t9"]["is_active"] is False
    # Sunday is 0, Monday 1; the zone suffix does not move the time.
    assert rows["t1"]["transaction_day_of_week"] == 0 and rows["t4"]["transaction_day_of_week"] == 1
    assert rows["t1"]["transaction_timestamp"] == dt.datetime(2019, 1, 6, 23, 59, 59)


def test_transactions_flags_and_revenue(built):
    rows = by_key(built.transactions, "external_ref")
    assert built.transactions.count() == 9
    assert rows["t2"]["gross_revenue_usd"] == pytest.approx(100) and rows["t2"]["net_revenue_usd"] == 0.0
    assert rows["t4"]["is_missing_chargeback_data"] and rows["t4"]["raw_is_chargeback"] is None
    assert rows["t4"]["is_chargeback"] is False
    assert rows["t7"]["gross_revenue_usd"] is None and rows["t7"]["net_revenue_usd"] is None
    assert rows["t9"]["is_accepted"] is False and rows["t9"]["is_declined"] is False
    assert rows["t9"]["gross_revenue_usd"] == 0.0


def test_daily_metrics_by_hand(built):
    rows = by_key(built.daily, "transaction_date")
    d6, d7, d8, d9 = (rows[dt.date(2019, 1, d)] for d in (6, 7, 8, 9))
    assert (d6.total_transactions, d6.accepted_transactions, d6.declined_transactions,
            d6.chargeback_transactions) == (3, 2, 1, 2)
    assert d6.daily_gross_revenue_usd == pytest.approx(200) and d6.daily_net_revenue_usd == pytest.approx(100)
    assert d6.daily_chargeback_amount_usd == pytest.approx(200)
    assert d6.chargeback_rate_pct == pytest.approx(100)
    assert d7.daily_gross_revenue_usd == pytest.approx(1100) and d7.avg_accepted_amount_usd == pytest.approx(550)
    assert d7.avg_transaction_amount_usd == pytest.approx(400)
    assert d8.daily_gross_revenue_usd is None and d8.avg_accepted_amount_usd is None
    assert d8.daily_chargeback_amount_usd == 0.0 and d8.acceptance_rate_pct == 100
    assert d9.chargeback_rate_pct is None and d9.decline_rate_pct == 50
    assert d9.avg_transaction_amount_usd == pytest.approx(140) and d9.unique_countries == 2


def test_reports_by_hand(built):
    over = reports.declined_over_threshold(built.country, 100).collect()
    assert [(r.country, r.currency) for r in over] == [("AU", "AUD")]
    missing = reports.missing_chargebacks(built.unmatched).collect()
    assert [r.external_ref for r in missing][0] == "t9"
    assert sorted(r.external_ref for r in missing[1:]) == ["t4", "t5"]
    assert missing[0].transaction_status_note == "Unknown State"
    weeks = reports.weekly_metrics(built.daily).collect()
    assert weeks[0].week_start == dt.date(2019, 1, 7) and weeks[0].weekly_transactions == 6
    assert weeks[0].avg_acceptance_rate == pytest.approx((200 / 3 + 100 + 0) / 3)
    assert weeks[1].week_start == dt.date(2018, 12, 31)


def test_repeated_chargeback_row_multiplies_the_transaction(spark):
    acc, cb = fixture.frames(spark, chargebacks=fixture.CHARGEBACK_ROWS + [("t1", "TRUE", "P", "TRUE")])
    r = Reports(spark, "unused", acceptance=acc, chargebacks=cb)
    assert r.transactions.count() == 10
    d6 = by_key(r.daily, "transaction_date")[dt.date(2019, 1, 6)]
    assert d6.total_transactions == 4 and d6.chargeback_transactions == 3
    # Accepted rows are 3 (t1 twice, t2), chargebacks 3: one t1 copy, t2 and the declined t3.
    assert d6.chargeback_rate_pct == pytest.approx(100)
    assert d6.daily_net_revenue_usd == pytest.approx(100)


def test_weighted_marts_equal_marts_over_generated_rows(spark):
    # Made-up rows with a key repeated on both sides and NULL amounts, to exercise the weights.
    acc_rows = fixture.ACCEPTANCE_ROWS + [fixture.ACCEPTANCE_ROWS[0], fixture.ACCEPTANCE_ROWS[6]]
    cb_rows = fixture.CHARGEBACK_ROWS + [("t1", "TRUE", "P", "TRUE"), ("t7", "TRUE", "P", "TRUE"),
                                         ("t7", "TRUE", "P", "FALSE"), (None, "TRUE", "P", "TRUE")]
    acc, cb = fixture.frames(spark, acc_rows, cb_rows)
    sa, sc = staging.stage_acceptance(acc), staging.stage_chargebacks(cb)
    weighted = transactions.weighted_transactions(sa, sc)
    rows = transactions.payment_transactions(sa, sc)
    brute = rows.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_revenue_usd").alias("net"),
        F.sum(F.when(F.col("is_chargeback"), F.col("amount_usd")).otherwise(0.0)).alias("cb"),
        F.sum("gross_revenue_usd").alias("gross"), F.count_if("is_chargeback").alias("c"))
    expected = {r.transaction_date: r for r in brute.collect()}
    got = {r.transaction_date: r for r in marts.daily_metrics(weighted).collect()}
    assert set(got) == set(expected)
    for d, e in expected.items():
        g = got[d]
        assert (g.total_transactions, g.chargeback_transactions) == (e.n, e.c)
        for a, b in ((g.daily_net_revenue_usd, e.net), (g.daily_chargeback_amount_usd, e.cb),
                     (g.daily_gross_revenue_usd, e.gross)):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_empty_reports_give_empty_marts_with_schemas(spark):
    acc, cb = fixture.frames(spark, [], [])
    r = Reports(spark, "unused", acceptance=acc, chargebacks=cb)
    assert r.daily.count() == 0 and r.country.count() == 0 and r.summary.count() == 0
    assert len(r.daily.columns) == 15 and len(r.country.columns) == 21 and len(r.summary.columns) == 14


def test_hot_key_on_both_sides_is_counted_without_generating_rows(spark):
    # Made-up rows: one key repeated 3,000 times in acceptance and 2,000 times in chargebacks.
    acc_rows = [("hot", "TRUE", "P", "r", "2019-03-01T10:00:00Z", "ACCEPTED", "TRUE", "2.00", "US", "USD",
                 fixture.R)] * 3000
    cb_rows = [("hot", "TRUE", "P", "TRUE")] * 1000 + [("hot", "TRUE", "P", "FALSE")] * 1000
    acc, cb = fixture.frames(spark, acc_rows, cb_rows)
    r = Reports(spark, "unused", acceptance=acc, chargebacks=cb)
    day = r.daily.collect()[0]
    assert day.total_transactions == 6_000_000 and day.chargeback_transactions == 3_000_000
    assert day.daily_net_revenue_usd == pytest.approx(6_000_000.0)
    assert day.daily_chargeback_amount_usd == pytest.approx(6_000_000.0)
    assert day.chargeback_rate_pct == pytest.approx(50.0)
