"""Laws that the history, the closing figures and the hotspots must keep, checked by brute force."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardmetrics.operators import deliveries as D
from cardmetrics.operators import history, outliers
from cardmetrics.plans import analyst, deliveries, payments, publish
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, ACCEPTANCE_SCHEMA, ACCEPTANCE_UPDATES_SCHEMA
from tests.test_incremental_refresh import copy_tables, files

RATES = '{"USD":1}'


def at(versions, moment):
    t = F.lit(str(moment)).cast("timestamp_ntz")
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def same_rows(found, expected):
    return sorted(map(str, found.select(*ACCEPTANCE_COLUMNS).collect())) == sorted(map(str, expected.select(*ACCEPTANCE_COLUMNS).collect()))


def test_history_shows_the_report_of_every_moment(spark):
    # All rows are made up for the test: few keys, so that versions return, tie and repeat.
    draw = random.Random(9)
    row = lambda: (draw.choice(["a", "b", "c", "d", None]), "TRUE", "P", None, "2019-01-01T00:00:00Z", draw.choice(["ACCEPTED", "DECLINED"]),
                   "TRUE", draw.choice(["1", "2"]), "US", "USD", RATES)
    base = spark.createDataFrame([row() for _ in range(6)], ACCEPTANCE_SCHEMA)
    updates = spark.createDataFrame([row() + (k, dt.datetime(2019, 2, 1 + k)) for k in range(12) for _ in range(3)], ACCEPTANCE_UPDATES_SCHEMA)
    good = D.with_problem(updates, "acceptance").where("problem is null")
    changes = history.state_changes(base, good, ACCEPTANCE_COLUMNS).cache()
    versions = history.transaction_history(base, changes, ACCEPTANCE_COLUMNS).cache()
    assert versions.where("valid_from is null and external_ref is not null").count() > 0
    for k in range(-1, 12):
        moment = dt.datetime(2019, 2, 1) + dt.timedelta(days=k)
        assert same_rows(at(versions, moment), D.merge_acceptance_updates(base, updates, as_of=moment)["merged"])
    assert versions.where("is_current != (valid_to is null)").isEmpty()


def test_stored_history_agrees_with_the_reports_and_stays_on_a_rerun(spark, odd, tmp_path):
    versions = deliveries.transaction_history(spark, odd, str(tmp_path))
    before = files(str(tmp_path))
    for moment in ("2018-12-31 00:00:00", deliveries.DEFAULT_AS_OF, "2019-05-10 12:00:00", "2030-01-01 00:00:00"):
        assert same_rows(at(versions, moment), deliveries.acceptance_as_of(spark, odd, moment))
    assert deliveries.transaction_history(spark, odd, str(tmp_path)).count() == versions.count()
    assert files(str(tmp_path)) == before


def test_bookings_add_up_and_closed_months_stay(spark, odd, tmp_path):
    booked = {(x.payment_month, x.booking_month): x.booked_usd for x in payments.booked_revenue(spark, odd).collect()}
    r = Reports(spark, odd)
    full = Reports(spark, odd, D.merge_acceptance_updates(r.acceptance_raw, r.updates("acceptance_updates"))["merged"],
                   D.merge_chargeback_updates(r.chargeback_raw, r.updates("chargeback_updates"))["merged"])
    net = {x.month_start: x.monthly_revenue for x in analyst.Q.monthly_metrics(full.daily).collect() if x.month_start}
    for month, revenue in net.items():
        assert math.isclose(sum(v for (m, _), v in booked.items() if m == month), revenue or 0, abs_tol=0.1)
    assert all(b >= m for m, b in booked)
    copy_tables(spark, odd, str(tmp_path))
    copy_tables(spark, odd, str(tmp_path), dt.datetime(2019, 4, 30, 23, 59, 59, 999999))
    earlier = {(x.payment_month, x.booking_month): x.booked_usd for x in payments.booked_revenue(spark, str(tmp_path)).collect()}
    closed = lambda rows: {k: v for k, v in rows.items() if k[1] < dt.date(2019, 5, 1)}
    assert closed(earlier) == closed(booked) and len(closed(booked)) > 6


@pytest.mark.parametrize("as_of", ["2019-06-30", "2019-04-30"])
def test_reserve_follows_the_growth_of_earlier_months(spark, odd, as_of):
    end = dt.date.fromisoformat(as_of)
    clean = lambda text: text and text.strip(" ").upper()
    lost_at = {}
    for x in Reports(spark, odd).updates("chargeback_updates").collect():
        if clean(x.chargeback) == "TRUE" and x.received_at.date() <= end and x.external_ref is not None:
            key = clean(x.external_ref)
            lost_at[key] = min(lost_at.get(key, x.received_at), x.received_at)
    number = lambda day: day.year * 12 + day.month
    months, lost = defaultdict(lambda: [0, 0.0]), defaultdict(float)
    for x in payments.clean_transactions(spark, odd).collect():
        if x.transaction_timestamp and x.transaction_timestamp.date() <= end and x.state == "ACCEPTED" and not x.is_chargeback:
            month = number(x.transaction_timestamp)
            months[month][0] += 1
            months[month][1] += x.net_revenue_usd or 0
            if x.external_ref in lost_at:
                lost[month, max(0, number(lost_at[x.external_ref]) - month)] += x.net_revenue_usd or 0
    c = lambda m, a: sum(v for (month, age), v in lost.items() if month == m and age <= a)
    own = {m: number(end) - m for m in months}
    found = {number(x.payment_month): x for x in payments.chargeback_reserve(spark, odd, as_of).collect()}
    assert set(found) == set(months)
    for m, (count, net) in months.items():
        expected = c(m, own[m])
        for age in range(own[m], max(own.values())):
            old = [x for x in months if own[x] > age]
            then = sum(c(x, age) for x in old)
            expected *= sum(c(x, age + 1) for x in old) / then if then else 1
        assert found[m].payments == count
        for value, figure in ((net, found[m].net_revenue_usd), (c(m, own[m]), found[m].lost_usd), (expected, found[m].expected_lost_usd),
                              (expected - c(m, own[m]), found[m].reserve_usd)):
            assert math.isclose(value, figure, abs_tol=0.011)


def test_hotspots_equal_comparing_every_segment(spark):
    # All rows are made up for the test.
    draw = random.Random(3)
    rows = []
    for _ in range(3000):
        values = (draw.choice(["US", "FR", None]), draw.choice(["USD", "EUR"]), draw.choice(["P", None]), draw.random() < 0.5, draw.randrange(3))
        bad = 0.7 if values[:2] == ("FR", "USD") else 0.6 if values[3] and values[4] == 1 else 0.2
        rows.append((*values, "DECLINED" if draw.random() < bad else "ACCEPTED", draw.choice([1.0, None])))
    staged = spark.createDataFrame(rows, "country string, currency string, source string, cvv_provided boolean, transaction_day_of_week long, state string, amount_usd double")
    expected = {}
    totals = lambda some: (len(some), sum(x[5] == "DECLINED" for x in some))
    for size in range(1, 6):
        for held in combinations(range(5), size):
            for values in {tuple(x[k] for k in held) for x in rows}:
                inside = [x for x in rows if tuple(x[k] for k in held) == values]
                n, d = totals(inside)
                scores = []
                for out in held:
                    wide_n, wide_d = totals([x for x in rows if all(x[k] == v for k, v in zip(held, values) if k != out)])
                    other_n, other_d, q = wide_n - n, wide_d - d, wide_d / wide_n
                    scores.append((d / n - other_d / other_n) / math.sqrt(q * (1 - q) * (1 / n + 1 / other_n)) if other_n and 0 < q < 1 else -math.inf)
                if n >= 100 and min(scores) >= 3:
                    shown = [values[held.index(k)] if k in held else None for k in range(5)]
                    expected[(",".join(outliers.SEGMENT[k] for k in held), *shown)] = (n, d, round(min(scores), 6))
    found = {tuple(x)[:6]: (x.transactions, x.declined, x.lowest_z) for x in outliers.decline_hotspots(outliers.segment_counts(staged)).collect()}
    assert set(found) == set(expected) and len(expected) >= 3
    assert all(found[x] == pytest.approx(expected[x]) for x in found)


def test_an_earlier_result_survives_a_second_call(spark, tiny, tmp_path):
    copy_tables(spark, tiny, str(tmp_path))
    jobs = (analyst.accepted_transactions, lambda s, d, n=5: analyst.top_transactions_per_country(s, d, n), lambda s, d, n=0: deliveries.restated_transactions(s, d),
            lambda s, d, n=0: deliveries.merge_acceptance_updates(s, d), lambda s, d, n=0: payments.clean_transactions(s, d))
    for job in jobs:
        first = job(spark, str(tmp_path))
        job(spark, str(tmp_path), 2).collect()
        assert first.count() > 0


def test_marts_and_reports_are_found_by_other_sessions(spark, tiny, tmp_path):
    publish.build_all_models(spark, tiny, str(tmp_path / "marts"))
    publish.load_raw_reports(spark, tiny, str(tmp_path / "raw"))
    other = spark.newSession()
    assert other.sql("SELECT transaction_date, acceptance_rate_pct FROM mart_daily_metrics ORDER BY 1").count() == 181
    assert other.table("raw.acceptance_report").columns == list(ACCEPTANCE_COLUMNS)
    assert Reports.from_tables(other, "raw.acceptance_report", "raw.chargeback_report").summary.count() > 0


def test_reports_cut_by_key_are_joined_without_a_shuffle(spark, tiny):
    publish.load_bucketed_reports(spark, tiny, 4)
    publish.load_bucketed_reports(spark, tiny, 4)
    r = Reports.from_tables(spark, "raw_by_key.acceptance_report", "raw_by_key.chargeback_report")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = r.weighted.select("external_ref", "cb_rows")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert r.weighted.count() == Reports(spark, tiny).weighted.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
