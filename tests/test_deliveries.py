"""Late-delivery rules on hand-built rows (all rows are made up for these tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmetrics.operators import deliveries as D
from cardmetrics.sources.reports import (ACCEPTANCE_SCHEMA, ACCEPTANCE_UPDATES_SCHEMA, CHARGEBACK_SCHEMA,
                                         CHARGEBACK_UPDATES_SCHEMA)

R = '{"USD":1,"EUR":0.9}'
T1, T2, T3 = dt.datetime(2019, 2, 1, 23, 0), dt.datetime(2019, 2, 5, 23, 0), dt.datetime(2019, 2, 9, 23, 0)


def acc(key, state="ACCEPTED", amount="10.00", date_time="2019-01-30T10:00:00Z", rates=R):
    return (key, "TRUE", "P", "r", date_time, state, "TRUE", amount, "US", "USD", rates)


BASE = [acc("k1"), acc("k2"), acc("k2"), acc(None), acc("k4", state="DECLINED")]
UPDATES = [
    acc("k1", state="DECLINED") + (1, T1),
    acc("k1", state="ACCEPTED", amount="11.00") + (2, T2),
    acc("k2", amount="20.00") + (3, T3),          # same key and time, different content: conflicted
    acc("k2", amount="21.00") + (3, T3),
    acc("k4", state="ACCEPTED") + (2, T2),         # exact repeats collapse into one winner
    acc("k4", state="ACCEPTED") + (2, T2),
    acc("k5") + (1, T1),                            # a new transaction
    acc(None) + (1, T1),
    acc("b1", amount="1,234.50") + (1, T1),
    acc("b2", date_time="2019-02-30T10:00:00Z") + (1, T1),
    acc("b3", rates='{"USD":1,"EUR":') + (1, T1),
    acc("b4", rates='{"USD":"abc"}') + (1, T1),
    acc("b5", state="REFUNDED") + (1, T1),
    acc("k6", rates=None) + (2, T2),               # NULL rates are allowed
]


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(BASE, ACCEPTANCE_SCHEMA), spark.createDataFrame(UPDATES, ACCEPTANCE_UPDATES_SCHEMA)


def test_merge_keeps_latest_usable_version(frames):
    base, updates = frames
    parts = D.merge_acceptance_updates(base, updates)
    merged = parts["merged"].collect()
    by_key = {}
    for row in merged:
        by_key.setdefault(row.external_ref, []).append(row)
    assert [(r.state, r.amount) for r in by_key["k1"]] == [("ACCEPTED", "11.00")]
    assert len(by_key["k2"]) == 2 and {r.amount for r in by_key["k2"]} == {"10.00"}
    assert len(by_key[None]) == 1
    assert [(r.state,) for r in by_key["k4"]] == [("ACCEPTED",)]
    assert set(by_key) == {"k1", "k2", None, "k4", "k5", "k6"}
    assert [r.external_ref for r in parts["conflicts"].collect()] == ["k2"]
    reasons = {r.external_ref: r.problem for r in parts["quarantine"].collect()}
    assert reasons == {None: "null_key", "b1": "bad_amount", "b2": "bad_timestamp", "b3": "bad_rates",
                       "b4": "bad_rates", "b5": "bad_state"}


def test_merge_is_repeatable(frames):
    base, updates = frames
    once = D.merge_acceptance_updates(base, updates)["merged"]
    twice = D.merge_acceptance_updates(once, updates)["merged"]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_as_of_reconstructs_earlier_state(frames):
    base, updates = frames
    early = {r.external_ref: r for r in D.merge_acceptance_updates(base, updates, as_of=T1)["merged"].collect()}
    assert early["k1"].state == "DECLINED" and early["k4"].state == "DECLINED" and "k6" not in early
    before = D.merge_acceptance_updates(base, updates, as_of=dt.datetime(2019, 1, 1))["merged"]
    assert sorted(map(str, before.collect())) == sorted(map(str, base.collect()))


def test_restated_and_delivery_summary(frames):
    base, updates = frames
    winners = D.merge_acceptance_updates(base, updates)["winners"]
    restated = {r.external_ref: r for r in D.restated_transactions(base, winners).collect()}
    assert set(restated) == {"k4"}
    assert restated["k4"].base_states == ["DECLINED"] and restated["k4"].delivery_id == 2
    summary = {r.delivery_id: r for r in D.delivery_summary(base, updates).collect()}
    assert (summary[1].rows, summary[1].bad_rows, summary[1].new_rows, summary[1].restatement_rows) == (8, 6, 1, 1)
    assert (summary[2].rows, summary[2].new_rows, summary[2].restatement_rows) == (4, 1, 3)
    assert summary[2].max_lag_days == 6


def test_chargeback_notices(spark):
    base = spark.createDataFrame([("k1", "TRUE", "P", "FALSE"), ("k1", "TRUE", "P", "FALSE"), (None, "TRUE", "P", "TRUE")],
                                 CHARGEBACK_SCHEMA)
    notices = spark.createDataFrame([
        ("k1", "TRUE", "P", "TRUE", 1, T1), ("k1", "TRUE", "P", "FALSE", 2, T2),
        ("k2", "TRUE", "P", "TRUE", 3, T3), ("k2", "TRUE", "P", "FALSE", 3, T3),
        ("k3", "TRUE", "P", "yes", 1, T1), ("k9", "TRUE", "P", "TRUE", 1, T1),
    ], CHARGEBACK_UPDATES_SCHEMA)
    parts = D.merge_chargeback_updates(base, notices)
    merged = sorted((r.external_ref or "", r.chargeback) for r in parts["merged"].collect())
    assert merged == [("", "TRUE"), ("k1", "FALSE"), ("k9", "TRUE")]
    assert [r.external_ref for r in parts["conflicts"].collect()] == ["k2"]
    reversals = {r.external_ref: r for r in D.chargeback_reversals(notices).collect()}
    assert reversals["k1"].final_chargeback == "FALSE" and reversals["k2"].final_chargeback is None
    assert reversals["k1"].notices == 2 and "k9" not in reversals
    good = D.with_problem(notices, "chargeback").where(F.col("problem").isNull())
    status = {r.external_ref: r for r in D.latest_chargeback_status(good).collect()}
    assert status["k1"].is_chargeback is False and status["k2"].chargeback is None and status["k9"].is_chargeback
