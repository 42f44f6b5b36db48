"""Chargeback-notice merges checked against a brute-force Python merge on generated rows.

All rows are made up for the test: few keys so that keys repeat, ties on received_at, exact
repeats, bad flags and NULL keys.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardmetrics.operators.deliveries import merge_chargeback_updates
from cardmetrics.sources.reports import CHARGEBACK_SCHEMA, CHARGEBACK_UPDATES_SCHEMA

KEYS = ["a", "b", "c", "d", None]
FLAGS = ["TRUE", "FALSE", "yes", None]
TIMES = [dt.datetime(2019, 2, d, 23, 0) for d in (1, 2, 3)]

base_row = st.tuples(st.sampled_from(KEYS), st.sampled_from(["TRUE", "FALSE"]), st.just("P"),
                     st.sampled_from(["TRUE", "FALSE"]))
notice = st.tuples(st.sampled_from(KEYS), st.sampled_from(["TRUE", "FALSE"]), st.sampled_from(["P", "Q"]),
                   st.sampled_from(FLAGS), st.integers(1, 3), st.sampled_from(TIMES))


def brute_force(base, notices):
    good = [n for n in notices if n[0] is not None and n[3] in ("TRUE", "FALSE")]
    winners = {}
    for key in {n[0] for n in good}:
        rows = [n for n in good if n[0] == key]
        latest = max(n[5] for n in rows)
        versions = {n[:4] for n in rows if n[5] == latest}
        if len(versions) == 1:
            winners[key] = versions.pop()
    kept = [b for b in base if b[0] is None or b[0] not in winners]
    return Counter(kept + list(winners.values()))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(base_row, max_size=12), notices=st.lists(notice, max_size=25))
def test_merge_matches_brute_force(spark, base, notices):
    b = spark.createDataFrame(base, CHARGEBACK_SCHEMA)
    n = spark.createDataFrame(notices, CHARGEBACK_UPDATES_SCHEMA)
    merged = merge_chargeback_updates(b, n)["merged"].collect()
    assert Counter(tuple(r) for r in merged) == brute_force(base, notices)
