"""Per-row staging checked against an independent Python computation on generated rows.

The rates objects are made up for the test: repeated keys, quoted numbers, JSON nulls, missing
keys, values below half a thousandth, and currencies outside the five extracted ones.
"""

import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardmetrics.operators.staging import stage_acceptance
from cardmetrics.sources.reports import ACCEPTANCE_SCHEMA

CODES = ["USD", "EUR", "GBP", "CAD", "MXN", "AUD", "JPY", "eur"]
rate_text = st.one_of(
    st.decimals(min_value=Decimal("0"), max_value=Decimal("200"), places=6).map(lambda d: format(d, "f")),
    st.sampled_from(["0.0004", "0.0005", "0.0015", "1", "0"]),
)
member = st.tuples(st.sampled_from(CODES), rate_text, st.sampled_from(["number", "quoted", "null"]))


def render(members) -> str:
    parts = []
    for code, value, kind in members:
        shown = "null" if kind == "null" else (f'"{value}"' if kind == "quoted" else value)
        parts.append(f'"{code}": {shown}')
    return "{" + ", ".join(parts) + "}"


def first_rate(members, code):
    for c, value, kind in members:
        if c == code:
            return None if kind == "null" else Decimal(value).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return None


def expected_usd(amount: str, currency, members):
    amt = Decimal(amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if currency == "USD":
        return float(amt)
    code = currency if currency in ("EUR", "GBP", "CAD", "MXN") else "USD"
    rate = first_rate(members, code)
    if rate is None or rate == 0:
        return None
    return float(amt) / float(rate)


row = st.tuples(
    st.decimals(min_value=Decimal("-1000"), max_value=Decimal("100000"), places=3).map(lambda d: format(d, "f")),
    st.sampled_from(CODES + [None]),
    st.lists(member, min_size=0, max_size=6),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_usd_conversion_matches_python(spark, rows):
    for _, _, members in rows:
        json.loads(render(members))  # every generated object is valid JSON
    data = [(f"k{i}", "TRUE", "P", "r", "2019-01-01T00:00:00Z", "ACCEPTED", "TRUE", amount, "US", currency,
             render(members)) for i, (amount, currency, members) in enumerate(rows)]
    staged = {r.external_ref: r for r in stage_acceptance(spark.createDataFrame(data, ACCEPTANCE_SCHEMA)).collect()}
    for i, (amount, currency, members) in enumerate(rows):
        got = staged[f"k{i}"]
        want = expected_usd(amount, currency, members)
        assert (got.amount_usd is None) == (want is None), (amount, currency, members, got.amount_usd)
        if want is not None:
            assert got.amount_usd == want, (amount, currency, members)
        for code in ("USD", "EUR", "GBP", "CAD", "MXN"):
            assert got[f"{code.lower()}_rate"] == first_rate(members, code), (code, members)
