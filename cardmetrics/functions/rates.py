"""Per-row exchange rates and conversion to US dollars.

Every acceptance row carries its own rates as a JSON object of currency code to
units of that currency per one US dollar, so conversion divides by the rate.
The object is parsed once per row into a map; looking a key up returns the
first of repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currencies whose rates are extracted into their own columns, in column order.
RATE_CURRENCIES = ("USD", "EUR", "GBP", "CAD", "MXN")
# Currencies converted with their own rate; every other currency uses the USD rate.
CONVERTED_CURRENCIES = ("EUR", "GBP", "CAD", "MXN")
RATE_TYPE = "decimal(18,3)"
AMOUNT_TYPE = "decimal(18,2)"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A rates value must open and close one JSON object, with nothing before or after it.
_OBJECT_START = r"^\s*\{"
_OBJECT_END = r"\}\s*$"


def parse_rates(rates_text: Column) -> Column:
    """``map<string,string>`` of the object's members; NULL when absent or not a JSON object.

    Numbers and quoted numbers both come back as text; JSON null gives a NULL
    value. The object is parsed once; the two anchored patterns only look at
    its ends, so text trailing a valid object is rejected cheaply.
    """
    parsed = F.from_json(rates_text, "map<string,string>", _JSON_OPTIONS)
    return F.when(rates_text.rlike(_OBJECT_START) & rates_text.rlike(_OBJECT_END), parsed)


def parse_one_object(rates_text: Column) -> Column:
    """Like :func:`parse_rates`, but NULL unless the text is exactly one JSON object.

    As the only element of an array the text must be one JSON value, and as a
    member of an object it must be complete in itself; each test rejects texts
    that the other lets pass.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), rates_text, F.lit("]"))) == 1
    member = F.from_json(F.concat(F.lit('{"r":'), rates_text, F.lit("}")), "map<string,map<string,string>>", _JSON_OPTIONS)
    return F.when(one_value, F.try_element_at(member, F.lit("r")))


def rate_value(rates_map: Column, key: Column | str) -> Column:
    """The rate under ``key`` rounded half away from zero to three places; NULL if absent or not numeric."""
    key_col = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(rates_map, key_col).try_cast(RATE_TYPE)


def to_amount(amount_text: Column) -> Column:
    """The amount text as a decimal rounded half away from zero to cents; NULL if not numeric."""
    return amount_text.try_cast(AMOUNT_TYPE)


def divide_by_rate(amount: Column, rate: Column) -> Column:
    """``amount / rate`` in double precision; NULL when the rate is NULL or 0.000."""
    return F.try_divide(amount.cast("double"), rate.cast("double"))


def default_usd(amount: Column, currency: Column, rates: dict[str, Column]) -> Column:
    """Amount in US dollars by the reports' convention.

    USD keeps its amount; EUR, GBP, CAD and MXN divide by their own rate; any
    other currency, NULL included, divides by the USD rate even when its own rate
    is present.
    """
    expr = F.when(currency == F.lit("USD"), amount.cast("double"))
    for code in CONVERTED_CURRENCIES:
        expr = expr.when(currency == F.lit(code), divide_by_rate(amount, rates[code]))
    return expr.otherwise(divide_by_rate(amount, rates["USD"]))


def own_currency_usd(amount: Column, currency: Column, own_rate: Column) -> Column:
    """Amount in US dollars using the rate listed under the row's own currency."""
    return F.when(currency == F.lit("USD"), amount.cast("double")).otherwise(
        divide_by_rate(amount, own_rate))


# A JSON number, as written or as Spark prints a parsed one (e.g. 4.0E-4).
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_numeric_text(value: Column) -> Column:
    """The text is a JSON number (a quoted number's text counts too)."""
    return value.rlike(_NUMBER_TEXT)


def rates_is_object_of_numbers(rates_text: Column) -> Column:
    """Never NULL: rates is a JSON object whose values are numbers, quoted numbers or nulls."""
    parsed = parse_one_object(rates_text)
    values_ok = F.forall(F.map_values(parsed), lambda v: v.isNull() | is_numeric_text(v))
    return F.coalesce(parsed.isNotNull() & values_ok, F.lit(False))
