"""Text flags and transaction states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED = "ACCEPTED"
DECLINED = "DECLINED"
# States a transaction may legitimately carry.
VALID_STATES = (ACCEPTED, DECLINED)


def exact_flag(col: Column, true_text: str = "TRUE") -> Column:
    """True exactly when the text equals ``true_text``; any other value, NULL too, is false.

    Case and blanks matter, so ``'true'`` and ``' TRUE'`` are false.
    """
    return col.eqNullSafe(F.lit(true_text))


def is_state(col: Column, state: str) -> Column:
    """Never-NULL test that the state text is exactly ``state``."""
    return col.eqNullSafe(F.lit(state))


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_text(col: Column) -> Column:
    """The text without leading and trailing blanks, a-z in capitals; other letters stay as written."""
    return F.translate(F.trim(col), _LOWER, _UPPER)
