"""Attaching chargeback status to transactions.

The chargeback report is first reduced to one row per key (how many rows it
has and how many say ``TRUE``), with map-side partial aggregation, so a key
repeated millions of times costs one row in the shuffle. The acceptance rows are
then left-joined to that summary. The row-level view multiplies each
transaction by its number of chargeback rows, exactly as a plain left join of
the two reports would; the marts instead use the counts as weights and never
generate the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.flags import ACCEPTED, DECLINED, is_state
from cardmetrics.operators.common import join_apart_from_nulls, repeat_rows
from cardmetrics.operators.staging import STAGED_ACCEPTANCE_COLUMNS

TRANSACTION_COLUMNS = STAGED_ACCEPTANCE_COLUMNS + (
    "raw_is_chargeback", "is_chargeback", "is_missing_chargeback_data",
    "is_accepted", "is_declined", "net_revenue_usd", "gross_revenue_usd",
)


def chargeback_key_counts(staged_chargebacks: DataFrame) -> DataFrame:
    """One row per non-NULL key: ``cb_rows`` rows in the report, ``cb_true`` of them charged back."""
    return (
        staged_chargebacks.where(F.col("external_ref").isNotNull())
        .groupBy("external_ref")
        .agg(F.count(F.lit(1)).alias("cb_rows"),
             F.count_if(F.col("is_chargeback")).alias("cb_true"))
    )


def weighted_transactions(staged_acceptance: DataFrame, staged_chargebacks: DataFrame) -> DataFrame:
    """Staged acceptance rows with ``cb_rows`` and ``cb_true`` (both NULL when no chargeback row matches).

    Each row stands for ``coalesce(cb_rows, 1)`` transaction rows, ``cb_true`` of
    them charged back. Keys compare as exact text; a NULL key matches nothing.
    """
    counts = chargeback_key_counts(staged_chargebacks)
    return join_apart_from_nulls(staged_acceptance, counts, "external_ref", "left").withColumns({
        "is_accepted": is_state(F.col("state"), ACCEPTED),
        "is_declined": is_state(F.col("state"), DECLINED),
    })


def payment_transactions(staged_acceptance: DataFrame, staged_chargebacks: DataFrame) -> DataFrame:
    """Every staged transaction with its chargeback status, status flags and revenue.

    A transaction with k matching chargeback rows appears k times (once per
    chargeback row), otherwise once; chargeback rows without a transaction
    vanish. ``raw_is_chargeback`` is NULL when there is no chargeback row;
    ``is_chargeback`` treats that as false. Gross revenue is the USD amount of
    accepted rows, net revenue that of accepted rows not charged back; other rows
    carry 0.0. ``staged_acceptance`` may lack columns other than ``external_ref``,
    ``state`` and ``amount_usd``; those are then missing in the result too.
    """
    weighted = weighted_transactions(staged_acceptance, staged_chargebacks)
    copies = repeat_rows(weighted, F.coalesce(F.col("cb_rows"), F.lit(1)), "_copy")
    raw_flag = F.when(F.col("cb_rows").isNotNull(), F.col("_copy") <= F.col("cb_true"))
    flagged = copies.withColumns({
        "raw_is_chargeback": raw_flag,
        "is_chargeback": F.coalesce(raw_flag, F.lit(False)),
        "is_missing_chargeback_data": F.col("cb_rows").isNull(),
    })
    return flagged.select(
        *staged_acceptance.columns,
        "raw_is_chargeback", "is_chargeback", "is_missing_chargeback_data",
        "is_accepted", "is_declined",
        F.when(F.col("is_accepted") & ~F.col("is_chargeback"), F.col("amount_usd"))
        .otherwise(F.lit(0.0)).alias("net_revenue_usd"),
        F.when(F.col("is_accepted"), F.col("amount_usd")).otherwise(F.lit(0.0)).alias("gross_revenue_usd"),
    )


def unmatched_transactions(staged_acceptance: DataFrame, chargeback_keys: DataFrame) -> DataFrame:
    """Staged rows whose key equals no chargeback key (NULL keys included), never multiplied."""
    keys = chargeback_keys.select("external_ref").where(F.col("external_ref").isNotNull()).distinct()
    return join_apart_from_nulls(staged_acceptance, keys, "external_ref", "left_anti")
