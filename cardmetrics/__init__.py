"""Spark-native payment analytics.

Loads a card processor's acceptance and chargeback reports, converts every
payment to US dollars with the rates it carries, attaches chargeback status,
and publishes daily, country and summary metrics with analyst reports,
data-quality checks, late-delivery merges and streaming variants.

Everything is a function from DataFrames to a DataFrame built on Spark's own
expressions, so Catalyst sees one plan per report.
"""

__version__ = "0.1.0"
