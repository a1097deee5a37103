"""levy: consumption-tax assessment on Spark.

The package reads delivered reading files (as line records), binds their
columns by header name, normalises locale-formatted lookup sheets, joins each
reading to its rate, floor and cap, computes the bounded tax in exact
decimals, and loads results with per-batch audit totals.  Everything is a
DataFrame transformation, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.
"""

from levy.policy import AS_WRITTEN, CORRECTED, Policy

__all__ = ["AS_WRITTEN", "CORRECTED", "Policy"]
