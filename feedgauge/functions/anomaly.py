"""Anomaly detection expressions that compare a value with its baseline."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from feedgauge.functions.periods import time_of_day

THRESHOLD = 0.15
BASELINE_DIGITS = 2
LOOKBACK_DAYS = 31
# Lags, in days, that fall on the same weekday within the lookback window.
WEEKLY_LAGS = tuple(range(7, LOOKBACK_DAYS + 1, 7))


def round_baseline(mean: Column, digits: int = BASELINE_DIGITS) -> Column:
    """Round half to even, first rounding to nine decimals so summation order can't affect ties."""
    return bround(F.round(mean, 9), digits)


def deviation(value: Column, baseline: Column) -> Column:
    """Return 1 - min/max, so halving and doubling score the same. Null if either input is null."""
    relative_diff = 1 - least(value, baseline) / greatest(value, baseline)
    return when(value == baseline, 0.0).when(value != baseline, relative_diff)


def exceeds_threshold(diff: Column, threshold: float | Column) -> Column:
    """Check whether a deviation exceeds the alert threshold; false for a null deviation."""
    return coalesce(diff > threshold, lit(False))


def format_alert_message() -> Column:
    """Build the alert message from the `metric`, `ts`, `current_value` and `diff` columns."""
    return format_string(
        "Anomaly in %s at %s: the value is %.2f, %.2f%% away from the usual level"
        " for this weekday and time.",
        "metric",
        time_of_day("ts"),
        "current_value",
        col("diff") * 100,
    )
