"""Slice the audience by gender, operating system and age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedgauge.functions.metrics import action_counts, profile_columns, sum_columns
from feedgauge.functions.rows import explode_records

DIMENSIONS = ("gender", "os", "age")
SLICE_KEYS = ("dimension", "dimension_value")


def explode_slices(profiles: DataFrame) -> DataFrame:
    """Unpivot the three profile columns into one row per slice, dropping null dimension values.

    This triples the row count, so aggregate by profile first.
    """
    slices = explode_records(
        {"dimension": name, "dimension_value": col(name).cast("string")}
        for name in DIMENSIONS
    )
    return (
        profiles.select("*", slices).drop(*DIMENSIONS).dropna(subset="dimension_value")
    )


def aggregate_slice_users(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum views and likes per slice and user. A user can have several profiles in the same slice."""
    events = feed.select(*by, "user_id", "action", *profile_columns())
    profile_counts = events.groupBy(*by, "user_id", *DIMENSIONS).agg(*action_counts())
    # Repartition by user first so the shuffle happens before the explode triples the rows.
    slices = explode_slices(profile_counts.repartition(*by, "user_id"))
    return slices.groupBy(*by, *SLICE_KEYS, "user_id").agg(
        *sum_columns("views", "likes")
    )


def aggregate_slice_activity(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact `active_users_feed`, views and likes per slice."""
    active_users = count("*").alias("active_users_feed")
    return (
        aggregate_slice_users(feed, by)
        .groupBy(*by, *SLICE_KEYS)
        .agg(active_users, *sum_columns("views", "likes"))
    )
