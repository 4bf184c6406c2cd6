"""Resample users thousands of times without a row or random draw per user and replicate.

Users with the same likes and views are interchangeable, so they are first aggregated into *cells*.
For a cell of m users, the Poisson(1) weights sum to one Poisson(m) draw, and random arm assignments
to one Binomial(m, 1/2) draw. Cells are grouped into tiles of bounded size. Each tile seeds its own
generator, so results are deterministic regardless of input partitioning or task retries.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    percentile,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedgauge.functions.rows import repartition_across_cores
from feedgauge.operators.significance import (
    ARMS,
    CONTROL,
    TEST,
    mask_by_arm,
    compute_pooled_moments,
    add_welch_stats,
)
from feedgauge.sources.schemas import DOUBLE, INT, LONG, TEXT, columns

DEFAULT_REPLICATES = 2_000
OBSERVED_REPLICATE = -1
# A tile spans this many values of likes and of views, so it has at most 4,096 cells.
TILE_WIDTH = 64
MAX_DRAWS_PER_BATCH = 2_000_000
INTERVAL_QUANTILES = {"diff_low": 0.025, "diff_median": 0.5, "diff_high": 0.975}

ResampleFn = Callable[[pd.DataFrame, np.ndarray, np.random.Generator], pd.DataFrame]


def poisson_bootstrap(
    users: DataFrame,
    by: Sequence[str],
    num_replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Sum likes and views per group and replicate, giving each user a Poisson(1) weight.

    The extra `OBSERVED_REPLICATE` uses unit weights, which avoids a second pass over the users.
    """
    result_schema = columns(replicate=INT, likes=LONG, views=LONG)
    replicate_ids = range(OBSERVED_REPLICATE, num_replicates)
    grouped = _resample_per_tile(
        users, by, _compute_weighted_sums, result_schema, replicate_ids, seed
    ).groupBy(*by, "replicate")
    weighted_sums = grouped.agg(
        *(F.sum(name).alias(f"weighted_{name}") for name in ("likes", "views"))
    )
    return weighted_sums.withColumn(
        "global_ctr", try_divide("weighted_likes", "weighted_views")
    )


def is_resampled() -> Column:
    """Return a predicate that matches random replicates and excludes `OBSERVED_REPLICATE`."""
    return col("replicate") != OBSERVED_REPLICATE


def compute_rate_differences(bootstrap: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `diff`, control CTR minus test CTR, for each replicate where both arms have views."""
    diff = F.max(mask_by_arm(CONTROL, "global_ctr")) - F.max(
        mask_by_arm(TEST, "global_ctr")
    )
    return (
        bootstrap.groupBy(*by, "replicate")
        .agg(diff.alias("diff"))
        .dropna(subset="diff")
    )


def compute_confidence_interval(
    rate_diffs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the output of `compute_rate_differences` as the observed difference, the bootstrap
    median and 95% percentile interval, and the resulting `verdict`."""
    diff = col("diff")
    observed = F.max(when(~is_resampled(), diff)).alias("observed_diff")
    quantiles = (
        percentile(when(is_resampled(), diff), p).alias(name)
        for name, p in INTERVAL_QUANTILES.items()
    )
    verdict = (
        when(col("diff_low") > 0, "control_higher")
        .when(col("diff_high") < 0, "test_higher")
        .otherwise("undecided")
    )
    return (
        rate_diffs.groupBy(*by).agg(observed, *quantiles).withColumn("verdict", verdict)
    )


def run_random_split_tests(
    users: DataFrame, num_splits: int = DEFAULT_REPLICATES, seed: int = 0
) -> DataFrame:
    """Randomly assign users to arms and run Welch's t-test on their CTRs, once per `replicate`."""
    result_schema = columns(
        replicate=INT,
        arm=TEXT,
        n=LONG,
        total=DOUBLE,
        squares=DOUBLE,
        low=DOUBLE,
        high=DOUBLE,
    )
    partial_sums = _resample_per_tile(
        users.where(col("views") > 0),
        [],
        _compute_split_sums,
        result_schema,
        range(num_splits),
        seed,
    )
    return add_welch_stats(compute_pooled_moments(partial_sums, ["replicate"]))


def _resample_per_tile(
    users: DataFrame,
    by: Sequence[str],
    resample_fn: ResampleFn,
    result_schema: StructType,
    numbers: range,
    seed: int,
) -> DataFrame:
    """Apply `resample_fn` to each tile's cells. Its output must match `result_schema`."""
    tile_keys = {
        f"{name}_tile": floor(col(name) / TILE_WIDTH) for name in ("likes", "views")
    }
    cells = (
        users.groupBy(*by, "likes", "views")
        .agg(count("*").alias("users"))
        .withColumns(tile_keys)
    )
    seeded = cells.withColumn("seed", shiftrightunsigned(xxhash64(*by, *tile_keys), 1))

    def resample_tile(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["views", "likes"], ignore_index=True)
        rng = np.random.default_rng([seed, cells.seed[0]])
        batches = np.array_split(
            numbers, ceil(len(numbers) * len(cells) / MAX_DRAWS_PER_BATCH)
        )
        resampled = pd.concat(resample_fn(cells, batch, rng) for batch in batches)
        return resampled.assign(**{name: cells[name][0] for name in by})

    schema = StructType([*(users.schema[name] for name in by), *result_schema])
    return (
        repartition_across_cores(seeded, *by, *tile_keys)
        .groupBy(*by, *tile_keys)
        .applyInPandas(resample_tile, schema)
    )


def _compute_weighted_sums(
    cells: pd.DataFrame, numbers: np.ndarray, rng: np.random.Generator
) -> pd.DataFrame:
    weights = rng.poisson(cells.users, (len(numbers), len(cells)))
    weights[numbers == OBSERVED_REPLICATE] = cells.users
    totals = {name: weights @ cells[name].to_numpy() for name in ("likes", "views")}
    return pd.DataFrame({"replicate": numbers, **totals})


def _compute_split_sums(
    cells: pd.DataFrame, numbers: np.ndarray, rng: np.random.Generator
) -> pd.DataFrame:
    user_counts = cells.users.to_numpy()
    rates = (cells.likes / cells.views).to_numpy()
    control_counts = rng.binomial(user_counts, 0.5, (len(numbers), len(cells)))
    return pd.concat(
        pd.DataFrame(
            {
                "replicate": numbers,
                "arm": arm,
                "n": arm_counts.sum(axis=1),
                "total": arm_counts @ rates,
                "squares": arm_counts @ rates**2,
                "low": np.where(arm_counts > 0, rates, np.inf).min(axis=1),
                "high": np.where(arm_counts > 0, rates, -np.inf).max(axis=1),
            }
        )
        for arm, arm_counts in zip(ARMS, (control_counts, user_counts - control_counts))
    )
