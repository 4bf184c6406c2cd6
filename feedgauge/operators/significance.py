"""Two-sample significance tests, computed per group.

The input is a table of *samples*: grouping columns that identify the test, an `arm` (control or
test) and a `value`. Null values are ignored, but a test with only nulls still gets an output row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.tails import normal_p, reportable, student_p

CONTROL, TEST = "control", "test"
ARMS = (CONTROL, TEST)
SIZE_COLUMNS = ("n_control", "n_test")
MEAN_COLUMNS = ("mean_control", "mean_test")
VARIANCE_COLUMNS = ("var_control", "var_test")
WELCH_COLUMNS = ("t_stat", "df", "p_value")
ALPHA = 0.05
# Values are bucketed into bands for ranking: this many per unit near zero, about 13,000 in total.
BANDS_PER_UNIT = 4_096


def mask_by_arm(arm: str, col_name: str) -> Column:
    """Return the column's value for rows in `arm`, and null otherwise."""
    return when(col("arm") == arm, col(col_name))


def compute_moments(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the size, mean and sample variance of both arms, one row per test."""
    aggs = []
    for arm in ARMS:
        value = mask_by_arm(arm, "value")
        variance = var_samp(value) * _non_constant_flag(value, value)
        aggs += _alias_arm_moments(arm, count(value), avg(value), variance)
    return samples.groupBy(*by).agg(*aggs)


def partial_sum_aggs() -> list[Column]:
    """Return the partial aggregates of an arm's values that `compute_pooled_moments` combines."""
    value = col("value")
    return [
        count(value).alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def compute_pooled_moments(partial_sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive the `compute_moments` result from `partial_sum_aggs` over disjoint subsets of each arm."""
    aggs = []
    for arm in ARMS:
        n, total, sum_squares = (
            F.sum(mask_by_arm(arm, name)) for name in ("n", "total", "squares")
        )
        has_variance = _non_constant_flag(
            mask_by_arm(arm, "low"), mask_by_arm(arm, "high")
        )
        variance = sample_variance(n, total, sum_squares) * has_variance
        aggs += _alias_arm_moments(
            arm, coalesce(n, lit(0)), try_divide(total, n), variance
        )
    return partial_sums.groupBy(*by).agg(*aggs)


def sample_variance(n: Column, total: Column, sum_squares: Column) -> Column:
    """Compute sample variance from a count, sum and sum of squares; null if `n` is less than 2."""
    return when(n > 1, greatest(sum_squares - total * total / n, lit(0.0)) / (n - 1))


def add_welch_stats(moments: DataFrame) -> DataFrame:
    """Add Welch's t (control minus test), degrees of freedom and two-sided p-value to `moments`.

    All three are null if either arm has fewer than two values, or if both have zero variance.
    """
    squared_ses = [
        try_divide(variance, size)
        for variance, size in zip(VARIANCE_COLUMNS, SIZE_COLUMNS)
    ]
    diff_variance = when(
        squared_ses[0] + squared_ses[1] > 0, squared_ses[0] + squared_ses[1]
    )
    dof_terms = [
        try_divide(se_sq * se_sq, col(size) - 1)
        for se_sq, size in zip(squared_ses, SIZE_COLUMNS)
    ]
    statistics = {
        "t_stat": (col("mean_control") - col("mean_test")) / sqrt(diff_variance),
        "df": try_divide(diff_variance * diff_variance, dof_terms[0] + dof_terms[1]),
    }
    return _add_p_value(
        moments.withColumns(statistics), student_p(col("t_stat"), col("df"))
    )


def welch_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test per group. Only six numbers per test and task are shuffled."""
    return add_welch_stats(compute_moments(samples, by))


def mann_whitney_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the control arm's Mann-Whitney `u_stat` and two-sided p-value, one row per test.

    No task sorts a whole sample. Rows are first counted by value, distinct values are sorted only
    within narrow bands, and then the fixed number of bands is sorted. The p-value uses the
    normal approximation with tie and continuity corrections, and is null if all values tie.
    """
    counts = (
        count(mask_by_arm(arm, "value")).alias(size)
        for arm, size in zip(ARMS, SIZE_COLUMNS)
    )
    num_pairs = col("n_control").cast("double") * col("n_test")
    n = (col("n_control") + col("n_test")).cast("double")
    per_value_cols = {
        "band": floor(atan("value") * BANDS_PER_UNIT),
        "u_stat": num_pairs / 2,
        "ties": n * n * n - n,
        "levels": col("value").isNotNull().cast("long"),
    }
    value_stats = samples.groupBy(*by, "value").agg(*counts).withColumns(per_value_cols)
    tests = _merge_ranked_blocks(
        _merge_ranked_blocks(value_stats, [*by, "band"], "value"), by, "band"
    )

    variance = num_pairs / 12 * (n + 1 - col("ties") / (n * (n - 1)))
    z = (F.abs(col("u_stat") - num_pairs / 2) - 0.5) / sqrt(variance)
    tests = _add_p_value(
        tests, normal_p(when((num_pairs > 0) & (col("levels") > 1), z))
    )
    return tests.select(
        *by,
        *SIZE_COLUMNS,
        when(num_pairs > 0, col("u_stat")).alias("u_stat"),
        "p_value",
    )


def bonferroni(num_tests: Column) -> Column:
    """Return `p_value` with the Bonferroni correction for `num_tests` comparisons."""
    return when(col("p_value").isNotNull(), least(col("p_value") * num_tests, lit(1.0)))


def _merge_ranked_blocks(
    blocks: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge disjoint value ranges; each control value adds the lower ranges' `n_test` to `u_stat`."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_test_below = coalesce(F.sum("n_test").over(preceding_window), lit(0)).cast(
        "double"
    )
    scored = blocks.withColumn(
        "u_stat", col("u_stat") + col("n_control") * n_test_below
    )
    return scored.groupBy(*by).agg(
        *sum_columns(*SIZE_COLUMNS, "u_stat", "ties", "levels")
    )


def _non_constant_flag(low: Column, high: Column) -> Column:
    """Return 0 if all values are equal, else 1, to zero out variance caused by rounding error."""
    return (F.min(low) < F.max(high)).cast("double")


def _alias_arm_moments(
    arm: str, n: Column, mean: Column, variance: Column
) -> list[Column]:
    return [
        n.alias(f"n_{arm}"),
        mean.alias(f"mean_{arm}"),
        variance.alias(f"var_{arm}"),
    ]


def _add_p_value(tests: DataFrame, p_value: Column) -> DataFrame:
    return tests.withColumn("p_value", p_value).withColumn(
        "p_value", reportable("p_value")
    )
