"""A/B test analysis of click-through rate (CTR) between the control and test groups.

Every job takes the experiment's date range and its two `exp_group` values. A user who appears in
both groups is counted in each. `smoothing` is the number of pseudo-views at the group CTR added
when smoothing a user's CTR, and `buckets` is the number of hash buckets per group.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from feedgauge.functions.metrics import SMOOTHING_VIEWS, USER_BUCKETS, ctr, pooled_ctr
from feedgauge.functions.rows import build_parameter_grid
from feedgauge.operators import experiments, resampling, significance
from feedgauge.operators.experiments import HISTOGRAM_BINS, unpivot_measures
from feedgauge.operators.resampling import DEFAULT_REPLICATES, is_resampled
from feedgauge.operators.significance import (
    ARMS,
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    WELCH_COLUMNS,
    mask_by_arm,
)
from feedgauge.operators.slicing import SLICE_KEYS, aggregate_slice_users
from feedgauge.plans.defaults import CONTROL_GROUP, TEST_END, TEST_GROUP, TEST_START
from feedgauge.sources.logs import read_feed
from feedgauge.sources.outputs import Output
from feedgauge.sources.workspace import materialize, materialize_all

GROUP_KEYS = ("exp_group", "arm")
USER_RATES = ("ctr", "smoothed_ctr")
# Maps each tested measure to its suffix in the `method` column.
TESTED_MEASURES = {"ctr": "ctr", "smoothed_ctr": "smoothed", "bucket_ctr": "bucket"}
CHARTED_MEASURES = (*TESTED_MEASURES, "global_ctr", "diff")


def ab_test_analysis(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
    output: str | None = None,
    smoothing: float = SMOOTHING_VIEWS,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Compare the groups with five significance tests and a bootstrap; return one row per method.

    The log is read once. User-level Welch and Mann-Whitney tests compare the typical user's CTR;
    bucket-level tests and the bootstrap compare overall CTR. P-values are not adjusted for multiple
    comparisons. Writes `results`, `balance`, `histograms`, `bootstrap_differences` and
    `bootstrap_interval` to `output`.
    """
    events = _read_arm_rows(
        spark, source, first_day, last_day, control_group, test_group
    )
    users = materialize(experiments.user_counts(events, GROUP_KEYS))
    balance, bucket_rates, bootstrap = materialize_all(
        _compute_group_balance(users),
        experiments.bucket_rates(users, GROUP_KEYS, buckets),
        resampling.poisson_bootstrap(users, GROUP_KEYS, replicates, seed),
    )
    user_rates = experiments.with_rates(users, GROUP_KEYS, len(ARMS), smoothing)
    samples = _build_samples(user_rates, *USER_RATES).union(
        _build_samples(bucket_rates, "bucket_ctr")
    )
    histogram_samples = samples.union(_build_bootstrap_samples(bootstrap))
    differences = resampling.compute_rate_differences(bootstrap)
    interval = resampling.compute_confidence_interval(differences)
    summary = _build_bootstrap_row(balance, interval)

    outputs = Output(spark, output).write_all(
        results=_run_significance_tests(samples).unionByName(
            summary, allowMissingColumns=True
        ),
        balance=balance,
        histograms=experiments.compute_histograms(
            histogram_samples, GROUP_KEYS, len(CHARTED_MEASURES)
        ),
        bootstrap_differences=differences.filter(is_resampled()),
        bootstrap_interval=interval.withColumn(
            "spans_zero", col("verdict") == "undecided"
        ),
    )
    return outputs["results"]


def experiment_user_ctr(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    smoothing: float = SMOOTHING_VIEWS,
) -> DataFrame:
    """Return each user's likes, views, raw CTR and CTR smoothed towards the group CTR.

    Smoothing prevents a user with one like and one view from getting a CTR of 100%.
    """
    events = _read_arm_rows(
        spark, source, first_day, last_day, control_group, test_group
    )
    group_cols = ["exp_group"]
    users = experiments.with_rates(
        experiments.user_counts(events, group_cols), group_cols, len(ARMS), smoothing
    )
    return users.select(
        *group_cols, "user_id", "likes", "views", "ctr", "group_ctr", "smoothed_ctr"
    )


def ctr_histograms(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    bins: int = HISTOGRAM_BINS,
    smoothing: float = SMOOTHING_VIEWS,
) -> DataFrame:
    """Compute histograms of raw and smoothed user CTR, using the same bins for both groups."""
    experiment_args = (first_day, last_day, control_group, test_group)
    users = experiment_user_ctr(spark, source, *experiment_args, smoothing)
    samples = unpivot_measures(users, ["exp_group"], "measure", USER_RATES)
    counts = experiments.compute_histograms(
        samples, ["exp_group"], len(USER_RATES), bins
    )
    return counts.withColumnRenamed("count", "users")


def hash_bucket_ctr(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Assign each group's users to deterministic hash buckets and return pooled CTR per bucket."""
    events = _read_arm_rows(
        spark, source, first_day, last_day, control_group, test_group
    )
    users = experiments.user_counts(events, ["exp_group"])
    return experiments.bucket_rates(users, ["exp_group"], buckets)


def poisson_bootstrap_ctr(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return bootstrap replicates of each group's overall CTR, using Poisson(1) user weights."""
    events = _read_arm_rows(
        spark, source, first_day, last_day, control_group, test_group
    )
    users = experiments.user_counts(events, GROUP_KEYS)
    bootstrap = resampling.poisson_bootstrap(users, GROUP_KEYS, replicates, seed)
    return bootstrap.filter(is_resampled()).drop("arm")


def overall_ctr_histograms(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
    bins: int = HISTOGRAM_BINS,
    seed: int = 0,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Compute histograms of each group's overall CTR across hash buckets and bootstrap replicates.

    The `diff` measure is control CTR minus test CTR per replicate, and has a null `exp_group`.
    """
    events = _read_arm_rows(
        spark, source, first_day, last_day, control_group, test_group
    )
    users = materialize(experiments.user_counts(events, GROUP_KEYS))
    bucket_rates, bootstrap = materialize_all(
        experiments.bucket_rates(users, GROUP_KEYS, buckets),
        resampling.poisson_bootstrap(users, GROUP_KEYS, seed=seed),
    )
    samples = _build_samples(bucket_rates, "bucket_ctr").union(
        _build_bootstrap_samples(bootstrap)
    )
    return experiments.compute_histograms(
        samples, ["exp_group"], len(CHARTED_MEASURES), bins
    )


def experiment_slice_tests(
    spark: SparkSession,
    source: str,
    first_day: date = TEST_START,
    last_day: date = TEST_END,
    control_group: int = CONTROL_GROUP,
    test_group: int = TEST_GROUP,
) -> DataFrame:
    """Run Welch's t-test on user CTR within each slice.

    Multiple comparisons inflate false positives, so `p_adjusted` applies a Bonferroni correction.
    """
    events = _read_arm_rows(
        spark, source, first_day, last_day, control_group, test_group
    )
    samples = (
        aggregate_slice_users(events, ["arm"])
        .filter(col("views") > 0)
        .withColumn("value", ctr())
    )
    results = materialize(significance.welch_test(samples, SLICE_KEYS))
    p_adjusted = significance.bonferroni(results.agg(count("p_value")).scalar())
    return results.select(
        *SLICE_KEYS,
        *SIZE_COLUMNS,
        *MEAN_COLUMNS,
        *WELCH_COLUMNS,
        p_adjusted.alias("p_adjusted"),
    )


def _read_arm_rows(
    spark: SparkSession,
    source: str,
    first_day: date,
    last_day: date,
    control: int,
    test: int,
) -> DataFrame:
    return experiments.select_experiment_arms(
        read_feed(spark, source, first_day, last_day), control, test
    )


def _build_samples(df: DataFrame, *measures: str) -> DataFrame:
    return unpivot_measures(df, GROUP_KEYS, "measure", measures)


def _build_bootstrap_samples(bootstrap: DataFrame) -> DataFrame:
    resampled = bootstrap.filter(is_resampled())
    differences = unpivot_measures(
        resampling.compute_rate_differences(resampled), [], "measure", ["diff"]
    )
    return _build_samples(resampled, "global_ctr").unionByName(
        differences, allowMissingColumns=True
    )


def _compute_group_balance(users: DataFrame) -> DataFrame:
    return users.groupBy(*GROUP_KEYS).agg(
        count("*").alias("users"),
        count(ctr()).alias("users_with_views"),
        pooled_ctr().alias("group_ctr"),
    )


def _run_significance_tests(samples: DataFrame) -> DataFrame:
    """Run the five significance tests, returning a row for each even if it has no samples."""
    expected_measures = build_parameter_grid(
        samples.sparkSession, measure=TESTED_MEASURES
    )
    samples = samples.unionByName(expected_measures, allowMissingColumns=True)
    unsmoothed = samples.filter(col("measure") != "smoothed_ctr")

    def format_results(
        test_name: str, results: DataFrame, statistic_col: str
    ) -> DataFrame:
        return results.replace(TESTED_MEASURES, subset="measure").select(
            concat(lit(f"{test_name}_"), "measure").alias("method"),
            *SIZE_COLUMNS,
            col(statistic_col).alias("statistic"),
            "p_value",
        )

    welch = format_results(
        "welch", significance.welch_test(samples, ["measure"]), "t_stat"
    )
    return welch.union(
        format_results(
            "rank", significance.mann_whitney_test(unsmoothed, ["measure"]), "u_stat"
        )
    )


def _build_bootstrap_row(balance: DataFrame, interval: DataFrame) -> DataFrame:
    arm_sizes = (
        coalesce(F.max(mask_by_arm(arm, "users")), lit(0)).alias(f"n_{arm}")
        for arm in ARMS
    )
    return balance.unionByName(interval, allowMissingColumns=True).agg(
        lit("bootstrap").alias("method"),
        *arm_sizes,
        F.max("observed_diff").alias("statistic"),
        *(F.max(bound).alias(bound) for bound in ("diff_low", "diff_high")),
    )
