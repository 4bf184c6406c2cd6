"""Experiment scorecards. Each job evaluates all experiments in one pass over the feed log.

Experiments can overlap and share groups, so a row counts toward every matching experiment and arm.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from feedgauge.functions.metrics import (
    SMOOTHING_VIEWS,
    USER_BUCKETS,
    action_flags,
    ctr,
    pooled_ctr,
    smoothed_ctr,
    user_bucket,
)
from feedgauge.functions.rows import explode_records
from feedgauge.operators import experiments, resampling
from feedgauge.operators.experiments import EXPERIMENT_ARM_KEYS, ExperimentList
from feedgauge.operators.resampling import DEFAULT_REPLICATES
from feedgauge.operators.significance import (
    ALPHA,
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    VARIANCE_COLUMNS,
    WELCH_COLUMNS,
    mann_whitney_test,
    welch_test,
)
from feedgauge.sources.logs import read_feed, read_table
from feedgauge.sources.schemas import EXPERIMENTS
from feedgauge.sources.workspace import materialize

EXPERIMENT_KEYS = ["experiment_id"]
USER_METRICS = ("ctr", "smoothed_ctr", "likes")
BUCKET_TESTS = ("welch_p", "rank_p")


def experiment_group_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute pre-test balance checks: arm sizes, user overlap and the top user's view share."""
    experiment_list, arm_events = _read_arm_rows(spark, source)
    actions = arm_events.select(*EXPERIMENT_ARM_KEYS, "user_id", *action_flags())
    return experiments.compute_arm_balance(experiment_list.with_every_arm(actions))


def experiment_welch_scorecard(
    spark: SparkSession, source: str, smoothing: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Run Welch's t-tests on per-user CTR, smoothed CTR and likes, with uncorrected p-values."""
    experiment_list, arm_events = _read_arm_rows(spark, source)
    user_counts = experiments.user_counts(arm_events, EXPERIMENT_ARM_KEYS)
    user_rates = experiments.with_rates(
        user_counts, EXPERIMENT_ARM_KEYS, experiment_list.arm_count, smoothing
    )
    users = experiment_list.with_every_arm(user_rates)
    samples = experiments.unpivot_measures(
        users, EXPERIMENT_ARM_KEYS, "metric", USER_METRICS
    )
    group_keys = [*EXPERIMENT_KEYS, "metric"]
    return welch_test(samples, group_keys).select(
        *group_keys, *SIZE_COLUMNS, *MEAN_COLUMNS, *VARIANCE_COLUMNS, *WELCH_COLUMNS
    )


def experiment_rank_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run Mann-Whitney tests on per-user CTR to detect shifts that may not change the mean."""
    experiment_list, arm_events = _read_arm_rows(spark, source)
    samples = experiments.user_counts(arm_events, EXPERIMENT_ARM_KEYS).withColumn(
        "value", ctr()
    )
    return mann_whitney_test(experiment_list.with_every_arm(samples), EXPERIMENT_KEYS)


def experiment_bucket_tests(
    spark: SparkSession, source: str, buckets: int = USER_BUCKETS
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on the pooled CTR of each arm's user hash buckets."""
    experiment_list = _read_experiments(spark, source)
    daily_counts = experiment_list.daily_counts(
        read_feed(spark, source, *experiment_list.days), user_bucket(buckets)
    )
    buckets = daily_counts.groupBy(*EXPERIMENT_ARM_KEYS, "bucket").agg(
        pooled_ctr().alias("bucket_ctr")
    )
    return _run_bucket_tests(experiment_list, buckets)


def bootstrap_ctr_difference(
    spark: SparkSession,
    source: str,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute control minus test pooled CTR, with a 95% bootstrap interval and a verdict.

    Experiments are omitted unless both arms have views, since the difference is otherwise undefined.
    """
    _, arm_events = _read_arm_rows(spark, source)
    return _compute_bootstrap_interval(
        experiments.user_counts(arm_events, EXPERIMENT_ARM_KEYS), replicates, seed
    )


def experiment_daily_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative sample sizes, mean CTRs and Welch's t-test through each experiment day."""
    experiment_list = _read_experiments(spark, source)
    daily_counts = experiment_list.daily_counts(
        read_feed(spark, source, *experiment_list.days), "user_id"
    )
    return experiments.cumulative_welch_test(daily_counts).select(
        *EXPERIMENT_KEYS, "event_date", *SIZE_COLUMNS, *MEAN_COLUMNS, *WELCH_COLUMNS
    )


def experiment_rollout_advice(
    spark: SparkSession,
    source: str,
    alpha: float = ALPHA,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Recommend whether to roll out each experiment's change, based only on pooled CTR.

    Picking the best result from several tests inflates the false positive rate. The advice is
    therefore `roll_out` or `keep_control` only if the bootstrap interval excludes zero and both
    bucket tests are significant; otherwise it is `inconclusive`.
    """
    experiment_list, arm_events = _read_arm_rows(spark, source)
    user_counts = materialize(experiments.user_counts(arm_events, EXPERIMENT_ARM_KEYS))
    test_results = _run_bucket_tests(
        experiment_list,
        experiments.bucket_rates(user_counts, EXPERIMENT_ARM_KEYS, buckets),
    )
    combined_results = test_results.join(
        _compute_bootstrap_interval(user_counts, replicates, seed),
        EXPERIMENT_KEYS,
        "left",
    )
    both_significant = (col("welch_p") < alpha) & (col("rank_p") < alpha)
    advice = (
        when(both_significant & (col("verdict") == "test_higher"), "roll_out")
        .when(both_significant & (col("verdict") == "control_higher"), "keep_control")
        .otherwise("inconclusive")
    )
    return combined_results.select(
        *EXPERIMENT_KEYS,
        "observed_diff",
        "diff_low",
        "diff_high",
        *BUCKET_TESTS,
        advice.alias("advice")
    )


def experiment_setting_sensitivity(
    spark: SparkSession,
    source: str,
    smoothings: Sequence[int] = (1, 5, 20, 100),
    bucket_counts: Sequence[int] = (10, 20, 50, 200),
) -> DataFrame:
    """Run Welch's t-test for each experiment across smoothing strengths and bucket counts.

    A test's outcome is the direction of the difference if significant, and none otherwise. `flips`
    flags settings whose outcome differs from the default's, indicating sensitivity to the setting.
    """
    experiment_list, arm_events = _read_arm_rows(spark, source)
    user_counts = materialize(experiments.user_counts(arm_events, EXPERIMENT_ARM_KEYS))
    group_keys = [*EXPERIMENT_KEYS, "setting", "setting_value", "is_usual", "is_asked"]
    setting_value = col("setting_value")

    def explode_settings(
        users: DataFrame, name: str, requested: Sequence[int], default: int
    ) -> DataFrame:
        settings = explode_records(
            {
                "setting": name,
                "setting_value": v,
                "is_usual": v == default,
                "is_asked": v in requested,
            }
            for v in sorted({*requested, default})
        )
        return experiment_list.with_every_arm(users).select("*", settings)

    user_rates = experiments.with_rates(
        user_counts, EXPERIMENT_ARM_KEYS, experiment_list.arm_count
    )
    smoothed = explode_settings(user_rates, "smoothing", smoothings, SMOOTHING_VIEWS)
    smoothed = smoothed.select(
        *group_keys, "arm", smoothed_ctr("group_ctr", setting_value).alias("value")
    )
    buckets = explode_settings(user_counts, "buckets", bucket_counts, USER_BUCKETS)
    buckets = (
        buckets.groupBy(*group_keys, "arm", user_bucket(setting_value))
        .agg(pooled_ctr())
        .drop("bucket")
    )
    test_results = welch_test(smoothed.union(buckets), group_keys)

    outcome = when(col("p_value") < ALPHA, signum("t_stat")).otherwise(0)
    default_outcome = F.max(when(col("is_usual"), outcome)).over(
        Window.partitionBy(*group_keys[:2])
    )
    flagged_results = test_results.withColumn(
        "flips", outcome != default_outcome
    ).filter("is_asked")
    return flagged_results.select(
        *group_keys[:3], *SIZE_COLUMNS, "t_stat", "p_value", "flips"
    )


def _read_experiments(spark: SparkSession, source: str) -> ExperimentList:
    return ExperimentList(read_table(spark, source, EXPERIMENTS))


def _read_arm_rows(
    spark: SparkSession, source: str
) -> tuple[ExperimentList, DataFrame]:
    experiment_list = _read_experiments(spark, source)
    return experiment_list, experiment_list.arm_rows(
        read_feed(spark, source, *experiment_list.days)
    )


def _run_bucket_tests(
    experiment_list: ExperimentList, bucket_rates: DataFrame
) -> DataFrame:
    samples = experiment_list.with_every_arm(
        bucket_rates.withColumnRenamed("bucket_ctr", "value")
    )
    welch = welch_test(samples, EXPERIMENT_KEYS).withColumnRenamed("p_value", "welch_p")
    mann_whitney = (
        mann_whitney_test(samples, EXPERIMENT_KEYS)
        .withColumnRenamed("p_value", "rank_p")
        .drop(*SIZE_COLUMNS)
    )
    return welch.select(*EXPERIMENT_KEYS, *SIZE_COLUMNS, "t_stat", "welch_p").join(
        mann_whitney, EXPERIMENT_KEYS
    )


def _compute_bootstrap_interval(
    user_counts: DataFrame, replicates: int, seed: int
) -> DataFrame:
    resampled = resampling.poisson_bootstrap(
        user_counts, EXPERIMENT_ARM_KEYS, replicates, seed
    )
    return resampling.compute_confidence_interval(
        resampling.compute_rate_differences(resampled, EXPERIMENT_KEYS), EXPERIMENT_KEYS
    )
