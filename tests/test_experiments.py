from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from feedgauge import plans
from feedgauge.operators import resampling
from feedgauge.plans.scorecards_sql import ARM_ROWS
from tests import brute_force as slow
from tests.brute_force import counts, select_fields, rates
from tests.support import (
    assert_rows_equal,
    make_experiment,
    index_by_key,
    make_user_actions,
    to_records,
    sql,
)

SAMPLE_SIZE_COLUMNS = ("n_control", "n_test")
TREND_COLUMNS = (
    *SAMPLE_SIZE_COLUMNS,
    "mean_control",
    "mean_test",
    "t_stat",
    "df",
    "p_value",
)


@cache
def feed_experiment(source):
    """Return the feed rows for the control and test groups."""
    rows = slow.feed_rows(source, "2025-01-31", "2025-02-06")
    return [[row for row in rows if row["exp_group"] == group] for group in (1, 2)]


@cache
def listed_experiments(source):
    """Return the control and test arm rows, keyed by experiment ID."""
    arms = {
        row["experiment_id"]: ([], [])
        for row in to_records(sql(source, "FROM experiments"))
    }
    for row in to_records(sql(source, ARM_ROWS)):
        arms[row["experiment_id"]][row["arm"] == "test"].append(row)
    return arms


def bucket_rates(rows):
    return rates(counts(rows, slow.bucket_of))


def test_analysis_runs_five_tests_and_a_bootstrap(spark, source):
    arms = feed_experiment(source)
    user_counts = [counts(rows) for rows in arms]
    methods = index_by_key(plans.ab_test_analysis(spark, source), "method")
    bootstrap = methods.pop("bootstrap")

    def build_expected_row(method, test_fn, statistic, samples):
        result = test_fn(*samples)
        stats = {"statistic": result[statistic], "diff_low": None, "diff_high": None}
        return {
            "method": method,
            **select_fields(result, *SAMPLE_SIZE_COLUMNS, "p_value"),
            **stats,
        }

    expected = [
        build_expected_row("welch_ctr", slow.welch, "t_stat", map(rates, user_counts)),
        build_expected_row(
            "welch_smoothed",
            slow.welch,
            "t_stat",
            map(slow.smoothed_rates, user_counts),
        ),
        build_expected_row(
            "welch_bucket", slow.welch, "t_stat", map(bucket_rates, arms)
        ),
        build_expected_row(
            "rank_ctr", slow.mann_whitney, "u_stat", map(rates, user_counts)
        ),
        build_expected_row(
            "rank_bucket", slow.mann_whitney, "u_stat", map(bucket_rates, arms)
        ),
    ]
    assert_rows_equal(methods.values(), expected)
    assert [bootstrap[column] for column in SAMPLE_SIZE_COLUMNS] == [
        len(arm) for arm in user_counts
    ]
    assert bootstrap["p_value"] is None
    if not all(map(rates, user_counts)):
        assert (
            bootstrap["statistic"]
            is bootstrap["diff_low"]
            is bootstrap["diff_high"]
            is None
        )
    else:
        reference_diffs = slow.bootstrap_differences(*user_counts)
        observed_diff = slow.overall_rate(user_counts[0]) - slow.overall_rate(
            user_counts[1]
        )
        assert bootstrap["statistic"] == pytest.approx(observed_diff)
        assert slow.is_near_percentile(
            bootstrap["diff_low"], reference_diffs, 2.5, 1.75
        )
        assert slow.is_near_percentile(
            bootstrap["diff_high"], reference_diffs, 97.5, 1.75
        )


def test_analysis_writes_diagnostic_tables(spark, sample, out):
    results = index_by_key(plans.ab_test_analysis(spark, sample, output=out), "method")
    balance = index_by_key(spark.read.parquet(f"{out}/balance"), "arm")
    assert balance["control"]["users"] == results["bootstrap"]["n_control"]

    histogram_totals = (
        spark.read.parquet(f"{out}/histograms").groupBy("measure", "arm").sum("count")
    )
    histogram_totals = {
        (measure, arm): total for measure, arm, total in histogram_totals.collect()
    }
    assert histogram_totals["ctr", "test"] == results["welch_ctr"]["n_test"]
    assert (
        histogram_totals["smoothed_ctr", "test"] == results["welch_smoothed"]["n_test"]
    )
    assert (
        histogram_totals["bucket_ctr", "control"]
        == results["welch_bucket"]["n_control"]
    )
    assert (
        histogram_totals["global_ctr", "control"]
        == histogram_totals["diff", None]
        == 2_000
    )

    differences = spark.read.parquet(f"{out}/bootstrap_differences").toPandas()["diff"]
    low, high = np.quantile(differences, [0.025, 0.975])
    assert results["bootstrap"]["diff_low"] == pytest.approx(low)
    assert spark.read.parquet(f"{out}/bootstrap_interval").first().spans_zero == (
        low <= 0 <= high
    )


def test_analysis_rejects_same_control_and_test_group(spark, empty):
    with pytest.raises(ValueError, match="both control and test"):
        plans.ab_test_analysis(spark, empty, control_group=1, test_group=1)


def test_buckets_are_assigned_by_user_hash(spark, source):
    expected = [
        {
            "exp_group": group,
            "bucket": bucket,
            "users": len(
                {row["user_id"] for row in rows if slow.bucket_of(row) == bucket}
            ),
            "likes": likes,
            "views": views,
            "bucket_ctr": likes / views if views else None,
        }
        for group, rows in enumerate(feed_experiment(source), 1)
        for bucket, (likes, views) in counts(rows, slow.bucket_of).items()
    ]
    assert_rows_equal(plans.hash_bucket_ctr(spark, source), expected)


def test_slice_tests_apply_bonferroni_correction(spark, source):
    slices = defaultdict(lambda: ([], []))
    for arm, rows in enumerate(feed_experiment(source)):
        for row in rows:
            for key in slow.get_slices(row):
                slices[key][arm].append(row)
    results = {
        key: slow.welch(*(rates(counts(r)) for r in arms))
        for key, arms in slices.items()
    }
    num_comparisons = sum(result["p_value"] is not None for result in results.values())
    expected = [
        {
            "dimension": dimension,
            "dimension_value": value,
            **select_fields(result, *TREND_COLUMNS),
            "p_adjusted": result["p_value"]
            and min(result["p_value"] * num_comparisons, 1.0),
        }
        for (dimension, value), result in results.items()
        if result["n_control"] or result["n_test"]
    ]
    assert_rows_equal(plans.experiment_slice_tests(spark, source), expected)


def test_scorecard_has_three_tests_for_every_experiment(spark, source):
    metrics = {
        "ctr": rates,
        "smoothed_ctr": slow.smoothed_rates,
        "likes": lambda user_counts: [likes for likes, _ in user_counts.values()],
    }
    expected = [
        {
            "experiment_id": experiment_id,
            "metric": name,
            **slow.welch(*(metric_fn(counts(r)) for r in arms)),
        }
        for experiment_id, arms in listed_experiments(source).items()
        for name, metric_fn in metrics.items()
    ]
    assert_rows_equal(plans.experiment_welch_scorecard(spark, source), expected)


def test_rank_tests_cover_every_experiment(spark, source):
    expected = [
        {
            "experiment_id": experiment_id,
            **slow.mann_whitney(*(rates(counts(rows)) for rows in arms)),
        }
        for experiment_id, arms in listed_experiments(source).items()
    ]
    assert_rows_equal(plans.experiment_rank_tests(spark, source), expected)


def test_bucket_tests_cover_every_experiment(spark, source):
    expected = []
    for experiment_id, arms in listed_experiments(source).items():
        samples = [bucket_rates(rows) for rows in arms]
        welch = slow.welch(*samples)
        mann_whitney = slow.mann_whitney(*samples)
        p_values = {"welch_p": welch["p_value"], "rank_p": mann_whitney.pop("p_value")}
        expected.append(
            {
                "experiment_id": experiment_id,
                "t_stat": welch["t_stat"],
                **mann_whitney,
                **p_values,
            }
        )
    assert_rows_equal(plans.experiment_bucket_tests(spark, source), expected)


def test_daily_trend_matches_welch_test_on_cumulative_data(spark, source):
    expected = []
    for experiment_id, arms in listed_experiments(source).items():
        for day in {row["time"].date() for rows in arms for row in rows}:
            cumulative_counts = (
                counts(row for row in rows if row["time"].date() <= day)
                for rows in arms
            )
            result = select_fields(
                slow.welch(*map(rates, cumulative_counts)), *TREND_COLUMNS
            )
            expected.append(
                {"experiment_id": experiment_id, "event_date": day, **result}
            )
    assert_rows_equal(plans.experiment_daily_trend(spark, source), expected)


def test_bootstrap_sums_match_moments_of_per_user_poisson_weighting(spark, source):
    replicates = plans.poisson_bootstrap_ctr(spark, source).toPandas()
    groups = {
        g: counts(rows) for g, rows in enumerate(feed_experiment(source), 1) if rows
    }
    assert set(replicates.exp_group) == set(groups)
    for group, user_counts in groups.items():
        group_replicates = replicates[replicates.exp_group == group]
        assert sorted(group_replicates.replicate) == list(range(2_000))
        expected_ctr = (
            group_replicates.weighted_likes
            / group_replicates.weighted_views.replace(0, np.nan)
        )
        assert np.allclose(group_replicates.global_ctr, expected_ctr, equal_nan=True)
        sums = group_replicates[["weighted_likes", "weighted_views"]].to_numpy()
        count_matrix = np.array(list(user_counts.values()))
        covariance = count_matrix.T @ count_matrix
        variance = covariance.diagonal()
        assert (
            abs(sums.mean(axis=0) - count_matrix.sum(axis=0))
            <= 5 * np.sqrt(variance / 2_000)
        ).all()
        assert sums.var(axis=0) == pytest.approx(variance, rel=0.2)
        if variance.all():
            correlation = covariance[0, 1] / np.sqrt(variance.prod())
            assert np.corrcoef(sums.T)[0, 1] == pytest.approx(correlation, abs=0.12)


def test_overall_ctr_histograms_match_binned_buckets_and_replicates(spark, unruly):
    buckets = plans.hash_bucket_ctr(spark, unruly).toPandas()
    replicates = plans.poisson_bootstrap_ctr(spark, unruly).toPandas()
    replicate_ctrs = replicates.pivot(
        index="replicate", columns="exp_group", values="global_ctr"
    )
    measures = {
        "bucket_ctr": dict(list(buckets.groupby("exp_group").bucket_ctr)),
        "global_ctr": dict(replicate_ctrs.items()),
        "diff": {None: replicate_ctrs[1] - replicate_ctrs[2]},
    }
    expected = []
    for measure, groups in measures.items():
        pooled_values = np.concatenate([values.dropna() for values in groups.values()])
        edges = np.linspace(pooled_values.min(), pooled_values.max(), 21)
        for group, values in groups.items():
            bins = np.digitize(values.dropna() + 1e-12, edges[1:-1])
            for bin_index, (low, high) in enumerate(pairwise(edges.tolist())):
                key = {"measure": measure, "exp_group": group, "bin": bin_index}
                count = int((bins == bin_index).sum())
                expected.append(
                    {**key, "bin_low": low, "bin_high": high, "count": count}
                )
    assert_rows_equal(plans.overall_ctr_histograms(spark, unruly), expected)


def test_bootstrap_depends_on_seed_but_not_on_partitioning(spark):
    rows = [
        (arm, user % 70, user % 200)
        for arm in ("control", "test")
        for user in range(900)
    ]
    users_df = spark.createDataFrame(rows, "arm string, likes long, views long")

    def run_bootstrap(df, seed):
        return index_by_key(
            resampling.poisson_bootstrap(df, ["arm"], 50, seed), "arm", "replicate"
        )

    baseline = run_bootstrap(users_df.coalesce(1), 1)
    assert baseline == run_bootstrap(users_df.repartition(7), 1)
    assert baseline != run_bootstrap(users_df, 2)
    assert (
        baseline["control", 0]["weighted_views"]
        != baseline["test", 0]["weighted_views"]
    )


def test_bootstrap_intervals_match_per_user_reference(spark, source):
    actual = index_by_key(
        plans.bootstrap_ctr_difference(spark, source), "experiment_id"
    )
    user_counts = {
        exp_id: [counts(rows) for rows in arms]
        for exp_id, arms in listed_experiments(source).items()
    }
    assert set(actual) == {
        experiment_id
        for experiment_id, arms in user_counts.items()
        if all(map(rates, arms))
    }
    for experiment_id, row in actual.items():
        control, test = user_counts[experiment_id]
        reference_diffs = slow.bootstrap_differences(control, test)
        observed_diff = slow.overall_rate(control) - slow.overall_rate(test)
        assert row["observed_diff"] == pytest.approx(observed_diff)
        assert slow.is_near_percentile(row["diff_low"], reference_diffs, 2.5, 2)
        assert slow.is_near_percentile(row["diff_median"], reference_diffs, 50, 6)
        assert slow.is_near_percentile(row["diff_high"], reference_diffs, 97.5, 2)
        assert (row["verdict"] == "control_higher") == (row["diff_low"] > 0)
        assert (row["verdict"] == "test_higher") == (row["diff_high"] < 0)


def test_rollout_advice_requires_significant_difference(spark, logs):
    likes_by_group = {1: 2, 2: 6, 3: 2}
    feed = [
        row
        for group, base_likes in likes_by_group.items()
        for user in range(80)
        for row in make_user_actions(
            1000 * group + user,
            "2025-02-01",
            10,
            base_likes + user % 3,
            exp_group=group,
        )
    ]
    group_pairs = [(1, 2), (2, 1), (1, 3), (1, 9)]
    experiments = [
        make_experiment(n, "2025-02-01", None, *groups)
        for n, groups in enumerate(group_pairs)
    ]
    advice_df = plans.experiment_rollout_advice(
        spark, logs(feed_actions=feed, experiments=experiments)
    )
    assert [row.advice for row in advice_df.orderBy("experiment_id").collect()] == [
        "roll_out",
        "keep_control",
        "inconclusive",
        "inconclusive",
    ]


def test_rollout_advice_requires_bootstrap_and_both_bucket_tests_to_agree(spark, logs):
    def make_group_actions(group, num_users, likes):
        rows = (
            make_user_actions(u, "2025-02-01", 10, likes + u % 2, exp_group=group)
            for u in range(num_users)
        )
        return [row for user_rows in rows for row in user_rows]

    # One outlier with many views lowers group 2's overall CTR to group 1's but affects only one bucket.
    feed = (
        make_group_actions(1, 80, 2)
        + make_group_actions(2, 80, 6)
        + make_user_actions(999, "2025-02-01", 1_200, 0, exp_group=2)
    )
    # Groups 3 and 4 clearly differ, but three buckets each are too few for a significant rank test.
    feed += make_group_actions(3, 3, 1) + make_group_actions(4, 3, 8)
    experiments = [
        make_experiment(1, "2025-02-01", None, 1, 2),
        make_experiment(2, "2025-02-01", None, 3, 4),
    ]
    advice_df = plans.experiment_rollout_advice(
        spark, logs(feed_actions=feed, experiments=experiments)
    )
    outlier, small_sample = advice_df.orderBy("experiment_id").collect()
    assert (
        max(outlier.welch_p, outlier.rank_p) < 0.05
        and outlier.diff_low < 0 < outlier.diff_high
    )
    assert (
        small_sample.diff_high < 0 and small_sample.welch_p < 0.05 < small_sample.rank_p
    )
    assert outlier.advice == small_sample.advice == "inconclusive"


def test_smoothing_and_bucket_count_are_configurable(spark, unruly):
    arms = feed_experiment(unruly)
    smoothed_t_stat = slow.welch(
        *(slow.smoothed_rates(counts(rows), 40) for rows in arms)
    )["t_stat"]
    bucket_counts = (counts(rows, lambda row: slow.bucket_of(row, 7)) for rows in arms)
    bucketed_t_stat = slow.welch(*map(rates, bucket_counts))["t_stat"]

    methods = index_by_key(
        plans.ab_test_analysis(spark, unruly, smoothing=40, buckets=7), "method"
    )
    scorecard_df = plans.experiment_welch_scorecard(spark, unruly, smoothing=40)
    bucket_tests_df = plans.experiment_bucket_tests(spark, unruly, buckets=7)
    actual = [
        methods["welch_smoothed"]["statistic"],
        methods["welch_bucket"]["statistic"],
        index_by_key(scorecard_df, "experiment_id", "metric")[1, "smoothed_ctr"][
            "t_stat"
        ],
        index_by_key(bucket_tests_df, "experiment_id")[1]["t_stat"],
    ]
    assert actual == pytest.approx([smoothed_t_stat, bucketed_t_stat] * 2)
    assert plans.hash_bucket_ctr(spark, unruly, buckets=7).count() <= 14


def test_sensitivity_runs_welch_test_for_every_setting(spark, source):
    def run_welch_test(arms, setting, value):
        if setting == "smoothing":
            return slow.welch(
                *(slow.smoothed_rates(counts(rows), value) for rows in arms)
            )
        return slow.welch(
            *(rates(counts(rows, lambda r: slow.bucket_of(r, value))) for rows in arms)
        )

    def get_effect_direction(result):
        return (
            np.sign(result["t_stat"])
            if result["t_stat"] and result["p_value"] < 0.05
            else 0
        )

    expected = []
    for experiment_id, arms in listed_experiments(source).items():
        for setting, default, values in (
            ("smoothing", 5, (1, 5, 100)),
            ("buckets", 50, (10,)),
        ):
            for value in values:
                result = run_welch_test(arms, setting, value)
                flips = bool(
                    get_effect_direction(result)
                    != get_effect_direction(run_welch_test(arms, setting, default))
                )
                key = {
                    "experiment_id": experiment_id,
                    "setting": setting,
                    "setting_value": value,
                }
                expected.append(
                    key
                    | select_fields(result, *SAMPLE_SIZE_COLUMNS, "t_stat", "p_value")
                    | {"flips": flips}
                )
    actual_df = plans.experiment_setting_sensitivity(spark, source, (1, 5, 100), (10,))
    assert_rows_equal(actual_df, expected, tolerance=1e-6)
