import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id
from feedgauge.operators import significance
from tests import brute_force
from tests.support import assert_rows_equal

RNG = np.random.default_rng(3)
CASES = {
    "plain": (RNG.normal(0, 1, 40).tolist(), RNG.normal(0.5, 3, 25).tolist()),
    "ties": (
        (RNG.integers(0, 4, 60) / 3).tolist(),
        (RNG.integers(0, 9, 45) / 6).tolist(),
    ),
    "one band": (
        (0.2 + RNG.random(30) / 1e5).tolist(),
        (0.2 + RNG.random(30) / 1e5).tolist(),
    ),
    "far apart": ([1e9, 2e9, 3e9, 1e12], [-5.0, 0.0, 1e9]),
    "all equal": ([0.1] * 7, [0.1] * 11),
    "two constants": ([0.1] * 7, [0.7] * 11),
    "one constant": ([0.1] * 7, [0.1, 0.3]),
    "same values": ([1.0, 2.0], [1.0, 2.0]),
    "single value": ([0.5], [0.1, 0.2]),
    "empty arm": ([], [0.1, 0.2]),
    "no values": ([], []),
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (case, arm, value)
        for case, arms in CASES.items()
        for arm, values in zip(significance.ARMS, arms)
        for value in [*values, None]
    ]
    return spark.createDataFrame(
        rows, "case string, arm string, value double"
    ).repartition(5)


def test_welch_matches_reference_implementation(samples):
    expected = [
        {"case": case, **brute_force.welch(*arms)} for case, arms in CASES.items()
    ]
    assert_rows_equal(significance.welch_test(samples, ["case"]), expected)


def test_moments_can_be_pooled_from_partial_aggregates(samples):
    filtered_df = samples.filter(col("case") != "one band")
    partition_groups = filtered_df.withColumn("part", spark_partition_id()).groupBy(
        "case", "arm", "part"
    )
    pooled_df = significance.compute_pooled_moments(
        partition_groups.agg(*significance.partial_sum_aggs()), ["case"]
    )
    assert_rows_equal(pooled_df, significance.compute_moments(filtered_df, ["case"]))


def test_mann_whitney_matches_brute_force_pair_count(samples):
    expected = [
        {"case": case, **brute_force.mann_whitney(*arms)}
        for case, arms in CASES.items()
    ]
    assert_rows_equal(significance.mann_whitney_test(samples, ["case"]), expected)
