"""Assign feed rows to experiment arms and compute the per-user metrics for significance tests.

*Arm rows* are feed rows with an `arm` (control or test), plus an `experiment_id` if there are
several experiments. `max_groups` is an upper bound on the number of groups formed by `by`; it
determines whether the group totals can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    unix_date,
    when,
)

from feedgauge.functions.metrics import (
    SMOOTHING_VIEWS,
    USER_BUCKETS,
    action_counts,
    ctr,
    pooled_ctr,
    smoothed_ctr,
    sum_columns,
    user_bucket,
)
from feedgauge.functions.rows import explode_records
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.significance import (
    ARMS,
    CONTROL,
    TEST,
    mask_by_arm,
    partial_sum_aggs,
    compute_pooled_moments,
    add_welch_stats,
)

EXPERIMENT_ARM_KEYS = ("experiment_id", "arm")
HISTOGRAM_BINS = 20
# Arms are joined on group and day number modulo this value. This keeps false matches rare and caps
# the number of lookup entries per arm, however long the experiment runs.
CYCLE_DAYS = 256


class ExperimentList:
    """Analyst-defined experiments, with size statistics computed once for join planning.

    `days` holds the earliest start date and the latest end date, which is None if any is ongoing.
    """

    def __init__(self, experiments: DataFrame):
        self.arms = experiments.select(
            "experiment_id",
            "start_date",
            "end_date",
            explode_records(
                {"arm": arm, "exp_group": col(f"{arm}_group")} for arm in ARMS
            ),
        )
        last_day = when(count("end_date") == count("*"), F.max("end_date"))
        capped_days = least(datediff("end_date", "start_date") + 1, lit(CYCLE_DAYS))
        entries = greatest(capped_days, lit(1))
        self.arm_count, self._entries, *self.days = self.arms.agg(
            count("*"), coalesce(F.sum(entries), lit(0)), F.min("start_date"), last_day
        ).first()
        start = unix_date("start_date")
        days = self.arms.withColumn(
            "day", explode(sequence(start, start + entries - 1))
        )
        self._lookup = days.withColumn("day", pmod("day", lit(CYCLE_DAYS)))

    def arm_rows(self, feed: DataFrame) -> DataFrame:
        """Join each feed row, batch or streaming, to every matching experiment and arm."""
        keyed = feed.withColumn("day", pmod(unix_date("event_date"), lit(CYCLE_DAYS)))
        joined = lookup_join(keyed, self._lookup, ["exp_group", "day"], self._entries)
        is_running = col("event_date").between(
            col("start_date"), coalesce("end_date", "event_date")
        )
        return joined.filter(is_running).drop("day", "start_date", "end_date")

    def daily_counts(self, feed: DataFrame, group_key: Column | str) -> DataFrame:
        """Count views and likes per arm, day and `group_key`, aggregating before the join."""
        return self.arm_rows(
            feed.groupBy("exp_group", "event_date", group_key).agg(*action_counts())
        )

    def with_every_arm(self, rows: DataFrame) -> DataFrame:
        """Add a row of nulls per arm, so that experiments without data still get a result."""
        return rows.unionByName(
            self.arms.select(*EXPERIMENT_ARM_KEYS), allowMissingColumns=True
        )


def select_experiment_arms(
    feed: DataFrame, control_group: int, test_group: int
) -> DataFrame:
    """Filter the feed to a single experiment's groups and label each row with its `arm`."""
    if control_group == test_group:
        raise ValueError(f"group {test_group} can't be both control and test")
    arm = when(col("exp_group") == control_group, CONTROL).otherwise(TEST)
    return feed.filter(col("exp_group").isin(control_group, test_group)).withColumn(
        "arm", arm
    )


def user_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count views and likes per group and user, including every user with at least one row."""
    return rows.groupBy(*by, "user_id").agg(*action_counts())


def with_rates(
    users: DataFrame,
    by: Sequence[str],
    max_groups: int,
    smoothing: float = SMOOTHING_VIEWS,
) -> DataFrame:
    """Add `ctr`, the group's overall `group_ctr` and `smoothed_ctr` to `user_counts`."""
    group_rates = users.groupBy(*by).agg(pooled_ctr().alias("group_ctr"))
    user_rates = lookup_join(
        users.withColumn("ctr", ctr()), group_rates, by, max_groups
    )
    return user_rates.withColumn("smoothed_ctr", smoothed_ctr("group_ctr", smoothing))


def bucket_rates(
    users: DataFrame, by: Sequence[str], num_buckets: int = USER_BUCKETS
) -> DataFrame:
    """Aggregate `user_counts` into users, likes, views and `bucket_ctr` per group and hash bucket.

    Bucketed tests compare the pooled CTR, which weights heavy users more, not the mean user CTR.
    """
    totals = (count("*").alias("users"), *sum_columns("likes", "views"))
    return (
        users.groupBy(*by, user_bucket(num_buckets))
        .agg(*totals)
        .withColumn("bucket_ctr", ctr())
    )


def unpivot_measures(
    rows: DataFrame, by: Sequence[str], label_column: str, measures: Sequence[str]
) -> DataFrame:
    """Unpivot `measures` to long format, with names in `label_column` and values in `value`."""
    as_doubles = rows.select(*by, *(col(name).cast("double") for name in measures))
    return as_doubles.unpivot(list(by), list(measures), label_column, "value")


def compute_arm_balance(rows: DataFrame) -> DataFrame:
    """Compute arm size, user overlap and view concentration from arm rows with `action_flags`."""
    arm_aggs = [
        F.sum(mask_by_arm(arm, name)).alias(f"{name}_{arm}")
        for arm in ARMS
        for name in ("views", "likes")
    ]
    users = rows.groupBy("experiment_id", "user_id").agg(*arm_aggs)
    in_both_arms = col("views_control").isNotNull() & col("views_test").isNotNull()
    arm_records = explode_records(
        {"arm": arm, "views": col(f"views_{arm}"), "likes": col(f"likes_{arm}")}
        for arm in ARMS
    )
    arms = (
        users.select("experiment_id", in_both_arms.alias("is_shared"), arm_records)
        .groupBy(*EXPERIMENT_ARM_KEYS)
        .agg(
            count("views").alias("users"),
            count_if(col("views") == 0).alias("users_without_views"),
            count_if("is_shared").alias("shared_users"),
            pooled_ctr().alias("group_ctr"),
            try_divide(F.max("views"), F.sum("views")).alias("top_user_share"),
        )
    )
    share = try_divide(
        "users", F.sum("users").over(Window.partitionBy("experiment_id"))
    )
    return arms.select(
        *EXPERIMENT_ARM_KEYS,
        "users",
        "users_without_views",
        "shared_users",
        share.alias("user_share"),
        "group_ctr",
        "top_user_share",
    )


def compute_histograms(
    samples: DataFrame, by: Sequence[str], num_measures: int, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins per `measure` and group; a measure's groups share bins."""
    value = col("value")
    low = col("low")
    high = col("high")
    samples = samples.dropna(subset="value")
    ranges = samples.groupBy("measure").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    # The epsilon stops floating-point error from moving a value on a bin edge into the lower bin.
    bin_index = floor(try_divide(bins * (value - low), high - low) + 1e-9)
    binned = lookup_join(samples, ranges, ["measure"], num_measures).withColumn(
        "bin", least(coalesce(bin_index, lit(0)), lit(bins - 1))
    )
    counts = array(*(count_if(col("bin") == i) for i in range(bins)))
    histograms = binned.groupBy("measure", *by, "low", "high").agg(
        counts.alias("counts")
    )
    return histograms.select("*", posexplode("counts").alias("bin", "count")).select(
        "measure",
        *by,
        "bin",
        (low + col("bin") * (high - low) / bins).alias("bin_low"),
        (low + (col("bin") + 1) * (high - low) / bins).alias("bin_high"),
        "count",
    )


def cumulative_welch_test(user_days: DataFrame) -> DataFrame:
    """Run Welch's t-test on cumulative user CTRs for each experiment and day of `daily_counts`.

    A user's CTR is valid from one active day until the next. Users are aggregated by that validity
    interval before it is exploded into days, which avoids replicating each user for every day.
    """
    user_window = Window.partitionBy(*EXPERIMENT_ARM_KEYS, "user_id").orderBy(
        "event_date"
    )
    window_columns = {
        "value": try_divide(
            F.sum("likes").over(user_window), F.sum("views").over(user_window)
        ),
        "next_date": lead("event_date").over(user_window),
    }
    intervals = (
        user_days.withColumns(window_columns)
        .groupBy(*EXPERIMENT_ARM_KEYS, "event_date", "next_date")
        .agg(*partial_sum_aggs())
    )

    def is_in_interval(day: Column) -> Column:
        return (day >= col("event_date")) & coalesce(day < col("next_date"), lit(True))

    days = collect_set("event_date").over(Window.partitionBy("experiment_id"))
    partial_sums = intervals.withColumn("days", days).withColumn(
        "day", explode(F.filter("days", is_in_interval))
    )
    results = add_welch_stats(
        compute_pooled_moments(partial_sums, ["experiment_id", "day"])
    )
    return results.withColumnRenamed("day", "event_date")
