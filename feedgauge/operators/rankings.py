"""Top-N rankings of posts, senders and receivers. Ties break by ascending id for determinism."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lit,
    nullifzero,
    row_number,
)

from feedgauge.functions.metrics import action_flags, sum_columns
from feedgauge.functions.periods import week_of
from feedgauge.functions.rows import explode_records
from feedgauge.operators.joins import lookup_join
from feedgauge.sources.workspace import materialize

DEFAULT_TOP_N = 100
USER_WEEK_KEYS = ["user_id", "week_start"]


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group with a zero-based `row_index`.

    Spark applies the per-group limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked = df.withColumn("rank", rank).filter(col("rank") <= top_n)
    non_key_cols = [name for name in df.columns if name not in by]
    return ranked.select(*by, (col("rank") - 1).alias("row_index"), *non_key_cols)


def get_top_messengers(messages: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each week's top `senders` and `receivers`, counting only messages with a receiver."""
    participants = messages.select(
        _week_start_col(),
        "receiver_id",
        explode_records(
            [
                {"list_name": "senders", "user_id": col("user_id")},
                {"list_name": "receivers", "user_id": col("receiver_id")},
            ]
        ),
    )
    message_counts = (
        participants.dropna(subset="user_id")
        .groupBy("week_start", "list_name", "user_id")
        .agg(count("receiver_id").alias("messages"))
    )
    return get_top_n_per_group(
        message_counts,
        ["week_start", "list_name"],
        [desc("messages"), asc("user_id")],
        top_n,
    )


def get_post_actions(feed: DataFrame) -> DataFrame:
    """Return feed rows with a non-null `post_id`, with their week and 0/1 `views` and `likes` flags."""
    return feed.dropna(subset="post_id").select(
        "user_id", _week_start_col(), "post_id", *action_flags()
    )


def compute_weekly_weights(actions: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the post action `count` and cumulative message count (`weight`) per user and week.

    The weight is null before a user's first message. Those weeks are kept because `apply_weights`
    uses their `count` to mitigate join skew from highly active users.
    """
    events = actions.select(*USER_WEEK_KEYS, lit(True).alias("in_feed")).union(
        messages.select("user_id", _week_start_col(), lit(False))
    )
    weekly_counts = events.groupBy(*USER_WEEK_KEYS).agg(
        count_if("in_feed").alias("count"), count_if(~col("in_feed")).alias("sent")
    )
    cumulative_sent = F.sum("sent").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    weights = weekly_counts.withColumn("weight", nullifzero(cumulative_sent)).filter(
        "count > 0"
    )
    return weights.select(*USER_WEEK_KEYS, "weight", "count")


def apply_weights(actions: DataFrame, weights: DataFrame) -> DataFrame:
    """Multiply each action's likes and views by its user's `weight`, dropping actions without one.

    Weights are per user, or per user and week from `compute_weekly_weights`. Weighting by message
    count is equivalent to joining actions to messages on user, but avoids the many-to-many fan-out.
    """
    weights = materialize(weights)
    join_keys = [name for name in USER_WEEK_KEYS if name in weights.columns]
    key_counts = weights if "count" in weights.columns else None
    lookup = weights.dropna(subset="weight").select(*join_keys, "weight")
    joined = lookup_join(actions, lookup, join_keys, key_counts=key_counts)
    return joined.withColumns(
        {name: col(name) * col("weight") for name in ("likes", "views")}
    )


def top_posts(actions: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each week's top posts by likes, then views, from the output of `get_post_actions`."""
    post_totals = actions.groupBy("week_start", "post_id").agg(
        *sum_columns("likes", "views")
    )
    return get_top_n_per_group(
        post_totals,
        ["week_start"],
        [desc("likes"), desc("views"), asc("post_id")],
        top_n,
    )


def _week_start_col() -> Column:
    return week_of("event_date").alias("week_start")
