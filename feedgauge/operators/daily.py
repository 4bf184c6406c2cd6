"""Daily aggregates at the user, slice and app level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    rank,
    row_number,
    when,
)

from feedgauge.functions.metrics import action_counts, ctr, profile_columns, sum_columns
from feedgauge.functions.rows import explode_records
from feedgauge.operators.events import union_app_events, event_counts
from feedgauge.operators.slicing import DIMENSIONS, SLICE_KEYS, explode_slices
from feedgauge.sources.workspace import materialize

USER_DAY_KEYS = ["event_date", "user_id"]
# Named from the other party's side: what others *received* from the user, and *sent* to them.
MESSAGE_MEASURES = (
    "users_received",
    "messages_received",
    "users_sent",
    "messages_sent",
)
MEASURES = ("views", "likes", *MESSAGE_MEASURES)


def aggregate_feed_profiles(
    feed: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count views and likes per day, user and profile. A user can have several profiles per day.

    `also` lists additional aggregates to compute in the same pass.
    """
    rows = feed.select(*by, *USER_DAY_KEYS, *profile_columns(), "action")
    return rows.groupBy(*by, *USER_DAY_KEYS, "age", "gender", "os").agg(
        *action_counts(), *also
    )


def aggregate_conversations(
    messages: DataFrame, *, weight: str | None = None
) -> DataFrame:
    """Count messages per day, sender and receiver. The receiver may be null.

    This is the first stage of the distinct user count. Grouping by both parties avoids skew from
    hot receivers such as a help desk. Each row counts as one message unless `weight` names a
    column of message counts.
    """
    count = F.sum(weight) if weight else F.count("*")
    return messages.groupBy(*USER_DAY_KEYS, "receiver_id").agg(count.alias("messages"))


def aggregate_profiles_and_conversations(
    events: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Aggregate feed profiles and conversations in a single scan of `union_app_events`.

    Messages have no profile and feed rows have no receiver, so grouping by both covers both logs.
    """
    sent = count_if(~col("in_feed")).alias("sent")
    counts = materialize(
        aggregate_feed_profiles(events, ["in_feed", "receiver_id"], also=[sent])
    )
    profiles = counts.filter("in_feed").drop("in_feed", "receiver_id", "sent")
    return profiles, aggregate_conversations(
        counts.filter("not in_feed"), weight="sent"
    )


def aggregate_user_messages(
    conversations: DataFrame, is_new: Column | bool = True
) -> DataFrame:
    """Compute daily incoming and outgoing message measures for every sender and receiver.

    Message totals cover all conversations; distinct user counts cover only those matching `is_new`.
    """
    participants = conversations.select(
        "event_date",
        "messages",
        col("receiver_id").isNotNull().alias("addressed"),
        lit(is_new).alias("is_new"),
        explode_records(
            [
                {"user_id": col("user_id"), "is_sender": True},
                {"user_id": col("receiver_id"), "is_sender": False},
            ]
        ),
    ).dropna(subset="user_id")
    outgoing = col("is_sender") & col("addressed")
    incoming = ~col("is_sender")
    return participants.groupBy(*USER_DAY_KEYS).agg(
        bool_or("is_sender").alias("is_sender"),
        count_if(outgoing & col("is_new")).alias("users_received"),
        F.sum(when(outgoing, col("messages")).otherwise(0)).alias("messages_received"),
        count_if(incoming & col("is_new")).alias("users_sent"),
        F.sum(when(incoming, col("messages")).otherwise(0)).alias("messages_sent"),
    )


def daily_sender_metrics(conversations: DataFrame) -> DataFrame:
    """Return the four daily message measures for users who sent a message that day."""
    return aggregate_user_messages(conversations).filter("is_sender").drop("is_sender")


def user_metrics(profiles: DataFrame, conversations: DataFrame) -> DataFrame:
    """Left join feed profiles to their user's daily message measures, using 0 for non-senders."""
    return profiles.join(
        daily_sender_metrics(conversations), USER_DAY_KEYS, "left"
    ).fillna(0, list(MESSAGE_MEASURES))


def slice_totals(metrics: DataFrame) -> DataFrame:
    """Sum the six measures of `user_metrics` per day and slice in one pass."""
    return (
        explode_slices(metrics)
        .groupBy("event_date", *SLICE_KEYS)
        .agg(*sum_columns(*MEASURES))
    )


def daily_slices(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the reporting table rows for the days present in the logs."""
    return slice_totals(
        user_metrics(aggregate_feed_profiles(feed), aggregate_conversations(messages))
    )


def compute_user_deltas(profiles: DataFrame, conversations: DataFrame) -> DataFrame:
    """Combine new feed profile and conversation aggregates into one table of user-day deltas.

    A conversation increments the distinct user counts only if it `is_first` for that pair and day.
    """
    messages = aggregate_user_messages(conversations, col("is_first"))
    return profiles.unionByName(messages, allowMissingColumns=True)


def slices_of_gains(gains: DataFrame) -> DataFrame:
    """Compute `daily_slices` for a subset of users in one pass over all of their deltas.

    `gains` holds rows from `compute_user_deltas`. Message rows sort before profile rows, so the
    running sums on a profile row are the day's totals. A profile can have one row per batch;
    only the first is assigned the message measures.
    """
    running_window = (
        Window.partitionBy("user_id", "event_date")
        .orderBy(asc_nulls_last("is_sender"), *DIMENSIONS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first = row_number().over(running_window) == rank().over(running_window)
    include_messages = (
        is_first
        & bool_or("is_sender").over(running_window)
        & col("event_date").isNotNull()
    )
    totals = {name: F.sum(name).over(running_window) for name in MESSAGE_MEASURES}
    profiles = gains.withColumns({"takes_messages": include_messages, **totals}).filter(
        "is_sender is null"
    )
    message_columns = {
        name: when(col("takes_messages"), col(name)).otherwise(0) for name in totals
    }
    return slice_totals(profiles.withColumns(message_columns))


def reconcile_messages(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages dropped or overcounted by the slices, per day, dimension and direction.

    A message is reported once for each of its user's profiles in which the dimension is non-null.
    """
    weights = (
        aggregate_feed_profiles(feed)
        .groupBy(*USER_DAY_KEYS)
        .agg(*(F.count(d).alias(d) for d in DIMENSIONS))
    )
    users = aggregate_user_messages(aggregate_conversations(messages)).join(
        weights, USER_DAY_KEYS, "left"
    )
    weighted_counts = users.fillna(0, list(DIMENSIONS)).select(
        "event_date",
        explode_records(
            {
                "dimension": dimension,
                "direction": direction,
                "messages": col(measure),
                "weight": when(col("is_sender"), col(dimension)).otherwise(0),
            }
            for dimension in DIMENSIONS
            for direction, measure in (
                ("outgoing", "messages_received"),
                ("incoming", "messages_sent"),
            )
        ),
    )
    count, weight = col("messages"), col("weight")
    return weighted_counts.groupBy("event_date", "dimension", "direction").agg(
        F.sum(count).alias("messages"),
        F.sum(count * weight).alias("reported"),
        F.sum(when(weight == 0, count).otherwise(0)).alias("lost"),
        F.sum(count * greatest(weight - 1, lit(0))).alias("extra"),
    )


def app_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count feed and messenger events per user and day."""
    return union_app_events(feed, messages).groupBy(*USER_DAY_KEYS).agg(*event_counts())


def app_kpis(user_days: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute daily active users, new users and volumes from `app_user_days`, plus active posts."""
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    is_feed_user = col("feed_rows") > 0
    is_sender = col("sent_messages") > 0
    audience = (
        user_days.withColumn("is_new", col("event_date") == first_day)
        .groupBy("event_date")
        .agg(
            count_if(is_feed_user).alias("feed_users"),
            count_if(is_sender).alias("message_users"),
            count_if(is_feed_user & is_sender).alias("both_users"),
            F.count("*").alias("app_users"),
            count_if("is_new").alias("new_users"),
            *sum_columns("views", "likes", "sent_messages"),
        )
    )
    posts = feed.groupBy("event_date").agg(
        count_distinct("post_id").alias("active_posts")
    )
    return audience.join(posts, "event_date", "left").select(
        *(name for name in audience.columns if name != "sent_messages"),
        ctr().alias("ctr"),
        coalesce("active_posts", lit(0)).alias("active_posts"),
        "sent_messages",
    )
