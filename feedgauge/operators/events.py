"""Union both logs into one event table, so jobs that use both need one aggregation and no join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from feedgauge.functions.metrics import action_counts
from feedgauge.sources.schemas import FEED, MESSAGES


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs, batch or streaming, flagging the source with `in_feed`."""
    return feed.withColumn("in_feed", lit(True)).unionByName(
        messages.withColumn("in_feed", lit(False)), allowMissingColumns=True
    )


def log_name() -> Column:
    """Return the source table name for a row of `union_app_events`."""
    return when(col("in_feed"), FEED).otherwise(MESSAGES).alias("log_name")


def event_counts() -> list[Column]:
    """Return the `feed_rows`, `views`, `likes` and `sent_messages` aggregates for unioned logs."""
    messages = count_if(~col("in_feed")).alias("sent_messages")
    return [count_if("in_feed").alias("feed_rows"), *action_counts(), messages]
