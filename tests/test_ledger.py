"""Over many micro-batches, a stream handles only the keys of each and keeps few files."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count_distinct

from feedgauge import streaming
from feedgauge.operators import joins
from feedgauge.plans import slices_sql
from feedgauge.sources.outputs import Output
from feedgauge.sources.workspace import run_concurrently
from feedgauge.streaming import monitoring_sql
from feedgauge.streaming.ledger import SeenKeyStore
from tests.support import make_feed_action, assert_matches_sql, list_data_files, message

BATCHES = 20
# Each stream, its expected result and one of its ledgers.
STREAMS = [
    (streaming.bucket_metrics_stream, monitoring_sql.BUCKET_HISTORY, "bucket_users"),
    (streaming.anomaly_alert_stream, monitoring_sql.ON_TIME_ALERTS, "alert_users"),
    (streaming.daily_slices_stream, slices_sql.DAILY_SLICES, "daily_users"),
]


def test_many_batches_give_the_batch_result_from_few_files(spark, logs, out):
    pick = random.Random(0).choice

    def moments():
        time = datetime(2025, 3, pick([7, 14]), 19, pick(range(30)))
        return time, time + timedelta(days=pick([0, 0, 0, 1, 8]))

    for _ in range(BATCHES):
        feed, messages = [], []
        for time, arrived in (moments() for _ in range(8)):
            who = {"os": pick(["iOS", "Android", None]), "age": pick([30, 30, 31])}
            feed.append(
                make_feed_action(
                    pick(range(25)), time, pick(["view", "like"]), arrived, **who
                )
            )
            messages.append(
                message(pick(range(25)), pick([None, 1, pick(range(9))]), *moments())
            )
        source = logs(feed_actions=feed, message_actions=messages)

    def run(job):
        return lambda: job(
            spark.newSession(), source, f"{out}/{job.__name__}", files_per_batch=1
        )

    results = run_concurrently(spark, *(run(job) for job, _, _ in STREAMS))
    for result, (job, query, ledger) in zip(results, STREAMS):
        assert_matches_sql(result, source, query)
        files = list_data_files(f"{out}/{job.__name__}/{ledger}/event_date=2025-03-07")
        assert len({file.parent for file in files}) == BATCHES.bit_length()
        assert len(files) == BATCHES.bit_length()


@pytest.mark.parametrize("limit", [0, 1, 1_000])
def test_a_batch_meets_only_its_own_keys_and_can_be_repeated(
    spark, out, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    ledger = SeenKeyStore(Output(spark, out), "visits", ["day", "user"])
    summarized = []

    def users_per_day(rows):
        summarized.append(rows.count())
        return rows.groupBy("day").agg(count_distinct("user").alias("users"))

    def change(batch_id, users):
        rows = spark.createDataFrame(
            [(user % 2, user) for user in users], "day int, user long"
        )
        return dict(
            ledger.change_in(users_per_day, ["users"], rows, batch_id).collect()
        )

    assert change(0, range(1_000)) == {0: 500, 1: 500}
    assert change(1, [2, 7, 2_001]) == change(1, [2, 7, 2_001]) == {0: 0, 1: 1}
    assert summarized[1:] == [2, 5, 2, 5]
