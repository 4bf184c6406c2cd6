"""Helpers for building test sources and comparing results with DuckDB or Python references."""

import math
import os
import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.sources.schemas import SCHEMAS


def get_sample_source_path(name):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_datetime(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_feed_action(user, time, kind="view", arrived=None, **overrides):
    """Build a feed action row. The arrival time defaults to the event time."""
    defaults = {"post_id": 1, "age": 30, "gender": 1, "os": "iOS", "exp_group": 1}
    timestamps = {"time": to_datetime(time), "arrived_at": to_datetime(arrived or time)}
    return {"user_id": user, "action": kind, **timestamps, **defaults, **overrides}


def make_user_actions(user, time, views, likes, **overrides):
    """Build a user's feed action rows with the given numbers of views and likes."""
    return [
        make_feed_action(user, time, kind, **overrides)
        for kind in ["view"] * views + ["like"] * likes
    ]


def message(sender, receiver, time, arrived=None):
    timestamps = {"time": to_datetime(time), "arrived_at": to_datetime(arrived or time)}
    return {"user_id": sender, "receiver_id": receiver, **timestamps}


def make_log_line(line_id, payload, log_name="feed_actions"):
    arrived = datetime(2025, 4, 9)
    return {
        "line_id": line_id,
        "log_name": log_name,
        "payload": payload,
        "arrived_at": arrived,
    }


def make_job_run(run_id, job_name, scheduled_for, started_at=None, outcome="success"):
    timestamps = {
        "scheduled_for": to_datetime(scheduled_for),
        "started_at": to_datetime(started_at or scheduled_for),
    }
    return {
        "run_id": run_id,
        "job_name": job_name,
        "attempt": 1,
        "outcome": outcome,
        **timestamps,
    }


def make_experiment(experiment_id, start, end, control_group=1, test_group=2):
    dates = {
        "start_date": date.fromisoformat(start),
        "end_date": end and date.fromisoformat(end),
    }
    return {
        "experiment_id": experiment_id,
        "control_group": control_group,
        "test_group": test_group,
        **dates,
    }


def append_rows(source, **tables):
    """Append a Parquet file to each given source table and create other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(source) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(schema)
            arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
            staging_path = table_dir / f".{uuid.uuid4().hex}"
            pq.write_table(arrow_table, staging_path)
            staging_path.rename(table_dir / f"{staging_path.name[1:]}.parquet")
    return str(source)


def sql(source, query):
    """Run a DuckDB query over the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(source) / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def to_records(rows):
    """Convert a DataFrame, Arrow table or iterable of dicts to a list of dicts."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def index_by_key(rows, *key_cols):
    """Index rows by the key columns, asserting that each key is unique."""
    rows = to_records(rows)
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key is repeated"
    return rows_by_key


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats with a relative tolerance."""

    def sort_key(row):
        exact_values = [
            repr(value)
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]
        return exact_values, [
            value for _, value in sorted(row.items()) if isinstance(value, float)
        ]

    actual, expected = (
        sorted(to_records(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        for name, value in expected_row.items():
            matches = actual_row[name] == value
            if isinstance(value, float) and actual_row[name] is not None:
                abs_tolerance = (
                    0 if name.startswith("p_") or name.endswith("_p") else 1e-12
                )
                matches = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=abs_tolerance
                )
            assert matches, f"{name}: {actual_row} instead of {expected_row}"


def assert_matches_sql(result_df, source, query):
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual = result_df.toArrow()
    expected = sql(source, query)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert_rows_equal(actual, expected)


def list_data_files(directory):
    """List the data files under a directory. Spark gives every file it writes a unique name."""
    return sorted(Path(directory).rglob("part-*"))


def simulate_executor_data_loss(spark):
    """Unregister the local executor's shuffle outputs and remove its cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def generate_edge_case_tables(seed=5):
    """Generate synthetic edge-case tables: key skew (one user has a third of the rows), empty days
    and weeks, boundary timestamps, nulls, duplicates, and late or early arrivals."""
    choice = random.Random(seed).choice
    start = datetime(2025, 1, 3)
    days = [
        d
        for d in range(96)
        if not 45 <= d < 60 and (d % 7 == 0 or d % 3 == 0 or d > 84)
    ]
    seconds = [0, 899, 900, 9_000, 69_299, 69_300, 69_750, 70_199, 70_200, 86_399]
    delays = [0, 0, 0, 1, 1, 150.5, 900, -5, 82_801, 169_200, 200_000, 900_000]

    def sample_timestamps():
        time = start + timedelta(days=choice(days), seconds=choice(seconds))
        return time, time + timedelta(seconds=choice(delays))

    def sample_user_id(time):
        user_ids = range(-3, 10 + (time - start).days)
        return choice([2**62, choice(user_ids), choice(user_ids[-12:])])

    feed, messages = [], []
    for _ in range(5_000):
        time, arrived = sample_timestamps()
        row = make_feed_action(
            sample_user_id(time),
            time,
            choice(["view"] * 5 + ["like"] * 3 + [None, "", "View", "like "]),
            arrived,
            post_id=choice([None, 7, choice(range(400)), choice(range(400))]),
            age=choice([None, -1, 0, 25, 25, 26]),
            gender=choice([None, 0, 1, 2]),
            os=choice([None, "", "iOS", "iOS", "iOS ", "Андроид", "a/b=c", "x" * 500]),
            exp_group=choice([None, 0, 1, 1, 2, 2, 3]),
        )
        feed += [row] * choice([1, 1, 1, 2])
    for _ in range(1_200):
        time, arrived = sample_timestamps()
        sender = choice([sample_user_id(time), sample_user_id(time), 5_000])
        receiver = choice(
            [None, sender, 9_000, sample_user_id(time), sample_user_id(time)]
        )
        messages += [message(sender, receiver, time, arrived)] * choice([1, 1, 1, 3])

    # The export lines are synthetic test data, and most are intentionally malformed.
    feed_fields = ["1", "2", "view", "2025-04-09 10:00:00", "30", "1", "iOS", "2"]
    message_fields = ["1", "2", "2025-04-10 23:59:59"]
    edge_values = [
        "\\N",
        "",
        " 1",
        "+1",
        "-0",
        "007",
        "1.0",
        "1e3",
        "٣",
        "1\n",
        "a\tb",
        "2147483648",
    ]
    edge_values += [
        "9" * 19,
        "2025-02-29 00:00:00",
        "2024-02-29 00:00:00",
        "2025-04-09 24:00:00",
    ]
    edge_values += ["2025-04-09T10:00:00", "2025-4-9 10:00:00", "2025-04-09 10:00:60"]
    lines = []
    for log_name, fields in (
        ("feed_actions", feed_fields),
        ("message_actions", message_fields),
    ):
        payloads = [
            None,
            "",
            "\t".join(fields),
            "\t".join(fields),
            "\t".join(fields[1:]),
        ]
        for position in range(len(fields)):
            before, after = fields[:position], fields[position + 1 :]
            payloads += ["\t".join([*before, value, *after]) for value in edge_values]
        for payload in payloads:
            lines += [make_log_line(len(lines), payload, log_name)] * choice([1, 2])

    runs = []
    for day in range(84, 99):
        midnight = start + timedelta(days=day)
        for hours in (23, 23, choice([23, 25, 80])):
            timestamps = (midnight + timedelta(hours=h) for h in (23, hours))
            runs.append(
                make_job_run(
                    len(runs),
                    "daily_slices",
                    *timestamps,
                    choice(["success", "failed", None]),
                )
            )
        for second in (0, 900, 70_199, 70_200, 71_100):
            runs.append(
                make_job_run(
                    len(runs), "anomaly_alerts", midnight + timedelta(seconds=second)
                )
            )

    return {
        "feed_actions": feed,
        "message_actions": messages,
        "export_lines": [*lines, make_log_line(len(lines), "1", "Feed_actions")],
        "job_runs": runs,
        "experiments": [
            make_experiment(1, "2025-01-31", "2025-02-06"),
            make_experiment(2, "2025-02-10", None, 2, 1),
            make_experiment(3, "2025-01-10", "2025-01-10", 3, 3),
            make_experiment(4, "2025-03-01", "2025-02-01"),
            make_experiment(5, "2025-01-01", "2025-01-31", 1, 9),
            make_experiment(6, "2026-01-01", None),
        ],
    }
