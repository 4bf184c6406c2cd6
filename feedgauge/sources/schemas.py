"""Input table schemas. Timestamps are in UTC and stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()
BYTES = BinaryType()
DATES = ArrayType(DATE)

FEED = "feed_actions"
MESSAGES = "message_actions"
LOGS = (FEED, MESSAGES)
EXPORT_LINES = "export_lines"
JOB_RUNS = "job_runs"
EXPERIMENTS = "experiments"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    FEED: columns(
        user_id=LONG,
        post_id=LONG,
        action=TEXT,
        time=TIME,
        age=INT,
        gender=INT,
        os=TEXT,
        exp_group=INT,
        arrived_at=TIME,
    ),
    MESSAGES: columns(user_id=LONG, receiver_id=LONG, time=TIME, arrived_at=TIME),
    EXPORT_LINES: columns(line_id=LONG, log_name=TEXT, payload=TEXT, arrived_at=TIME),
    JOB_RUNS: columns(
        run_id=LONG,
        job_name=TEXT,
        scheduled_for=TIME,
        attempt=INT,
        started_at=TIME,
        outcome=TEXT,
    ),
    EXPERIMENTS: columns(
        experiment_id=LONG,
        title=TEXT,
        start_date=DATE,
        end_date=DATE,
        control_group=INT,
        test_group=INT,
    ),
}


class SchemaError(ValueError):
    """Raised when a table doesn't match its declared schema."""


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
