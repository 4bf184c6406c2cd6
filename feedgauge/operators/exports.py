"""Parse, validate and cast tab-separated log exports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, isnull, lit, nullif, when
from pyspark.sql.types import DataType, StructField

from feedgauge.sources.schemas import INT, LONG, SCHEMAS, TIME

NULL_MARKER = "\\N"
REQUIRED_FIELDS = ("user_id", "time")
# The only accepted formats. A cast alone would also allow whitespace, plus signs and other formats.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TYPE_PATTERNS = {INT: INTEGER_PATTERN, LONG: INTEGER_PATTERN, TIME: TIMESTAMP_PATTERN}


def exported_fields(log_name: str) -> list[StructField]:
    """Return the schema fields present in an export line, in order."""
    return [field for field in SCHEMAS[log_name] if field.name != "arrived_at"]


def parse_lines(lines: DataFrame, log_name: str) -> DataFrame:
    """Deduplicate and parse a log's export lines; typed fields are null unless `status` is ok.

    The status is the first match among bad_shape (null payload or wrong field count),
    bad_value (a field is invalid for its type), missing_key (null user or time) and ok.
    """
    fields = exported_fields(log_name)
    deduplicated = lines.filter(col("log_name") == log_name).dropDuplicates(["line_id"])
    split = deduplicated.withColumn("parts", F.split("payload", "\t"))
    raw_values = {
        field.name: nullif(get("parts", position), lit(NULL_MARKER))
        for position, field in enumerate(fields)
    }
    typed = split.withColumns(
        {f.name: _cast_if_valid(raw_values[f.name], f.dataType) for f in fields}
    )

    cast_failures = (
        text.isNotNull() & col(name).isNull() for name, text in raw_values.items()
    )
    status = (
        when(~array_size("parts").eqNullSafe(len(fields)), "bad_shape")
        .when(reduce(or_, cast_failures), "bad_value")
        .when(reduce(or_, map(isnull, REQUIRED_FIELDS)), "missing_key")
        .otherwise("ok")
    )
    valid_fields = [
        when(col("status") == "ok", col(name)).alias(name) for name in raw_values
    ]
    validated = typed.withColumn("status", status)
    return validated.select("line_id", "status", *valid_fields, "payload", "arrived_at")


def _cast_if_valid(text: Column, data_type: DataType) -> Column:
    if data_type not in TYPE_PATTERNS:
        return text
    return when(text.rlike(TYPE_PATTERNS[data_type]), text.try_cast(data_type))
