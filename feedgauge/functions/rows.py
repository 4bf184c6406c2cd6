"""Helpers to explode a row into a small, fixed number of rows and repartition the result."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_values(values: Iterable[Any]) -> Column:
    """Generate one row per value. Values may be literals or columns."""
    return explode(array(*map(lit, values)))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per record and one column per field. Values may be literals or columns."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def build_parameter_grid(spark: SparkSession, **options: Iterable[Any]) -> DataFrame:
    """Return a DataFrame with one row per combination of option values."""
    grid_df = spark.range(1, numPartitions=1).drop("id")
    for name, values in options.items():
        grid_df = grid_df.withColumn(name, explode_values(values))
    return grid_df


def repartition_across_cores(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small, compute-heavy data across all cores; size-based partitioning wouldn't."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )
