"""Group contiguous periods into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag


def assign_run_ids(
    periods: DataFrame, by: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add a `run` id shared by contiguous periods within each group.

    Periods within a group must not overlap, so the time range bounds the window partition size.
    """
    window = Window.partitionBy(*by).orderBy(start)
    is_run_start = ~lag(end).over(window).eqNullSafe(start)
    flagged = periods.withColumn("run", is_run_start.cast("long"))
    return flagged.withColumn("run", F.sum("run").over(window))
