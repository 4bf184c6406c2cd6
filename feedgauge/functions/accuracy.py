"""Forecast error metrics, aggregated over rows with an actual `hau` and a `prediction`.

Ratios are fractions, not percentages. A metric is null with no values or a zero denominator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, sqrt, try_divide


def smape(prediction_col: str = "prediction") -> Column:
    """Return the symmetric MAPE, ignoring rows where actual and prediction are both 0."""
    error = F.abs(col("hau") - col(prediction_col))
    relative_error = try_divide(2 * error, F.abs("hau") + F.abs(prediction_col))
    # Decimal sums are order-independent, so choosing between close candidates is deterministic.
    return avg(relative_error.cast("decimal(19, 18)")).cast("double")


def accuracy_metrics() -> list[Column]:
    """Return six error metrics. `rmsse` scales squared errors by the training `error_scale`."""
    error = F.abs(col("hau") - col("prediction")).cast("double")
    return [
        avg(error).alias("mae"),
        avg(error * error).alias("mse"),
        avg(try_divide(error, "hau")).alias("mape"),
        smape().alias("smape"),
        try_divide(F.sum(error), F.sum("hau")).alias("wmape"),
        sqrt(avg(try_divide(error * error, "error_scale"))).alias("rmsse"),
    ]


def bic() -> Column:
    """Return the Bayesian information criterion, or null for a perfect fit."""
    hours = col("train_hours")
    return hours * log(col("train_sse") / hours) + col("parameter_count") * log(hours)
