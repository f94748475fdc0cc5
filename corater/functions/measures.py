"""Column expressions for similarities, weights and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    date_from_unix_date,
    floor,
    lit,
    rint,
    sqrt,
    try_divide,
    unix_seconds,
    when,
    zip_with,
)

from corater.functions.validity import MAX_STARS

ZERO_TOLERANCE = 1e-9
SECONDS_PER_DAY = 86_400


def jaccard(n_common: Column, size_1: Column, size_2: Column) -> Column:
    """Compute Jaccard similarity (intersection over union); null if either size is null."""
    return n_common / (size_1 + size_2 - n_common)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def snap_to_zero(value: Column) -> Column:
    """Set values within ``ZERO_TOLERANCE`` of zero to exactly zero, removing floating-point cancellation error."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def rounded_sort_key(value: Column) -> Column:
    """Build a sort key rounded to nine decimals, so that summation order cannot affect the ranking.

    ``rint`` stays in floating point, whereas ``round`` would allocate a decimal object for every row.
    """
    return rint(value * 1e9)


def deviation(stars: Column, mean: Column) -> Column:
    """Return ``stars - mean``, or exactly zero if the difference is within the mean's floating-point error."""
    diff = stars - mean
    return when(F.abs(diff) <= 1e-13 * F.abs(mean), 0.0).otherwise(diff)


def pearson(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute Pearson correlation from sums of deviation products; null if either sum of squares is zero."""
    return snap_to_zero(try_divide(sum_xy, sqrt(sum_xx * sum_yy)))


def mean_gap_weight(mean_1: Column, mean_2: Column) -> Column:
    """Compute the fallback weight for pairs with too few co-raters: 1 for equal means, decreasing as they diverge."""
    return snap_to_zero((MAX_STARS - F.abs(mean_1 - mean_2)) / MAX_STARS)


def blend(
    cf_prediction: Column, model_prediction: Column, cf_weight: float | Column
) -> Column:
    """Return the weighted average of the neighbour and model predictions, giving ``cf_weight`` to the former."""
    return cf_weight * cf_prediction + (1 - cf_weight) * model_prediction


def rmse(prediction: Column) -> Column:
    """Aggregate the root mean squared error against ``stars``."""
    error = prediction - col("stars")
    return sqrt(avg(error * error))


def mae(prediction: Column) -> Column:
    """Aggregate the mean absolute error against ``stars``."""
    return avg(F.abs(prediction - col("stars")))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
