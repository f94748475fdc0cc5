"""Column expressions for validating the rows of a ratings table."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MIN_STARS = 1.0
MAX_STARS = 5.0


def has_ids() -> Column:
    """True where both ids are non-null. Ids are opaque: they are never trimmed or case-folded."""
    return col("user_id").isNotNull() & col("business_id").isNotNull()


def is_finite(value: Column) -> Column:
    """False for null, NaN and infinite values. Uses plain comparisons to allow predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def has_stars() -> Column:
    """True where ``stars`` is a finite number, even if it is out of range."""
    return is_finite(col("stars"))


def is_out_of_range(stars: Column) -> Column:
    """True for a finite value outside the one-to-five scale."""
    return is_finite(stars) & ~stars.between(MIN_STARS, MAX_STARS)


def event_status() -> Column:
    """Return the first validation error of a feed event, or ``'ok'`` if it is valid."""
    return (
        when(~has_ids(), "null_id")
        .when(~has_stars(), "bad_stars")
        .when(col("rated_at").isNull(), "no_time")
        .otherwise("ok")
    )
