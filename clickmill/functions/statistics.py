"""Statistics computed from counts and sums, and logistic functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

# Minimum number of labelled clicks for a group's conversion rate to get full weight.
FULL_CONFIDENCE_ROWS = 100_000


def confidence(labelled_count: Column, threshold: int = FULL_CONFIDENCE_ROWS) -> Column:
    """Return ``min(1, ln(labelled_count) / ln(threshold))``: 0 for a single labelled row, null for none."""
    return when(labelled_count >= threshold, 1.0).when(
        labelled_count > 0, log(labelled_count) / math.log(threshold)
    )


def weighted_rate(positive_count: Column, labelled_count: Column) -> Column:
    """Return the conversion rate, shrunk towards 0 for groups with few labelled rows."""
    return try_divide(positive_count, labelled_count) * confidence(labelled_count)


def variance_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample variance of small integers, such as hours, from exact sums; null for fewer than two values.

    Integer sums can be added and subtracted in any order, so the result is bit-identical regardless of
    partitioning. This matters when a decision tree compares it with a split threshold.
    """
    count = count.cast("double")
    total = total.cast("double")
    return when(
        count > 1, (count * sum_squares - total * total) / (count * (count - 1))
    )


def logistic(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow. This is the log loss for label 0 at margin ``value``."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def count_where(condition: Column, weight: Column | str) -> Column:
    """Sum ``weight`` over the rows that match the condition, returning 0 if none match."""
    weight = col(weight) if isinstance(weight, str) else weight
    return coalesce(F.sum(when(condition, weight)), lit(0))


def label_counts(label_col: str) -> list[Column]:
    """Return the count aggregates ``labelled`` (non-null labels) and ``positives`` (label 1)."""
    return [
        F.count(label_col).alias("labelled"),
        count_if(col(label_col) == 1).alias("positives"),
    ]


def class_weight(label: Column, positive_weight: float) -> Column:
    """Return ``positive_weight`` for label 1, 1 for label 0 and null otherwise."""
    return when(label == 1, float(positive_weight)).when(label == 0, 1.0)
