"""Helpers to union the train and test logs and hold out validation rows by position."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from clickmill.operators.ordering import RowOrder


def combine_logs(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test logs with an ``is_test`` flag, filling missing columns with nulls."""
    train_df = train_df.withColumn("is_test", lit(False))
    test_df = test_df.withColumn("is_test", lit(True))
    return train_df.unionByName(test_df, allowMissingColumns=True)


def training_size(labelled_rows: int, valid_rows: int | None = None) -> int:
    """Return the number of training rows after holding out ``valid_rows`` for validation (10% by default)."""
    if valid_rows is None:
        return labelled_rows - labelled_rows // 10
    if valid_rows < 0:
        raise ValueError(f"The validation size cannot be negative: {valid_rows}.")
    if valid_rows >= labelled_rows:
        raise ValueError(
            f"Validating on {valid_rows} of {labelled_rows} rows leaves no training rows."
        )
    return labelled_rows - valid_rows


def tail_split(order: RowOrder, valid_rows: int | None = None) -> Column:
    """Assign the last ``valid_rows`` rows (10% by default) to 'valid' and the rest to 'train'."""
    return when(
        order.before(training_size(order.row_count, valid_rows)), "train"
    ).otherwise("valid")


def head_split(order: RowOrder) -> Column:
    """Assign positions 0 to ``row_count // 5`` (inclusive) to 'valid' and the rest to 'train'."""
    return when(order.before(order.row_count // 5 + 1), "valid").otherwise("train")


def combine_with_split(
    train_df: DataFrame, test_df: DataFrame, split_fn: Callable[[RowOrder], Column]
) -> DataFrame:
    """Union both logs with a ``split`` column: ``tail_split`` or ``head_split`` for labelled rows, else 'test'."""
    train_df = train_df.withColumn("split", split_fn(RowOrder(train_df, ["seq"])))
    return combine_logs(train_df, test_df.withColumn("split", lit("test")))


def fold_starts(row_count: int, num_folds: int) -> list[int]:
    """Return the start positions of equal-sized, contiguous folds, followed by the end position of the last fold."""
    return [-(-fold * row_count // num_folds) for fold in range(num_folds + 1)]
