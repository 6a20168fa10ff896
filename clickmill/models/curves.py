"""Learning curves: metrics per boosting iteration and early-stopping simulation."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from clickmill.functions.statistics import softplus
from clickmill.models.rare_label import has_rare_label, rare_label_auc
from clickmill.models.scoring import encode, model_inputs, staged_scores
from clickmill.models.trees import Model
from clickmill.operators import sizing
from clickmill.operators.batches import chunks
from clickmill.operators.ranking import BAND_COL, auc_from_bands, class_counts
from clickmill.session import freeing_shuffles
from clickmill.sources.storage import RollingCheckpoint, materialize, temporary_scratch
from clickmill.sources.tables import create_local_df

_CURVE_POINT_KEY = ("model_name", "split", "iteration")
_CURVE_KEY_SCHEMA = {"model_name": "string", "split": "string", "iteration": "int"}
_CURVE_KEY_SCHEMA |= {"positives": "bigint", "negatives": "bigint", "auc": "double"}
_RUN_KEY = ("model", "split", "iteration")
_BAND_KEY_SCHEMA = "model int, split string, iteration int, band bigint"

# Number of iterations whose margins share one shuffle.
ITERATIONS_PER_PASS = 64

# Number of rows whose margins are pre-aggregated into sorted runs before the shuffle.
_RUN_ROWS = 524_288

# Sample sizes for choosing band boundaries. They affect task skew only, never the results.
_PROBES_PER_BAND = 16
_MIN_PROBES, _MAX_PROBES = 20_000, 1_000_000


def _approx_quantile_ranks(values: np.ndarray, sorted_sample: np.ndarray) -> np.ndarray:
    """Estimate each value's quantile rank from a sorted sample. The mapping is monotonically non-decreasing."""
    if not len(sorted_sample):
        return np.zeros(len(values))
    knots = np.concatenate(
        [sorted_sample[:1] - 1, sorted_sample, sorted_sample[-1:] + 1]
    )
    upper = knots.searchsorted(values).clip(1, len(knots) - 1)
    fraction = (values - knots[upper - 1]) / (knots[upper] - knots[upper - 1])
    return (upper - 1 + fraction.clip(0, 1)) / len(knots)


def _sorted_runs(
    margins: np.ndarray, sorted_sample: np.ndarray, band_count: int
) -> dict:
    """Return the sorted distinct margins and their counts, packed into one record per band."""
    values, counts = np.unique(margins, return_counts=True)
    bands = (_approx_quantile_ranks(values, sorted_sample) * band_count).astype(
        np.int64
    )
    starts = np.flatnonzero(np.diff(bands, prepend=-1))
    offsets = np.append(starts, len(values)).astype(np.int32)
    return {
        BAND_COL: bands[starts],
        "margins": pa.ListArray.from_arrays(offsets, values),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _rank_band(key: tuple, runs: pa.Table) -> pa.Table:
    """Merge one band's runs into the class counts and ``points`` (twice the Mann-Whitney U) for ``auc_from_bands``."""

    def flatten(label: int) -> list[np.ndarray]:
        class_runs = runs.filter(runs["label"].to_numpy() == label)
        return [
            class_runs[name].combine_chunks().flatten().to_numpy()
            for name in ("margins", "counts")
        ]

    (positive_margins, positives), (negative_margins, negatives) = flatten(1), flatten(
        0
    )
    order = positive_margins.argsort()
    at_or_above = np.append(positives[order][::-1].cumsum(dtype=np.int64)[::-1], 0)
    tie_bounds = (
        positive_margins[order].searchsorted(negative_margins, side)
        for side in ("left", "right")
    )
    points = sum(
        float(np.dot(at_or_above[indices].astype(np.float64), negatives))
        for indices in tie_bounds
    )
    key_columns = {
        name: pa.repeat(value, 1) for name, value in zip((*_RUN_KEY, BAND_COL), key)
    }
    totals = {
        "positives": at_or_above[:1],
        "negatives": [int(negatives.sum())],
        "points": [points],
    }
    return pa.table(key_columns | totals)


def _staged_margins(
    chunk: pa.RecordBatch, models: Sequence[Model], first_iteration: float = -math.inf
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (model index, iteration, margins), using the chunk's ``_margin_<index>`` columns as base margins."""
    predictors = encode(chunk, model_inputs(models))
    for index, model in enumerate(models):
        base_margins = chunk[f"_margin_{index}"].to_numpy()
        for iteration, margins in model.staged_margins(
            predictors, len(chunk), first_iteration, base_margins
        ):
            yield index, iteration, margins


def with_updated_margins(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add each model's tree outputs to its ``_margin_<index>`` column."""

    def update_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            final_margins = {
                f"_margin_{index}": margins
                for index, _, margins in _staged_margins(chunk, models)
            }
            yield pa.record_batch(
                dict(zip(chunk.schema.names, chunk.columns)) | final_margins
            )

    return df.mapInArrow(update_margins, df.schema)


def _auc_for_iteration_range(
    df: DataFrame,
    models: Sequence[Model],
    label: str,
    first_iteration: int,
    band_count: int,
    sample_fraction: float,
) -> DataFrame:
    margin_samples = {}
    for sample in (
        df.sample(sample_fraction, seed=0).toArrow().combine_chunks().to_batches()
        if band_count > 1
        else ()
    ):
        for index, iteration, margins in _staged_margins(
            sample, models, first_iteration
        ):
            margin_samples[index, iteration] = np.sort(margins)[
                ::_PROBES_PER_BAND
            ].copy()

    def build_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _RUN_ROWS):
            groups = (
                chunk.select(["split", label])
                .to_pandas()
                .groupby(["split", label])
                .indices
            )
            for index, iteration, margins in _staged_margins(
                chunk, models, first_iteration
            ):
                for (split, outcome), row_indices in groups.items():
                    runs = _sorted_runs(
                        margins[row_indices],
                        margin_samples.get((index, iteration), ()),
                        band_count,
                    )
                    key = zip(
                        ("label", *_RUN_KEY),
                        (
                            np.int32(outcome),
                            np.int32(index),
                            split,
                            np.int32(iteration),
                        ),
                    )
                    yield pa.record_batch(
                        {
                            name: pa.repeat(value, len(runs[BAND_COL]))
                            for name, value in key
                        }
                        | runs
                    )

    runs = df.mapInArrow(
        build_runs,
        f"label int, {_BAND_KEY_SCHEMA}, margins array<double>, counts array<int>",
    )
    bands = runs.groupBy(*_RUN_KEY, BAND_COL).applyInArrow(
        _rank_band,
        f"{_BAND_KEY_SCHEMA}, positives bigint, negatives bigint, points double",
    )
    return auc_from_bands(bands, _RUN_KEY)


def _banded_auc(
    df: DataFrame,
    models: Sequence[Model],
    label: str,
    row_count: int,
    iterations: Sequence[int],
    iterations_per_pass: int,
) -> list[tuple]:
    spark, curve_points, last_iteration = df.sparkSession, [], -math.inf
    df = df.withColumns({f"_margin_{index}": lit(0.0) for index in range(len(models))})
    band_count = math.ceil(row_count / sizing.limit(spark, sizing.ROWS_PER_TASK))
    sample_fraction = min(
        1.0,
        min(max(_MIN_PROBES, _PROBES_PER_BAND * band_count), _MAX_PROBES)
        / max(row_count, 1),
    )
    with closing(RollingCheckpoint(spark)) as checkpoint:
        for batch in itertools.batched(iterations, iterations_per_pass):
            submodels, last_iteration = [
                model.stretch(last_iteration, batch[-1]) for model in models
            ], batch[-1]
            curve_points += _auc_for_iteration_range(
                df, submodels, label, batch[0], band_count, sample_fraction
            ).collect()
            if last_iteration < iterations[-1]:
                df = checkpoint.advance(with_updated_margins(df, submodels))
    return curve_points


def auc_curves(
    df: DataFrame,
    models: Sequence[Model],
    label: str,
    row_count: int,
    first_iteration: float = -math.inf,
    is_materialized: bool = False,
    iterations_per_pass: int = ITERATIONS_PER_PASS,
) -> DataFrame:
    """Compute the exact ``auc`` per model, ``split`` and iteration, over rows with a 0/1 label.

    There is one margin per row and iteration. If one class is rare, margins are compared map-side; see ``rare_label``.
    Otherwise they are ranked ``iterations_per_pass`` iterations at a time, with each pass resuming from the previous
    one's checkpointed margins, and are shuffled as packed, sorted runs rather than as rows. Runs are range-partitioned
    at quantiles into bands of roughly one task each, using ``row_count`` as an upper bound on the number of rows.
    The input is materialized first unless ``is_materialized`` is set.
    """
    spark = df.sparkSession
    df = df.where(col(label).isin(0, 1)).select("split", label, *model_inputs(models))
    iterations = sorted(
        {
            tree_no
            for model in models
            for tree_no in model.trees
            if tree_no >= first_iteration
        }
    )
    if not iterations:
        return create_local_df(spark, [], _CURVE_KEY_SCHEMA)
    with temporary_scratch(spark), freeing_shuffles(spark):
        if not is_materialized:
            df = materialize(df, "evaluation-rows", {"compression": "zstd"})
        split_counts = df.groupBy("split").agg(*class_counts(label)).collect()
        counts = {
            split: (negatives, positives)
            for split, positives, negatives in split_counts
        }
        if has_rare_label(df, counts):
            curve_points = rare_label_auc(df, models, label, counts, first_iteration)
        else:
            curve_points = _banded_auc(
                df, models, label, row_count, iterations, iterations_per_pass
            )
    return create_local_df(
        spark,
        [(models[index].name, *point) for index, *point in curve_points],
        _CURVE_KEY_SCHEMA,
    )


class Prediction(NamedTuple):
    """The columns available to a metric."""

    label: Column
    score: Column
    margin: Column


# A metric maps prediction columns to an aggregate expression.
Metric = Callable[[Prediction], Column]


def log_loss(positive_weight: float = 1.0) -> Metric:
    """Build a weighted mean log loss metric. It is computed from the margin, so scores need no clipping."""

    def metric(prediction: Prediction) -> Column:
        is_positive = prediction.label == 1
        weight = when(is_positive, float(positive_weight)).otherwise(1.0)
        loss = softplus(
            when(is_positive, -prediction.margin).otherwise(prediction.margin)
        )
        return F.sum(weight * loss) / F.sum(weight)

    return metric


def brier(prediction: Prediction) -> Column:
    """Compute the Brier score: the mean squared error between score and label."""
    error = prediction.score - prediction.label
    return avg(error * error)


# Losses that can be selected by name for early stopping.
LOSSES: Mapping[str, Metric] = {"log_loss": log_loss(), "brier": brier}


def metric_expression(metric: Metric) -> str:
    """Return the metric's expression as a string, to distinguish metrics that share a name."""
    return str(metric(Prediction(*map(col, Prediction._fields))))


def compute_metric_curves(
    df: DataFrame,
    models: Sequence[Model],
    label: str,
    metrics: Mapping[str, Metric],
    first_iteration: float = -math.inf,
) -> DataFrame:
    """Compute ``metric_value`` per model, ``split``, iteration and named ``metric``.

    Uses labelled rows only, starting at ``first_iteration``.
    """
    staged_df = staged_scores(
        df.where(isnotnull(label)), models, ["split", label], first_iteration
    )
    prediction = Prediction(col(label), col("score"), col("margin"))
    metric_values = map_from_arrays(
        lit(list(metrics)),
        array(*[metric(prediction).cast("double") for metric in metrics.values()]),
    )
    curve_points = staged_df.groupBy(*_CURVE_POINT_KEY).agg(
        metric_values.alias("values")
    )
    return curve_points.select(
        *_CURVE_POINT_KEY, explode("values").alias("metric", "metric_value")
    )


def simulate_early_stopping(
    curves: DataFrame, group_cols: Sequence[str], patience_values: Sequence[int]
) -> DataFrame:
    """Simulate early stopping on curves of ``iteration`` and ``auc``, once per patience value.

    Only a strictly higher AUC counts as an improvement. A curve ends at the first iteration at least
    ``patience`` past the running best (``stopped``), or otherwise at its last iteration. Curves with no
    AUC values produce nulls.
    """
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("iteration")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    best = F.max(struct("auc", (-col("iteration")).alias("earliness"))).over(
        running_window
    )
    states = curves.withColumn("best", best).withColumn(
        "patience", explode(lit(list(patience_values)))
    )
    best_iteration = -col("best.earliness")
    stopped = col("iteration") - best_iteration >= col("patience")
    state = struct(
        stopped.alias("stopped"),
        col("iteration").alias("stop_iteration"),
        best_iteration.alias("best_iteration"),
        col("best.auc").alias("best_auc"),
    )
    final_state = when(
        count("auc") > 0, coalesce(F.min(when(stopped, state)), F.max(state))
    )
    return (
        states.groupBy(*group_cols, "patience")
        .agg(final_state.alias("end"))
        .select(*group_cols, "patience", "end.*")
    )
