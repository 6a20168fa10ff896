"""Platt scaling: logistic calibration of model margins into probabilities."""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays, when

from clickmill.functions.statistics import logistic, softplus
from clickmill.operators.ranking import score_counts
from clickmill.sources.storage import checkpoint
from clickmill.sources.tables import create_local_df

CALIBRATION_SCHEMA = {
    "model_name": "string",
    "valid_rows": "bigint",
    "mean_score": "double",
    "intercept": "double",
    "slope": "double",
    "log_loss": "double",
}

_MAX_STEPS = 200
_STEP_TOLERANCE = 1e-7


@dataclass
class _NewtonSolver:
    """Newton solver for one model, with margins centred on ``centre``. Halves any step that increases the loss."""

    centre: float
    point: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    converged: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.point + self.step

    def update(self, trial_stats: Row) -> None:
        if trial_stats.loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
            return
        self.point, self.loss = self.trial, trial_stats.loss
        hessian = [trial_stats.curvature[:2], trial_stats.curvature[1:]]
        self.step = -np.linalg.solve(hessian, trial_stats.gradient)
        self.converged = bool(
            np.all(np.abs(self.step) <= _STEP_TOLERANCE * (1 + np.abs(self.point)))
        )


def _evaluate_loss_and_derivatives(
    counts: DataFrame, solvers: dict[str, _NewtonSolver]
) -> list[Row]:
    """Compute the loss, gradient and Hessian at each model's trial point in a single aggregation."""
    trials = array(
        *[lit([solver.centre, *solver.trial.tolist()]) for solver in solvers.values()]
    )
    trial = map_from_arrays(lit(list(solvers)), trials)[col("model_name")]
    centred_df = counts.filter(col("model_name").isin(list(solvers))).withColumn(
        "x", col("score") - trial[0]
    )
    x, z, positives, negatives = map(col, ("x", "z", "positives", "negatives"))
    residual = negatives * logistic(z) - positives * logistic(-z)
    weight = (positives + negatives) * logistic(z) * logistic(-z)
    by_model = centred_df.withColumn("z", trial[1] + trial[2] * x).groupBy("model_name")
    return by_model.agg(
        F.sum(positives * softplus(-z) + negatives * softplus(z)).alias("loss"),
        array(F.sum(residual), F.sum(residual * x)).alias("gradient"),
        array(F.sum(weight), F.sum(weight * x), F.sum(weight * x * x)).alias(
            "curvature"
        ),
    ).collect()


def fit_platt_scaling(
    scored_df: DataFrame, label: str, model_names: list[str]
) -> DataFrame:
    """Fit each model's ``intercept`` and ``slope`` to minimize log loss for ``logistic(intercept + slope * margin)``.

    Both coefficients and ``log_loss`` are null if the margins separate the classes, since no optimum exists.
    All models are fitted together, with one aggregation over their distinct margins per Newton step.
    """
    counts = checkpoint(score_counts(scored_df, ["model_name"], "margin", label))
    margin = col("score")
    row_count = col("positives") + col("negatives")
    pos_margin = when(col("positives") > 0, margin)
    neg_margin = when(col("negatives") > 0, margin)
    model_stats = counts.filter(row_count > 0).groupBy("model_name")
    model_stats = model_stats.agg(
        F.sum(row_count).alias("size"),
        F.sum("positives").alias("positives"),
        (F.sum(row_count * logistic(margin)) / F.sum(row_count)).alias("mean_score"),
        (F.sum(row_count * margin) / F.sum(row_count)).alias("centre"),
        (
            (F.max(pos_margin) > F.min(neg_margin))
            & (F.max(neg_margin) > F.min(pos_margin))
        ).alias("overlap"),
    ).collect()
    solvers = {
        row.model_name: _NewtonSolver(
            row.centre,
            np.array([math.log(row.positives / (row.size - row.positives)), 0.0]),
        )
        for row in model_stats
        if row.overlap
    }
    for _ in range(_MAX_STEPS):
        unconverged = {
            name: solver for name, solver in solvers.items() if not solver.converged
        }
        if not unconverged:
            break
        for trial_stats in _evaluate_loss_and_derivatives(counts, unconverged):
            solvers[trial_stats.model_name].update(trial_stats)
    else:
        raise ArithmeticError(
            f"The correction did not converge for {', '.join(unconverged)}."
        )

    results = {name: (0, None, None, None, None) for name in model_names}
    for row in model_stats:
        calibration = (None, None, None)
        if solver := solvers.get(row.model_name):
            centred_intercept, slope = solver.trial.tolist()
            calibration = (
                centred_intercept - slope * solver.centre,
                slope,
                solver.loss / row.size,
            )
        results[row.model_name] = (row.size, row.mean_score, *calibration)
    return create_local_df(
        scored_df.sparkSession,
        [(name, *values) for name, values in results.items()],
        CALIBRATION_SCHEMA,
    )
