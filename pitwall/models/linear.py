"""Fit Spark ML linear models on features defined as SQL expressions.

Training uses all rows, without sampling. Features should be roughly unit scale, and nulls are
imputed as 0. Fitted models are column expressions, so scoring stays within Spark codegen.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.runtime.scratch import scratch_scope, stage_with_metrics

# Models are trained on earlier seasons and score this season onwards.
FIRST_HOLDOUT_SEASON = 2023


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], ridge: float
) -> Column | None:
    """Fit the log odds that `label` is 1. Return None unless both classes are present."""
    with scratch_scope(train_df.sparkSession):
        staged, metrics = _stage_training_data(train_df, features)
        if not metrics["differ"]:
            return None
        return _linear_predictor(
            _feature_exprs(features), _fit(staged, "binomial", ridge, F.lit(1.0))
        )


def fit_huber_regression(
    train_df: DataFrame,
    features: Sequence[str],
    ridge: float,
    scale: float,
    max_iterations: int = 100,
) -> Column:
    """Fit `label` with Huber loss, which is linear for residuals larger than `scale`.

    Uses iteratively reweighted least squares (IRLS) until an iteration changes the fitted values by
    less than `scale` / 20. An empty training set yields a constant prediction of 0.
    """
    with scratch_scope(train_df.sparkSession):
        staged, metrics = _stage_training_data(train_df, features)
        if not metrics["differ"]:
            return F.lit(metrics["mean"] or 0.0)
        feature_cols = staged.columns[1:]
        feature_rms = np.array([1.0, *(metrics[name] for name in feature_cols)])
        coefficients = _fit(staged, "gaussian", ridge, F.lit(1.0))
        for _ in range(max_iterations):
            residual = F.abs(
                F.col("label") - _linear_predictor(feature_cols, coefficients)
            )
            weight = scale / F.greatest(residual, F.lit(scale))
            previous, coefficients = coefficients, _fit(
                staged, "gaussian", ridge, weight
            )
            if np.linalg.norm((coefficients - previous) * feature_rms) < scale / 20:
                return _linear_predictor(_feature_exprs(features), coefficients)
    raise ArithmeticError(f"The robust fit did not settle in {max_iterations} passes.")


def _feature_exprs(features: Sequence[str]) -> list[str]:
    return [f"coalesce(CAST({feature} AS double), 0)" for feature in features]


def _stage_training_data(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Stage the label and features, collecting label statistics and each feature's RMS."""
    exprs_by_name = {f"x{i}": expr for i, expr in enumerate(_feature_exprs(features))}
    return stage_with_metrics(
        train_df.selectExpr(
            "label", *(f"{expr} AS {name}" for name, expr in exprs_by_name.items())
        ),
        F.expr("max(label) - min(label) > 1e-9 AS differ"),
        F.expr("avg(label) AS mean"),
        *(F.expr(f"sqrt(avg({name} * {name})) AS {name}") for name in exprs_by_name),
    )


def _fit(df: DataFrame, family: str, ridge: float, weight: Column) -> np.ndarray:
    """Fit a weighted GLM and return the intercept followed by the coefficients."""
    vector = array_to_vector(F.array(*df.columns[1:]))
    estimator = GeneralizedLinearRegression(
        family=family, regParam=ridge, weightCol="weight"
    )
    model = estimator.fit(
        df.select("label", vector.alias("features"), weight.alias("weight"))
    )
    return np.append(model.intercept, model.coefficients.toArray())


def _linear_predictor(exprs: Sequence[str], coefficients: np.ndarray) -> Column:
    terms = zip(coefficients.tolist(), ["1", *exprs], strict=True)
    return F.expr(" + ".join(f"{coefficient}D * {expr}" for coefficient, expr in terms))
