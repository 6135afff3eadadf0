"""Regression error metrics computed in one aggregate pass.

RMSE, MSE, R² and MAE share one `agg`, grouped by any key (model version,
province, none). Every aggregate is algebraic, so Spark combines partial
results on the map side and the shuffle carries one small buffer per group and
partition, however many rows one model version holds. The same expressions run
unchanged as a streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_METRICS = ("rmse", "mse", "r2", "mae")


def valid_prediction(prediction: str = "prediction") -> Column:
    """A prediction is usable when it is a finite number."""
    p = F.col(prediction)
    return p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))


def metric_columns(
    label: str = "label", prediction: str = "prediction", metrics: Iterable[str] = ALL_METRICS
) -> list[Column]:
    """rows_scored, rows_invalid and the requested metrics over rows with a finite prediction."""
    ok = valid_prediction(prediction)
    e = F.col(label).cast("double") - F.col(prediction)
    mse = F.avg(F.when(ok, e * e))
    var = F.var_pop(F.when(ok, F.col(label).cast("double")))
    exprs = {
        "rmse": F.sqrt(mse),
        "mse": mse,
        "r2": F.when(var > F.lit(0.0), F.lit(1.0) - mse / var),
        "mae": F.avg(F.when(ok, F.abs(e))),
    }
    cols = [
        F.count(F.when(ok, F.lit(1))).alias("rows_scored"),
        F.count(F.when(~ok, F.lit(1))).alias("rows_invalid"),
    ]
    return cols + [exprs[m].alias(m) for m in metrics]


def regression_metrics(
    scored: DataFrame,
    by: Iterable[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    metrics: Iterable[str] = ALL_METRICS,
) -> DataFrame:
    """One row per group (one row overall without `by`) of error counts and metrics."""
    by = list(by)
    cols = metric_columns(label, prediction, metrics)
    return scored.groupBy(*by).agg(*cols) if by else scored.agg(*cols)
