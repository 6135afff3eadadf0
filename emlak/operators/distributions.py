"""Comparing distributions and finding ranks, without gathering a group's values in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emlak.operators.history import month_of

#: Values are summed up in steps of this size before they are put in order.
STEP = 10_000
#: Values that a task counts and puts in order, or so.
VALUES_PER_TASK = 400_000
#: How far the estimate of a rank may be off, as a share of all rows.
RANK_ERROR = 0.001


def distribution_shifts(values: DataFrame, keys: list[str], step: float = STEP) -> DataFrame:
    """The largest distance between two sets' shares of values up to x, over all x: (keys, shift).

    `values` has, for each of the keys, numbers `x` with `now` and `before`, true or false: which of
    both sets the row belongs to. Values are counted in steps first, and running totals
    start from those of the steps before. So a large group is spread over many tasks.
    """
    # Most values occur once: counting them where they are read would only fill memory, so a step's values meet first.
    tasks = max(1, math.ceil(values.count() / VALUES_PER_TASK))
    met = values.withColumn("step", F.floor(F.col("x") / step)).repartition(tasks, *keys, "step")
    counts = met.groupBy(*keys, "step", "x").agg(*(F.count_if(s).alias(s) for s in ("now", "before")))
    steps = counts.groupBy(*keys, "step").agg(*(F.sum(s).alias(s) for s in ("now", "before")))
    order, all_ = Window.partitionBy(*keys).orderBy("step"), Window.partitionBy(*keys)
    totals = {f"{s}_total": F.sum(s).over(all_) for s in ("now", "before")}
    starts = {f"{s}_start": F.sum(s).over(order) - F.col(s) for s in ("now", "before")}
    steps = steps.withColumns(totals | starts).drop("now", "before")
    within = Window.partitionBy(*keys, "step").orderBy("x")
    share = {s: (F.col(f"{s}_start") + F.sum(s).over(within)) / F.col(f"{s}_total") for s in ("now", "before")}
    return (
        counts.join(steps, [*keys, "step"])
        .withColumn("distance", F.abs(share["now"] - share["before"]))
        .groupBy(*keys)
        .agg(F.max("distance").alias("shift"))
    )


def model_drift(scores: DataFrame) -> DataFrame:
    """How far each model version's month differs from the month before, in predictions, labels and errors.

    Columns: model_version, month, scores, scores_before, prediction_shift, label_shift,
    error_shift. A shift is the largest distance between both months' shares of values up to any x,
    from 0 for equal distributions to 1. Months (UTC) without scores in the month
    before have no row. Predictions that aren't finite numbers are left out.
    """
    prediction = F.col("prediction")
    rows = scores.where(~F.isnan(prediction) & (F.abs(prediction) < F.lit(float("inf")))).withColumn("month", month_of("scored_at"))
    counts = rows.groupBy("model_version", "month").agg(F.count("*").alias("scores"))
    before = counts.select("model_version", F.add_months("month", 1).alias("month"), F.col("scores").alias("scores_before"))
    pairs = counts.join(before, ["model_version", "month"])

    # A row counts in its own month and as "before" in the next one.
    sides = F.inline(F.array(
        F.struct(F.col("month").alias("month"), F.lit(True).alias("now")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now")),
    ))
    measures = {"prediction": prediction, "label": F.col("label").cast("double"), "error": F.col("label") - prediction}
    values = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), x.alias("x")) for name, x in measures.items())))
    long = (
        rows.select("model_version", "label", "prediction", sides)
        .join(pairs.select("model_version", "month"), ["model_version", "month"], "left_semi")
        .select("model_version", "month", "now", (~F.col("now")).alias("before"), values)
    )
    shifts = distribution_shifts(long, ["model_version", "month", "measure"]).groupBy("model_version", "month").agg(
        *(F.max(F.when(F.col("measure") == name, F.col("shift"))).alias(f"{name}_shift") for name in measures)
    )
    return pairs.join(shifts, ["model_version", "month"]).select(
        "model_version", "month", "scores", "scores_before", *(f"{name}_shift" for name in measures)
    )


def kth_smallest(df: DataFrame, column: str, k: int, n: int) -> float:
    """The k-th smallest (from 1) of a column's n values, none of them missing; equal values each count.

    An estimate with a known error brackets it. Only values within the bracket are put in order.
    """
    low, high = df.approxQuantile(column, [max(0.0, k / n - 2 * RANK_ERROR), min(1.0, k / n + 2 * RANK_ERROR)], RANK_ERROR)
    below = df.where(F.col(column) < low).count()
    inside = df.where(F.col(column).between(low, high)).select(column)
    return inside.orderBy(column).offset(k - below - 1).first()[0]
