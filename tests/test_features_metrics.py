"""Feature stages as tables, and the regression metrics, on small hand-built inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Normalizer, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from emlak.operators.features import category_index, one_hot_slots
from emlak.operators.metrics import regression_metrics
from emlak.operators.model import fit_features


def category_frame(spark, values):
    # Made up for the test: province and district take two values so every column has two levels.
    rows = [(str(i), 100 + i, v, "p" if i % 2 else "q", "d" if i % 3 else "e") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "_id string, m2 int, oda string, il string, ilce string")


def test_category_index_orders_by_count_then_value(spark):
    df = category_frame(spark, ["z", "z", "b", "b", "a", "c", "c", "c"])
    idx = {r.value: r["index"] for r in category_index(df, ["oda"]).collect()}
    assert idx == {"c": 0.0, "b": 1.0, "z": 2.0, "a": 3.0}


def test_category_index_agrees_with_the_fitted_indexer(spark):
    df = category_frame(spark, ["z", "z", "b", "b", "a", "c", "c", "c", "Z", "b "])
    model = fit_features(df.withColumn("label", df.m2))
    labels = dict(zip(("oda", "il", "ilce"), model.stages[0].labelsArray))
    table = category_index(df).collect()
    for col, vocab in labels.items():
        ordered = [r.value for r in sorted((r for r in table if r.column == col), key=lambda r: r["index"])]
        assert ordered == list(vocab)


def test_one_hot_drops_the_rarest_level(spark):
    df = category_frame(spark, ["z", "z", "b", "b", "a", "c", "c", "c"])
    slots = {r.oda: (r.oda_slot, r.oda_size) for r in one_hot_slots(df).collect()}
    assert slots == {"c": (0, 3), "b": (1, 3), "z": (2, 3), "a": (None, 3)}


def test_single_level_column_fails_with_its_name(spark):
    df = category_frame(spark, ["only"] * 4)
    with pytest.raises(ValueError, match="oda"):
        fit_features(df)


def test_scaler_divides_without_centring_and_normalizer_gives_unit_rows(spark):
    df = spark.createDataFrame(
        [(Vectors.dense([50, 1, 7]),), (Vectors.dense([100, 0, 7]),), (Vectors.dense([150, 0, 7]),)], ["v"]
    )
    scaled = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(df).transform(df)
    normed = Normalizer(inputCol="s", outputCol="n", p=2.0).transform(scaled)
    got = [(list(r.s), list(r.n)) for r in normed.select(vector_to_array("s").alias("s"), vector_to_array("n").alias("n")).collect()]
    expect_s = [[1, math.sqrt(3), 0], [2, 0, 0], [3, 0, 0]]
    expect_n = [[0.5, math.sqrt(3) / 2, 0], [1, 0, 0], [1, 0, 0]]
    for (s, n), es, en in zip(got, expect_s, expect_n):
        assert s == pytest.approx(es)
        assert n == pytest.approx(en)


def test_zero_vector_stays_zero(spark):
    df = spark.createDataFrame([(Vectors.dense([0.0, 0.0]),)], ["v"])
    out = Normalizer(inputCol="v", outputCol="n").transform(df).first().n
    assert list(out) == [0.0, 0.0]


def test_metrics_example_and_evaluator_agree(spark):
    df = spark.createDataFrame([(100, 110.0), (200, 190.0), (300, 330.0), (400, 380.0)], "label int, prediction double")
    m = regression_metrics(df).first()
    assert (m.rows_scored, m.rows_invalid) == (4, 0)
    assert m.rmse == pytest.approx(19.364917, rel=1e-7)
    assert m.mse == pytest.approx(375.0)
    assert m.r2 == pytest.approx(0.97)
    assert m.mae == pytest.approx(17.5)
    for name in ("rmse", "mse", "r2", "mae"):
        ev = RegressionEvaluator(metricName=name, labelCol="label", predictionCol="prediction").evaluate(df)
        assert m[name] == pytest.approx(ev)
    assert m.rmse ** 2 == pytest.approx(m.mse)
    assert m.mae <= m.rmse


def test_metrics_leave_out_non_finite_predictions(spark):
    rows = [("v1", 100, 110.0), ("v1", 200, float("nan")), ("v1", 300, float("inf")), ("v2", 5, 5.0), ("v2", 5, 6.0)]
    df = spark.createDataFrame(rows, "model_version string, label int, prediction double")
    got = {r.model_version: r for r in regression_metrics(df, ["model_version"]).collect()}
    assert (got["v1"].rows_scored, got["v1"].rows_invalid) == (1, 2)
    assert got["v1"].rmse == pytest.approx(10.0)
    assert got["v1"].r2 is None
    assert got["v2"].r2 is None
    assert got["v2"].mae == pytest.approx(0.5)


def test_metrics_of_only_invalid_rows_are_null(spark):
    df = spark.createDataFrame([("v", 1, float("nan"))], "model_version string, label int, prediction double")
    r = regression_metrics(df, ["model_version"]).first()
    assert (r.rows_scored, r.rows_invalid, r.rmse, r.mse, r.r2, r.mae) == (0, 1, None, None, None, None)
