"""The price model on the smallest sample: save and load, tree summary, feature tables, quality."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from emlak.config import CLEAN_COLUMNS, ModelConfig
from emlak.operators import cleaning as C
from emlak.operators.features import assembled_vectors, normalized_vectors, scaled_vectors
from emlak.operators.metrics import regression_metrics
from emlak.operators.model import (
    FEATURES,
    SPLIT_ROWS,
    binned,
    build_pipeline,
    equal_inputs,
    fit_features,
    fit_price_model,
    known_categories,
    score,
    tree_summary,
)
from emlak.operators.splits import with_keyed_side

SMALL = ModelConfig(max_iter=8)


@pytest.fixture(scope="module")
def keyed(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "listings_raw.parquet"))
    return with_keyed_side(C.clean_listings(raw, keep=("_id",))).persist()


@pytest.fixture(scope="module")
def fitted(keyed):
    train = C.labelled(keyed.filter("side = 'train'").select(*CLEAN_COLUMNS))
    return fit_price_model(train, SMALL)


def test_tree_summary_weights_and_depths(spark, fitted):
    trees = tree_summary(spark, fitted).orderBy("tree").collect()
    assert [t.tree for t in trees] == list(range(SMALL.max_iter))
    assert trees[0].weight == 1.0 and all(t.weight == pytest.approx(0.1) for t in trees[1:])
    assert all(1 <= t.depth <= 5 and t.nodes >= 1 for t in trees)


def test_model_beats_the_mean_on_holdout(keyed, fitted):
    holdout = keyed.filter("side = 'holdout'").withColumnRenamed("fiyat", "label")
    scored = score(fitted, holdout.filter(known_categories(fitted)).select("m2", "oda", "il", "ilce", "label"))
    m = regression_metrics(scored).first()
    assert m.rows_scored > 500
    assert m.r2 > 0.3


def test_equal_inputs_get_equal_predictions(keyed, fitted):
    train = keyed.filter("side = 'train'").withColumnRenamed("fiyat", "label")
    scored = score(fitted, train.select("m2", "oda", "il", "ilce", "label"))
    spread = scored.groupBy("m2", "oda", "il", "ilce").agg(F.countDistinct("prediction").alias("n"))
    assert spread.filter("n > 1").count() == 0


def test_feature_tables_follow_the_pipeline(keyed):
    train = keyed.filter("side = 'train'").drop("side")
    assembled = assembled_vectors(train).limit(200).collect()
    for r in assembled:
        assert list(r.indices) == sorted(r.indices)
        assert (0 in r.indices) == (r.m2 != 0)
        assert all(v == 1.0 for i, v in zip(r.indices, r["values"]) if i != 0)
    scaled = scaled_vectors(train)
    sd = train.agg(F.stddev_samp("m2")).first()[0]
    first = scaled.join(train.select("_id", "m2"), "_id").filter("m2 > 0").first()
    assert first["values"][0] == pytest.approx(first.m2 / sd)
    for r in normalized_vectors(train).limit(200).collect():
        if len(r["values"]):
            assert math.fsum(v * v for v in r["values"]) == pytest.approx(1.0)


def test_fixed_boost_partitions_fit_the_same_kind_of_model(keyed):
    train = C.labelled(keyed.filter("side = 'train'").select(*CLEAN_COLUMNS))
    model = fit_price_model(train, ModelConfig(max_iter=3, boost_partitions=2))
    assert len(model.stages[-1].trees) == 3
    assert ModelConfig(boost_partitions=2).key() != ModelConfig().key()


def test_boosting_partitions_follow_rows_and_cores():
    from emlak.operators.model import boosting_partitions

    assert boosting_partitions(0) == 1
    assert boosting_partitions(9_474) == 1
    assert boosting_partitions(40_000) == 3
    assert boosting_partitions(137_000) == 8
    assert boosting_partitions(13_700_000) == 762


def test_repeated_listings_grow_the_same_trees_from_fewer_rows(spark):
    rows = [(40 + i % 9 * 10, f"{1 + i % 3}+1", f"p{i % 2}", f"d{i % 4}", 1000 * (i % 9) + 100 * (i % 3) + i % 7) for i in range(600)]
    train = spark.createDataFrame(rows, "m2 int, oda string, il string, ilce string, label int")
    inputs = equal_inputs(train)
    assert inputs.count() == len({r[:4] for r in rows}) < len(rows) / 10
    assert inputs.agg(F.sum("weight")).first()[0] == len(rows)
    config = ModelConfig(max_iter=5, max_depth=3)
    single = build_pipeline(config).fit(train)  # every row on its own
    both = score(single, train).withColumnRenamed("prediction", "single")
    for r in score(fit_price_model(train, config), both).collect():
        assert r.prediction == pytest.approx(r.single, rel=1e-9)


def test_many_areas_grow_trees_on_few_rows(spark):
    areas, homes = F.col("id") % 1000 + 20, F.floor(F.col("id") / 1000)
    train = spark.range(12_000).select(
        areas.cast("int").alias("m2"),
        F.concat((homes % 3 + 1).cast("string"), F.lit("+1")).alias("oda"),
        F.concat(F.lit("p"), homes % 2).alias("il"),
        F.concat(F.lit("d"), homes % 4).alias("ilce"),
        (areas * (1000 + 300 * (homes % 4)) + 20_000 * (homes % 3)).cast("double").alias("label"),
    )
    inputs = equal_inputs(train)
    assert inputs.count() == 12_000 > SPLIT_ROWS
    config = ModelConfig(max_iter=30, step_size=0.3)
    rows = binned(fit_features(train).transform(inputs), config.max_bins).persist()
    assert rows.count() <= 12 * (1 + 4 * config.max_bins)  # a home's four values change with its area only
    assert len({r[FEATURES][0] for r in rows.collect()}) <= config.max_bins
    sums = rows.agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("label")).first()
    assert sums.n == 12_000 and sums.label == pytest.approx(train.agg(F.sum("label")).first()[0])
    single, merged = (
        regression_metrics(score(model, train)).first().r2 for model in (build_pipeline(config).fit(train), fit_price_model(train, config))
    )
    assert merged > 0.85 and merged == pytest.approx(single, abs=0.005)
