"""The price model: feature stages and boosted regression trees as one `pyspark.ml` pipeline.

Stages, in order: a multi-column category indexer (most frequent value first,
ties by value), one-hot encoding that drops the last level, assembly of area
and the three one-hot blocks, scaling of every slot by its sample deviation
without centring, scaling of every row to unit length, and gradient-boosted
regression trees with squared loss.

Fitting is split in two: the feature stages first, so a degenerate vocabulary
fails with a clear message before any tree is grown, then the trees on the
transformed rows, where rows of equal features count as one with their number as weight.
In a large table, rows whose features fall into the same bins count as one too. Only fitted
parameters (vocabularies, deviations, bins, trees) reach the driver; rows stay on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, PredictionModel
from pyspark.ml.feature import Normalizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from emlak.config import CATEGORY_COLUMNS, ModelConfig
from emlak.functions.vectors import sparse_parts

INDEX_COLUMNS = tuple(f"{c}Index" for c in CATEGORY_COLUMNS)
ENCODED_COLUMNS = tuple(f"{c}IndexEncoded" for c in CATEGORY_COLUMNS)
ASSEMBLED = "vectorFeatures"
SCALED = "scalerfeatures"
FEATURES = "features"
INPUT_COLUMNS = ("m2", *CATEGORY_COLUMNS)
WEIGHT = "weight"


def feature_stages(handle_invalid: str = "error") -> list:
    """The five feature stages, unfitted."""
    return [
        StringIndexer(
            inputCols=list(CATEGORY_COLUMNS),
            outputCols=list(INDEX_COLUMNS),
            stringOrderType="frequencyDesc",
            handleInvalid=handle_invalid,
        ),
        OneHotEncoder(inputCols=list(INDEX_COLUMNS), outputCols=list(ENCODED_COLUMNS), dropLast=True),
        VectorAssembler(inputCols=["m2", *ENCODED_COLUMNS], outputCol=ASSEMBLED, handleInvalid="error"),
        StandardScaler(inputCol=ASSEMBLED, outputCol=SCALED, withMean=False, withStd=True),
        Normalizer(inputCol=SCALED, outputCol=FEATURES, p=2.0),
    ]


def gbt_regressor(config: ModelConfig = ModelConfig()) -> GBTRegressor:
    return GBTRegressor(
        labelCol="label",
        featuresCol=FEATURES,
        maxIter=config.max_iter,
        maxBins=config.max_bins,
        maxDepth=config.max_depth,
        stepSize=config.step_size,
        subsamplingRate=config.subsampling_rate,
        lossType="squared",
        seed=config.seed,
        checkpointInterval=config.checkpoint_interval,
    )


def build_pipeline(config: ModelConfig = ModelConfig()) -> Pipeline:
    """The unfitted pipeline, feature stages then trees."""
    return Pipeline(stages=[*feature_stages(), gbt_regressor(config)])


def vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    """Each category column's labels, index order (most frequent first)."""
    indexer = model.stages[0]
    return dict(zip(CATEGORY_COLUMNS, indexer.labelsArray))


def check_levels(indexer) -> None:
    """One-hot encoding with the last level dropped needs at least two levels per column."""
    for column, labels in zip(CATEGORY_COLUMNS, indexer.labelsArray):
        if len(labels) < 2:
            raise ValueError(f"category column '{column}' has {len(labels)} level(s); at least two are needed")


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit the five feature stages on the training rows.

    The indexer is fitted first and its vocabularies checked, so a column
    with a single level fails with a message naming it.
    """
    indexer_stage, *rest = feature_stages()
    indexer = indexer_stage.fit(train)
    check_levels(indexer)
    others = Pipeline(stages=rest).fit(indexer.transform(train))
    return PipelineModel(stages=[indexer, *others.stages])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the session's default parallelism before heavy per-row work.

    Fitting and applying 150 trees costs far more per row than reading it, so
    a small table read back from one or two files would leave most cores idle.
    The round-robin repartition is deterministic, so a retried task sees the
    same rows. Inputs that already have enough partitions are left alone.
    Call it on a scanned table (possibly filtered or projected): counting the
    partitions of a plan with shuffles would run those shuffles an extra time.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


# Rows that one boosting partition holds at most: the tree learner keeps every feature of them in memory.
ROWS_PER_BOOSTING_PARTITION = 18_000


def boosting_partitions(rows: int) -> int:
    """Partitions for the boosting input, so many that none holds more than ROWS_PER_BOOSTING_PARTITION rows.

    Every partition builds one histogram set per tree level and ships it to the
    reduce, so a few thousand rows do not pay for a partition of their own.
    """
    return max(1, math.ceil(rows / ROWS_PER_BOOSTING_PARTITION))


def equal_inputs(train: DataFrame) -> DataFrame:
    """Training rows of equal area and categories as one row: (m2, oda, il, ilce, weight, label), the label their mean.

    Trees with squared loss can't tell such rows apart: with their number as weight, every split gains
    what it gains on the single rows, and every leaf has the same mean.
    """
    return train.groupBy(*INPUT_COLUMNS).agg(F.count("label").cast("double").alias(WEIGHT), F.avg("label").alias("label"))


# The tree learner takes its candidate splits from about so many rows. Up to here it sees every value.
SPLIT_ROWS = 10_000


def bin_values(rows: DataFrame, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that stand for all others of their slot, as (slots, values) in order.

    With zero, a slot has at most `max_bins`, evenly spread over its rows. A rare one has fewer: one for each
    of the SPLIT_ROWS that it would fill. Values are told apart by four decimals, as rows have unit length.
    """
    parts = sparse_parts(F.col(FEATURES))
    used = rows.select(WEIGHT, F.inline(F.arrays_zip(parts["indices"], parts["values"]))).toDF("n", "slot", "value")
    counts = used.groupBy("slot", F.round("value", 4).alias("value")).agg(F.sum("n").alias("n"))
    slot = Window.partitionBy("slot")
    filled, below = F.sum("n").over(slot), F.sum("n").over(slot.orderBy("value")) - F.col("n")
    total = rows.agg(F.sum(WEIGHT)).first()[0]
    bins = F.least(F.lit(max_bins - 1), F.ceil(filled * SPLIT_ROWS / total))
    lowest = counts.select("slot", "value", F.floor(below * bins / filled).alias("bin")).groupBy("slot", "bin").agg(F.min("value").alias("value"))
    table = lowest.orderBy("slot", "value").toArrow()
    return table["slot"].to_numpy(), table["value"].to_numpy()


def binned(rows: DataFrame, max_bins: int) -> DataFrame:
    """(features, weight, label) with each value replaced by the nearest of `bin_values`, equal rows as one.

    The tree learner splits halfway between two such values, so the rows merged here would
    share every leaf anyway. Their number is bounded by the bins, however many areas occur.
    """
    slots, values = bin_values(rows, max_bins)
    # Values are within -1 and 1, so that slots 4 apart never overlap.
    ends = np.where(slots[1:] == slots[:-1], 4.0 * slots[1:] + (values[1:] + values[:-1]) / 2, 4.0 * slots[1:] - 2)

    def nearest(vector):
        row = vector.toArray()
        at = np.flatnonzero(row)
        return SparseVector(len(row), at, values[np.searchsorted(ends, 4.0 * at + row[at])])

    merged = rows.withColumn(FEATURES, F.udf(nearest, VectorUDT())(FEATURES))
    # Summed in order, labels have the same mean in every run.
    in_order = merged.repartition(FEATURES).sortWithinPartitions(FEATURES, "label", WEIGHT)
    label = F.sum(F.col("label") * F.col(WEIGHT)) / F.sum(WEIGHT)
    return in_order.groupBy(FEATURES).agg(F.sum(WEIGHT).alias(WEIGHT), label.alias("label"))


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep the rows while the block runs."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fit_price_model(train: DataFrame, config: ModelConfig = ModelConfig()) -> PipelineModel:
    """Fit feature stages and trees on the training rows (m2, oda, il, ilce, label).

    The feature stages see every row. The trees grow on `equal_inputs`, and where these are more than
    SPLIT_ROWS, on `binned` ones: a tree level costs rows times features, and their number stays
    bounded while listings keep coming. They are persisted
    while the trees grow, because boosting scans them once per tree level, and released when fitting ends.
    Every tree level is one pass in which each partition builds histograms, so
    the rows are first laid out in `boosting_partitions` partitions, or in `config.boost_partitions` when
    given: the histogram shuffle of each level grows with the number of
    partitions, not rows.
    """
    features = fit_features(train)

    def vectors(inputs: DataFrame) -> DataFrame:
        return features.transform(inputs).select(FEATURES, "label", WEIGHT)

    def laid_out(rows: DataFrame, *by: str) -> DataFrame:
        # Laid out by value and in order, the rows are the same in every run.
        parts = config.boost_partitions or boosting_partitions(rows.count())
        return rows.repartition(parts, *by).sortWithinPartitions(*by)

    def grow(rows: DataFrame) -> PredictionModel:
        with persisted(rows):
            return gbt_regressor(config).setWeightCol(WEIGHT).fit(rows)

    with persisted(equal_inputs(train)) as inputs:
        if inputs.count() <= SPLIT_ROWS:
            trees = grow(vectors(laid_out(inputs, *INPUT_COLUMNS)))
        else:
            with persisted(binned(vectors(inputs), config.max_bins)) as rows:
                trees = grow(laid_out(rows, FEATURES))
    return PipelineModel(stages=[*features.stages, trees])


def known_categories(model: PipelineModel) -> Column:
    """True when a row's layout, province and district all occur in the model's vocabularies.

    The vocabularies are part of the fitted model, so they are small and
    become a hash-set membership test inside the scan, with no join.
    """
    cond = F.lit(True)
    for column, labels in vocabularies(model).items():
        cond = cond & F.col(column).isin(*labels)
    return F.coalesce(cond, F.lit(False))


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Apply every stage and return `keep` (default: the input columns) plus `prediction`."""
    cols = list(df.columns) if keep is None else list(keep)
    return model.transform(df).select(*cols, "prediction")


TREE_SCHEMA = StructType(
    [
        StructField("tree", IntegerType(), False),
        StructField("weight", DoubleType(), False),
        StructField("depth", IntegerType(), False),
        StructField("nodes", IntegerType(), False),
    ]
)


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per fitted tree: its number, weight in the ensemble, depth and node count."""
    gbt = model.stages[-1]
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))
    ]
    return spark.createDataFrame(rows, TREE_SCHEMA)
