"""Feature stages shown as tables, for inspecting what the price model sees.

The vocabulary ranking is a grouped count plus a window over the (small)
vocabulary. The slot-level tables come from the fitted `pyspark.ml` stages
themselves: their vectors are read as (size, indices, values) arrays, without
the empty slots, so the tables show exactly what the trees are fed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emlak.config import CATEGORY_COLUMNS
from emlak.functions.vectors import sparse_parts
from emlak.operators.model import ASSEMBLED, ENCODED_COLUMNS, FEATURES, SCALED, fit_features


def category_index(train: DataFrame, cols: Iterable[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, count, index): values numbered by training frequency, ties by value.

    The three columns are stacked as (column, value) pairs before one grouped
    count, which combines partially on the map side, so a hot value costs one
    counter per partition.
    """
    cols = list(cols)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    counts = (
        train.select(pairs.alias("kv"))
        .select("kv.column", "kv.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def _transformed(train: DataFrame, extra: Iterable[str] = ("_id",)) -> DataFrame:
    features = fit_features(train)
    return features.transform(train.select(*extra, "m2", *CATEGORY_COLUMNS))


def one_hot_slots(train: DataFrame) -> DataFrame:
    """Per training row, the one-hot slot set for each category (null for the dropped level) and block sizes."""
    t = _transformed(train)
    cols = ["_id", *CATEGORY_COLUMNS]
    slots, sizes = [], []
    for c, enc in zip(CATEGORY_COLUMNS, ENCODED_COLUMNS):
        block = sparse_parts(F.col(enc))
        slots.append(F.get(block["indices"], F.lit(0)).alias(f"{c}_slot"))
        sizes.append(block["size"].alias(f"{c}_size"))
    return t.select(*cols, *slots, *sizes)


def assembled_vectors(train: DataFrame) -> DataFrame:
    """Per training row, the assembled sparse vector: slot 0 is m2, then the three one-hot blocks."""
    t = _transformed(train)
    return t.select("_id", "m2", *CATEGORY_COLUMNS, sparse_parts(F.col(ASSEMBLED)).alias("v")).select(
        "_id", "m2", *CATEGORY_COLUMNS, "v.size", "v.indices", "v.values"
    )


def scaled_vectors(train: DataFrame) -> DataFrame:
    """Per training row, the assembled vector divided slot-wise by the training deviations."""
    t = _transformed(train)
    return t.select("_id", sparse_parts(F.col(SCALED)).alias("v")).select("_id", "v.size", "v.indices", "v.values")


def normalized_vectors(train: DataFrame) -> DataFrame:
    """Per training row, the scaled vector divided by its Euclidean length."""
    t = _transformed(train)
    return t.select("_id", sparse_parts(F.col(FEATURES)).alias("v")).select("_id", "v.size", "v.indices", "v.values")
