"""Reports over listings: category counts, rankings, profiles, previews and area-text filters.

Rankings are taken over aggregates whose size is the vocabulary of a category
(layouts, districts, building ages), never over raw rows, so the one window
without a partition key sorts one row per category value, however many
listings there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emlak.functions.numbers import parse_decimal_text
from emlak.operators.cleaning import group_counts


def ranked(counts: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Prepend a 1-based rank by `order` to a small aggregate."""
    w = Window.orderBy(*order)
    return counts.select(F.row_number().over(w).cast("int").alias(name), *counts.columns)


def room_counts(df: DataFrame, key: str = "oda") -> DataFrame:
    """Rows per layout, as (oda, sayi)."""
    return group_counts(df, key, "sayi")


def room_report(df: DataFrame, key: str = "oda") -> DataFrame:
    """Rows per layout ranked by the layout text, descending."""
    return ranked(room_counts(df, key), F.col(key).desc())


def district_counts(clean: DataFrame, key: str = "ilce") -> DataFrame:
    """Rows per district of the clean table, as (ilce, sayi)."""
    return group_counts(clean, key, "sayi")


def district_report(clean: DataFrame, key: str = "ilce") -> DataFrame:
    """Rows per district ranked by count descending, ties by name ascending."""
    return ranked(district_counts(clean, key), F.col("sayi").desc(), F.col(key).asc())


def category_cardinality(after_first_steps: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: distinct layouts before the price and support filters, distinct districts after them.

    The two counts come from separate aggregates; they are stacked as
    (metric, value) rows and folded into one row by a global aggregate.
    """
    layouts = after_first_steps.agg(F.count_distinct("oda").alias("value")).select(
        F.lit("layouts").alias("metric"), "value"
    )
    districts = clean.agg(F.count_distinct("ilce").alias("value")).select(
        F.lit("districts").alias("metric"), "value"
    )
    both = layouts.unionByName(districts)
    return both.agg(
        F.max(F.when(F.col("metric") == "layouts", F.col("value"))).cast("bigint").alias("layouts"),
        F.max(F.when(F.col("metric") == "districts", F.col("value"))).cast("bigint").alias("districts"),
    )


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, non-null count, mean, sample deviation, min and max as text.

    All columns are summarised by one aggregate pass; mean and deviation are
    null for text columns, and min/max of text use code-point order.
    """
    numeric = {"int", "bigint", "smallint", "tinyint", "double", "float"}
    kinds = dict(df.dtypes)
    aggs = []
    for c in df.columns:
        is_num = kinds[c] in numeric or kinds[c].startswith("decimal")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            (F.avg(c) if is_num else F.lit(None).cast("double")).alias(f"{c}__mean"),
            (F.stddev_samp(c) if is_num else F.lit(None).cast("double")).alias(f"{c}__stddev"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
        ]
    summary = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(kinds[c]).alias("type"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in df.columns
    ]
    return summary.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def preview(df: DataFrame, n: int = 20, order_by: Iterable[Column] | None = None) -> DataFrame:
    """The first `n` rows, in no defined order unless `order_by` is given."""
    if order_by is not None:
        df = df.orderBy(*order_by)
    return df.limit(n)


def random_rows(df: DataFrame, n: int = 30, seed: int | None = None) -> DataFrame:
    """`n` rows drawn uniformly without replacement: each partition keeps its `n` smallest random keys."""
    key = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("__draw", key).orderBy("__draw").limit(n).drop("__draw")


def age_counts(df: DataFrame, col: str = "binaYasi") -> DataFrame:
    """Rows per building age, null as its own group, ranked oldest first with nulls last."""
    counts = group_counts(df, col, "sayi")
    return ranked(counts, F.col(col).desc_nulls_last())


def top_k(df: DataFrame, col: str = "binaYasi", k: int = 100) -> DataFrame:
    """The `k` rows with the largest `col`, nulls ranked lowest; a per-partition top-k, then a merge."""
    return df.orderBy(F.col(col).desc_nulls_last()).limit(k)


def filter_digits(df: DataFrame, col: str = "metreKare") -> DataFrame:
    """Keep rows whose text is one or more ASCII digits and nothing else."""
    return df.filter(F.col(col).rlike(r"\A[0-9]+\z"))


def filter_contains(df: DataFrame, col: str = "metreKare", text: str = "180000") -> DataFrame:
    """Keep rows whose text contains `text` anywhere."""
    return df.filter(F.col(col).contains(text))


def count_between(df: DataFrame, col: str = "metreKare", lo: float = 400, hi: float = 1000) -> DataFrame:
    """One row: the number of rows whose text reads as a number strictly between `lo` and `hi`."""
    v = parse_decimal_text(col)
    return df.agg(F.count(F.when((v > F.lit(lo)) & (v < F.lit(hi)), F.lit(1))).alias("count"))


def filter_area(df: DataFrame, col: str = "metreKare", bound: float = 500) -> DataFrame:
    """Keep rows whose text reads as a number below `bound`."""
    return df.filter(parse_decimal_text(col) < F.lit(bound))
