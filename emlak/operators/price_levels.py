"""Price levels of districts, provinces and the country, from monthly sketches that are merged instead of reread."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.config import CleaningConfig
from emlak.operators.cleaning import DEFAULT_CLEANING
from emlak.operators.history import latest_captures, month_of, valid_listings
from emlak.sources.tables import path_exists

#: Size of a quantile sketch: a quantile's rank is off by about 0.3% of the rows.
SKETCH_SIZE = 1024
#: A month is closed once a capture of so many months later has come in; later rows of it are left out.
LATE_MONTHS = 3

_SKETCHES = "il string, ilce string, listings long, sketch binary, month date"


def price_sketches(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Per month of capture and district, its listings and a sketch of their prices per square metre.

    A listing counts by its latest capture in the month: (month, il, ilce, listings, sketch).
    """
    rows = valid_listings(latest_captures(raw.withColumn("month", month_of("scraped_at")), per=("month",)), config, keep=("month",))
    price = F.col("fiyat") / F.col("m2")
    return rows.groupBy("month", "il", "ilce").agg(
        F.count("*").alias("listings"), F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch")
    )


def update_price_sketches(spark: SparkSession, raw: DataFrame, path: str, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """The sketches under `path`, brought up to date with `raw`.

    Only captures of months that may still get rows are read; sketches of closed months stay
    as they are. A month is replaced as a whole, so that an update can be repeated.
    """
    stored = spark.read.schema(_SKETCHES)
    newest = stored.parquet(path).agg(F.max("month")).first()[0] if path_exists(spark, path) else None
    if newest is not None:
        year, month = divmod(newest.year * 12 + newest.month - LATE_MONTHS, 12)
        # A bound on the column itself, so that the scan skips older rows.
        raw = raw.where(F.col("scraped_at") >= F.lit(dt.datetime(year, month + 1, 1, tzinfo=dt.timezone.utc)))
    sketches = price_sketches(raw, config).repartition("month")
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return stored.parquet(path)


def price_levels(sketches: DataFrame) -> DataFrame:
    """Listings and quartiles of the price per square metre for each district, each province and the country.

    (level, il, ilce, listings, low_price_m2, median_price_m2, high_price_m2). A listing counts once for each
    month in which it was seen. Quartiles come from merged sketches: their rank is near, not exact.
    """
    merged = sketches.rollup("il", "ilce").agg(
        F.grouping_id().alias("rolled"), F.sum("listings").alias("listings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    level = F.when(F.col("rolled") == 0, "district").when(F.col("rolled") == 1, "province").otherwise("country")
    quartiles = {"low_price_m2": 0.25, "median_price_m2": 0.5, "high_price_m2": 0.75}
    return merged.select(
        level.alias("level"), "il", "ilce", "listings",
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in quartiles.items()),
    )
