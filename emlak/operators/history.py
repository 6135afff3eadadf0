"""Listings and quotes over time: latest captures, monthly prices, and prices of competing model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emlak.config import CLEAN_COLUMNS, CleaningConfig
from emlak.functions.numbers import truncate_price
from emlak.operators.cleaning import DEFAULT_CLEANING, filter_below, row_rules


def latest_captures(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Per listing id (and value of the columns `per`), the whole row captured last; rows without an id are left out.

    Of different rows captured at the same time, the lowest price wins, then the lowest
    area, layout, province, district, building age, area text and posting time, missing
    values last. One aggregate per id: captures of a listing never meet in a window.
    """
    ties = ("fiyat", "m2", "oda", "il", "ilce", "binaYasi", "metreKare", "ilan_tarihi")
    others = [c for c in raw.columns if c not in ("_id", "scraped_at", *ties, *per)]
    # The order holds the whole row, so the least one is all that is kept and moved for an id.
    order = F.struct((-F.unix_micros("scraped_at")).alias("last"), *(x for c in ties for x in (F.isnull(c).alias(f"no {c}"), F.col(c))), *others)
    rows = raw.where(F.col("_id").isNotNull()).groupBy("_id", *per).agg(F.min(order).alias("row"))
    value = {"scraped_at": F.timestamp_micros(-F.col("row.last")), **{c: F.col(c) for c in ("_id", *per)}}
    return rows.select(*(value.get(c, F.col(f"row.`{c}`")).alias(c) for c in raw.columns))


def price_history(raw: DataFrame) -> DataFrame:
    """Per listing and stretch of captures with one price: the price, when it held and how it changed.

    Of several prices at the same time, the lowest counts. Rows without an id or a price are
    left out. A stretch lasts until the listing's next one begins; the last has no end.
    """
    times = raw.dropna(subset=["_id", "fiyat"]).groupBy("_id", "scraped_at").agg(F.min("fiyat").alias("fiyat"))
    captures = Window.partitionBy("_id").orderBy("scraped_at")
    changed = F.coalesce((F.col("fiyat") != F.lag("fiyat").over(captures)).cast("int"), F.lit(0))
    stretches = (
        times.repartition("_id")  # one shuffle serves both windows and the grouping between them
        .withColumn("changed", changed)
        .withColumn("stretch", F.sum("changed").over(captures))
        .groupBy("_id", "stretch")
        .agg(F.min("fiyat").alias("fiyat"), F.min("scraped_at").alias("valid_from"), F.count("*").alias("captures"))
    )
    order = Window.partitionBy("_id").orderBy("stretch")
    return stretches.select(
        "_id",
        "fiyat",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        "captures",
        (F.col("fiyat").cast("long") - F.lag("fiyat").over(order)).alias("change"),
    )


def priced_captures(captures: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Captures in clean form with their id, small districts included, without placeholder prices up to 1."""
    rows = filter_below(row_rules(captures, config, keep=("_id",)), "fiyat", config.price_bound)
    return rows.where(F.col("fiyat") > 1).select("_id", *CLEAN_COLUMNS)


def underpriced(scored: DataFrame) -> DataFrame:
    """Scored listings that ask less than their prediction, largest discount first."""
    return (
        scored.where(F.col("fiyat") < F.col("prediction"))
        .withColumn("discount", 1 - F.col("fiyat") / F.col("prediction"))
        .orderBy(F.desc("discount"), "_id")
    )


def month_of(time: str) -> Column:
    """The first day of a time's calendar month in UTC."""
    return F.trunc(F.to_utc_timestamp(F.col(time), F.current_timezone()), "month")


def valid_listings(captures: DataFrame, config: CleaningConfig = DEFAULT_CLEANING, keep: tuple[str, ...] = ()) -> DataFrame:
    """Captures cleaned as for training, with the columns `keep` as well, but small districts stay.

    A row that misses any value but its id is dropped, whether `keep` names the column or not.
    Areas of 0 or less and placeholder prices up to 1 are left out.
    """
    whole = captures.dropna(subset=[c for c in captures.columns if c != "_id"])
    rows = filter_below(row_rules(whole, config, keep), "fiyat", config.price_bound)
    return rows.where((F.col("m2") > 0) & (F.col("fiyat") > 1))


def monthly_prices(captures: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Listings, median price and median price per square metre by province, district and month of posting (UTC).

    See `valid_listings` for the listings that count.
    """
    return (
        valid_listings(captures, config, keep=("ilan_tarihi",))
        .groupBy("il", "ilce", month_of("ilan_tarihi").alias("month"))
        .agg(
            F.count("*").alias("listings"),
            F.median("fiyat").alias("median_price"),
            F.median(F.col("fiyat") / F.col("m2")).alias("median_price_m2"),
        )
    )


def version_price_changes(quotes: DataFrame) -> DataFrame:
    """For each request and pair of model versions that quoted it, both prices and their difference."""
    priced = quotes.select("request_id", F.struct("model_version", truncate_price("prediction").alias("price")).alias("quote"))
    by_request = priced.groupBy("request_id").agg(F.sort_array(F.collect_set("quote")).alias("quotes"))  # one per version
    later = F.slice("quotes", F.col("place") + 2, F.size("quotes"))
    return (
        by_request.select("request_id", "quotes", F.posexplode("quotes").alias("place", "a"))
        .select("request_id", "a", F.explode(later).alias("b"))
        .select(
            "request_id",
            F.col("a.model_version").alias("version_a"),
            F.col("b.model_version").alias("version_b"),
            F.col("a.price").alias("price_a"),
            F.col("b.price").alias("price_b"),
            (F.col("b.price").cast("long") - F.col("a.price")).alias("difference"),
        )
    )
