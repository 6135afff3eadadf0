"""Price levels from merged sketches, and time on the market, on sample tables and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from emlak.operators import history, market, price_levels
from rows import RAW_SCHEMA


def _rows_by_level(raw):
    month = history.month_of("scraped_at")
    seen = history.latest_captures(raw.withColumn("month", month), per=("month",))
    rows = history.valid_listings(seen, keep=("month",)).select("il", "ilce", (F.col("fiyat") / F.col("m2")).alias("price")).toPandas()
    prices = {("country", None, None): rows["price"]}
    prices |= {("province", il, None): part["price"] for il, part in rows.groupby("il")}
    return prices | {("district", *key): part["price"] for key, part in rows.groupby(["il", "ilce"])}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_quartiles_of_every_level_have_the_right_rank(spark, data_dir, scratch, sample):
    raw = spark.read.parquet(os.path.join(data_dir, sample, "listings_raw.parquet"))
    found = price_levels.price_levels(price_levels.update_price_sketches(spark, raw, f"{scratch}/sketches")).collect()
    want = _rows_by_level(raw)
    assert {(r.level, r.il, r.ilce): r.listings for r in found} == {k: len(v) for k, v in want.items()}
    for r in found:
        prices = np.sort(want[r.level, r.il, r.ilce].to_numpy())
        for share, value in ((0.25, r.low_price_m2), (0.5, r.median_price_m2), (0.75, r.high_price_m2)):
            first, last = np.searchsorted(prices, value, "left"), np.searchsorted(prices, value, "right")
            slack = 1 + 0.01 * len(prices)
            assert first - slack <= share * len(prices) <= last + slack


def test_an_update_reads_open_months_only(spark, data_dir, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "listings_raw.parquet"))
    path, until = f"{scratch}/sketches", F.lit(dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc))
    price_levels.update_price_sketches(spark, raw.where(F.col("scraped_at") < until), path)
    # Without the rows of closed months, an update still gives the levels of all months.
    recent = raw.where(F.col("scraped_at") >= F.lit(dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)))
    counts = lambda df: {(r.month, r.il, r.ilce): r.listings for r in df.drop("sketch").collect()}
    want = counts(price_levels.price_sketches(raw))
    assert counts(price_levels.update_price_sketches(spark, recent, path)) == want
    assert counts(price_levels.update_price_sketches(spark, raw, path)) == want
    for _ in range(2):
        none = price_levels.update_price_sketches(spark, raw.limit(0), f"{scratch}/none")
        assert price_levels.price_levels(none).count() == 0


def test_listings_still_online_are_unfinished(spark):
    """Four listings of one district: gone after 2 and 5 days, watched for 3 and 9 days up to the newest capture."""
    end = dt.datetime(2025, 6, 30)
    watched = [(2, 100), (5, 100), (3, 0), (9, 1)]
    rows = []
    for i, (days, ago) in enumerate(watched):
        seen = end - dt.timedelta(days=ago)
        rows.append((f"id{i}", 80, "2+1", "a", "b", 1000, 1, "80", seen - dt.timedelta(days=days), seen))
    found = market.time_on_market(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.gone, r.online_share) for r in found] == [(2, 4, 1, 0.75), (3, 3, 0, 0.75), (5, 2, 1, 0.375), (9, 1, 0, 0.375)]
    assert market.time_on_market(spark.createDataFrame([], RAW_SCHEMA)).count() == 0
