"""The price index, price ranges, linked groups, the drop stream and the backtest, on sample tables and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emlak.config import ModelConfig
from emlak.operators import history, market
from emlak.operators.distributions import kth_smallest
from emlak.operators.groups import linked_groups
from emlak.operators.quoting import range_factors, with_price_ranges
from emlak.plans import jobs, queries
from emlak.streaming.price_drops import price_drops, run_price_drops
from rows import RAW_SCHEMA


def test_linked_groups_reach_along_chains(spark, scratch):
    rng = random.Random(4)
    chains = [range(0, 20), range(20, 40), range(40, 61), range(100, 130)]
    links = [(i, i + 1) for chain in chains[:3] for i in chain[:-1]] + [(i, 100) for i in chains[3]]
    names = {i: f"{rng.randrange(10**9):09d}" for i in range(200)}
    rows = spark.createDataFrame([(names[a], names[b]) for a, b in links], "a string, b string")
    got = {r.item: r.first for r in linked_groups(rows, scratch).collect()}
    want = {names[i]: min(names[j] for j in chain) for chain in chains for i in chain}
    assert got == want
    assert linked_groups(rows.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_index_matches_plain_least_squares(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    valid = history.valid_listings(queries.latest_listing_captures(spark, base), keep=("binaYasi", "ilan_tarihi"))
    rows = valid.withColumn("month", history.month_of("ilan_tarihi")).toPandas()
    months = sorted(rows["month"].unique())
    dummies = [(rows[c].to_numpy()[:, None] == np.array(sorted(rows[c].unique()))[None, :]).astype(float) for c in ("month", "oda")]
    places = (rows["il"] + "|" + rows["ilce"]).to_numpy()
    x = np.column_stack([*dummies, places[:, None] == np.unique(places)[None, :], np.log(rows["m2"]), rows["binaYasi"]]).astype(float)
    effects = np.linalg.lstsq(x, np.log(rows["fiyat"].to_numpy(float)), rcond=None)[0]
    got = {r.month: (r.listings, r.price_index) for r in queries.house_price_index(spark, base).collect()}
    assert sorted(got) == months
    for i, month in enumerate(months):
        n, index = got[month]
        assert n == (rows["month"] == month).sum()
        assert index is None and scale == "odd" or math.isclose(index, 100 * math.exp(effects[i] - effects[0]), rel_tol=1e-6)


def _listing(i, m2, district, price, month, age=1):
    posted = dt.datetime(2025, month, 3)
    return (f"id{i}", m2, "2+1", "a", district, price, age, "100", posted, posted)


def test_price_index_is_open_for_a_month_without_common_districts(spark):
    rows = [_listing(i, 50 + i % 7, "x", (100 + i % 7) * (2 if i % 2 else 1), 1 + i % 2, i % 5) for i in range(40)]
    rows += [_listing(100 + i, 50 + i, "elsewhere", 100 + i, 3, i % 4) for i in range(9)]
    index = {r.month.month: r.price_index for r in market.house_price_index(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert index[1] == 100 and index[3] is None and index[2] is not None
    dearer = [(*r[:5], r[5] * 3 if r[8].month == 2 else r[5], *r[6:]) for r in rows]
    again = {r.month.month: r.price_index for r in market.house_price_index(spark.createDataFrame(dearer, RAW_SCHEMA)).collect()}
    assert math.isclose(again[2], 3 * index[2], rel_tol=1e-9)
    assert market.house_price_index(spark.createDataFrame([], RAW_SCHEMA)).count() == 0


def test_ranks_are_exact(spark):
    rng = np.random.default_rng(0)
    values = np.round(rng.normal(size=5000), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 2, 250, 2500, 4750, 5000):
        assert kth_smallest(df, "v", k, len(values)) == np.sort(values)[k - 1]


def test_price_ranges_hold_for_nine_in_ten(spark):
    rng = np.random.default_rng(1)
    rows = [(float(p * f), float(p)) for p, f in zip(rng.uniform(1, 9, 399), rng.lognormal(size=399), strict=True)] + [(5.0, -1.0), (5.0, None)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    out = with_price_ranges(df, range_factors(df)).collect()
    assert sum(r.low <= r.label <= r.high for r in out if r.low is not None) == 399 - 2 * 19
    assert sum(r.low is None and r.high is None for r in out) == 2
    assert range_factors(df.limit(18)) is None


def test_late_captures_correct_reported_drops(spark, scratch):
    """Made-up captures of one listing, landing as files one after the other."""
    day = lambda n: dt.datetime(2025, 1, n)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def land(*rows):
        full = [(i, 1, "2+1", "a", "b", price, 1, "1", day(1), day(d)) for i, d, price in rows]
        spark.createDataFrame(full, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = run_price_drops(spark, landing, out).collect()
        return sorted((r._id, r.dropped_at.day, r.old_price, r.new_price) for r in found)

    assert land(("a", 1, 300), ("a", 9, 250), ("b", 1, 10)) == [("a", 9, 300, 250)]
    assert land(("a", 5, 250), ("b", 2, 1), (None, 2, 5)) == [("a", 5, 300, 250)]  # moves the drop; 1 is no price
    assert land(("a", 3, 200), ("a", 5, 250)) == [("a", 3, 300, 200)]
    assert land(("a", 1, 150), ("b", 3, 9)) == [("b", 3, 10, 9)]  # takes the drop back
    assert price_drops(spark.read.parquet(landing).where("fiyat > 1")).count() == 1


def test_the_backtest_learns_from_the_past_only(spark, data_dir, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "listings_raw.parquet"))
    rows = jobs.run_backtest_job(spark, raw, scratch, ModelConfig(max_iter=2)).orderBy("period_start").collect()
    assert [r.period_start.month for r in rows] == [7, 1, 7, 1][: len(rows)] and len(rows) >= 3
    assert [r.rows_train for r in rows] == sorted(r.rows_train for r in rows)
    for r in rows:
        known = raw.where(F.col("scraped_at") < F.lit(r.period_start)).count()
        assert 0 < r.rows_train < known and abs(r.bias) <= r.rmse and r.rows_scored > 0


def test_a_crowd_of_equal_homes_leaves_few_links(spark, scratch):
    """Made-up listings of one kind of home, most of which may follow many others."""
    rng = random.Random(2)
    rows = []
    for i in range(700):
        posted = dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(500), hours=i % 3)
        price = round(1000 * 1.13 ** rng.randrange(12)) + rng.randrange(20)
        rows.append((f"id{i:03d}", 80, "2+1", "a", "b", price, 1 + i % 2, "80", posted, posted + dt.timedelta(days=rng.randrange(30))))
    group = {r[0]: r[0] for r in rows}
    pairs = [(a, b) for a in rows for b in rows if a[6] == b[6] and dt.timedelta(0) < b[8] - a[9] <= dt.timedelta(days=90) and 10 * abs(a[5] - b[5]) <= max(a[5], b[5])]
    for a, b in pairs:
        old, new = group[a[0]], group[b[0]]
        if old != new:
            group = {k: new if v == old else v for k, v in group.items()}
    linked = {r[0] for pair in pairs for r in pair}
    got = market.relisted_homes(spark.createDataFrame(rows, RAW_SCHEMA), scratch).collect()
    sets = lambda names: {frozenset(k for k in names if names[k] == v) for v in names.values()}
    assert sets({r._id: r.home_id for r in got}) == sets({k: v for k, v in group.items() if k in linked})
    assert spark.read.parquet(f"{scratch}/homes/links").count() < 2 * len(rows) < len(pairs)


@pytest.mark.parametrize("at_once", [0, 100_000])
def test_nearest_listings_match_a_full_comparison(monkeypatch, at_once):
    monkeypatch.setattr(market, "COMPARED_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    for n in (1, 4, 6, 7, 250):
        points = pd.DataFrame({"m2": rng.integers(40, 90, n), "binaYasi": rng.integers(0, 30, n), "scraped_at": rng.integers(0, 9, n), "_id": [f"{i:03d}" for i in range(n)], "fiyat": rng.integers(2, 99, n)})
        for r in market.nearest_in_group(points, 5).itertuples():
            difference = (points["m2"] - r.m2).abs() + (points["binaYasi"] - r.binaYasi).abs()
            want = sorted(zip(difference, -points["scraped_at"], points["_id"], strict=True))[:6]
            assert [(x["difference"], x["_id"]) for x in r.nearest] == [(d, i) for d, _, i in want]


def test_nearest_listings_of_many_groups_keep_apart():
    rng = np.random.default_rng(5)
    sizes = [1, 3, 40, 7, 2]
    n = sum(sizes)
    points = pd.DataFrame({"group": np.repeat(range(5), sizes), "m2": rng.integers(40, 60, n), "binaYasi": rng.integers(0, 9, n), "scraped_at": rng.integers(0, 4, n), "_id": [f"{i:03d}" for i in range(n)], "fiyat": 5})
    named = lambda found: [(r.m2, r.binaYasi, [(x["difference"], x["_id"]) for x in r.nearest]) for r in found.itertuples()]
    got = market.nearest_in_group(points, 5)
    for group, rows in points.groupby("group"):
        assert sorted(named(got[got["group"] == group])) == sorted(named(market.nearest_in_group(rows.drop(columns="group"), 5)))
