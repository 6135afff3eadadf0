"""Latest captures, monthly prices and price changes against DuckDB over the sample tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from emlak.operators.history import price_history, underpriced
from emlak.plans import queries
from support import normalized

LATEST = """
    SELECT * EXCLUDE n FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY scraped_at DESC, fiyat NULLS LAST, m2 NULLS LAST, oda NULLS LAST,
            il NULLS LAST, ilce NULLS LAST, binaYasi NULLS LAST, metreKare NULLS LAST, ilan_tarihi NULLS LAST) AS n
        FROM read_parquet('{base}/listings_raw.parquet') WHERE _id IS NOT NULL
    ) WHERE n = 1
"""
CHANGES = """
    WITH q AS (SELECT DISTINCT request_id, model_version AS v, CASE WHEN prediction IS NULL THEN NULL WHEN isnan(prediction) THEN 0
        ELSE trunc(greatest(least(prediction, 2147483647), -2147483648))::BIGINT // 1000 * 1000 END::INT AS p
        FROM read_parquet('{base}/quote_log.parquet'))
    SELECT a.request_id, a.v, b.v, a.p, b.p, b.p::BIGINT - a.p FROM q a JOIN q b ON a.request_id = b.request_id AND a.v < b.v
"""
HISTORY = """
    WITH c AS (SELECT _id, scraped_at AS t, min(fiyat) AS p FROM read_parquet('{base}/listings_raw.parquet')
            WHERE _id IS NOT NULL AND fiyat IS NOT NULL GROUP BY ALL),
        s AS (SELECT *, lag(p) OVER (PARTITION BY _id ORDER BY t) AS before FROM c),
        n AS (SELECT *, count(*) FILTER (WHERE before <> p) OVER (PARTITION BY _id ORDER BY t) AS stretch FROM s),
        g AS (SELECT _id, stretch, min(p) AS p, min(t) AS t, count(*) AS n FROM n GROUP BY ALL)
    SELECT _id, p, t, lead(t) OVER w, n, p::BIGINT - lag(p) OVER w FROM g WINDOW w AS (PARTITION BY _id ORDER BY stretch)
"""


@pytest.mark.parametrize(
    ("name", "sql"),
    [("latest_listing_captures", LATEST), ("quote_price_changes", CHANGES), ("listing_price_history", HISTORY)],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, scale):
    base = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(sql.format(base=base)).fetchall()
    assert normalized(map(tuple, getattr(queries, name)(spark, base).collect())) == normalized(want)


def test_monthly_prices_count_each_listing_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = queries.monthly_district_prices(spark, base).collect()
    assert len({(r.il, r.ilce, r.month) for r in rows}) == len(rows) > 0
    assert all(r.month.day == 1 and 1 < r.median_price < 2_000_001 for r in rows)
    assert sum(r.listings for r in rows) <= queries.latest_listing_captures(spark, base).count()


def test_a_price_that_returns_starts_a_new_stretch(spark):
    seen = [("a", t, p) for t, p in [(1, 9), (2, 9), (2, 12), (3, 7), (4, None), (5, 9), (5, 9)]] + [(None, 1, 5)]  # made up
    raw = spark.createDataFrame(seen, "_id string, t long, fiyat int").selectExpr("_id", "timestamp_seconds(t) scraped_at", "fiyat")
    rows = price_history(raw).selectExpr("fiyat", "unix_seconds(valid_from) a", "unix_seconds(valid_to) b", "captures", "change")
    assert [tuple(r) for r in rows.orderBy("a").collect()] == [(9, 1, 3, 2, None), (7, 3, 5, 1, -2), (9, 5, None, 1, 2)]


def test_underpriced_listings_come_by_discount(spark):
    scored = spark.createDataFrame([("b", 50, 100.0), ("a", 50, 100.0), ("c", 10, 100.0), ("d", 100, 100.0)], "_id string, fiyat int, prediction double")
    assert [(r._id, r.discount) for r in underpriced(scored).collect()] == [("c", 0.9), ("a", 0.5), ("b", 0.5)]
