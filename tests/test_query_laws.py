"""Laws of the queries whose rows are partly open (top-k ties, previews, random draws), checked by brute force."""

from __future__ import annotations

import collections
import os

import pytest

from emlak.operators.reports import random_rows
from emlak.plans import queries


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_oldest_listings_hold_the_largest_ages(spark, base):
    got = [r.binaYasi for r in queries.oldest_listings(spark, base).collect()]
    ages = [r.binaYasi for r in spark.read.parquet(f"{base}/listings_raw.parquet").select("binaYasi").collect()]
    ranked = sorted(ages, key=lambda a: (a is None, -(a or 0)))
    assert collections.Counter(got) == collections.Counter(ranked[:100])


def test_random_scored_rows_are_distinct_source_rows(spark, base):
    scores = spark.read.parquet(f"{base}/model_scores.parquet")
    source = {r.score_id: tuple(r) for r in scores.collect()}
    drawn = queries.random_scored_rows(spark, base).collect()
    assert len(drawn) == 30 == len({r.score_id for r in drawn})
    assert all(source[r.score_id] == tuple(r) for r in drawn)
    first = [r.score_id for r in random_rows(scores, 30, seed=7).collect()]
    again = [r.score_id for r in random_rows(scores, 30, seed=7).collect()]
    assert sorted(first) == sorted(again)


def test_category_cardinality_counts_the_reports(spark, base):
    card = queries.category_cardinality(spark, base).first()
    assert card.layouts == queries.room_layout_counts(spark, base).count()
    assert card.districts == queries.district_counts(spark, base).count()


def test_plans_push_filters_and_prune_columns(spark, base):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    price = plan(queries.filter_price_bound(spark, base))
    assert "LessThan(fiyat,2000001)" in price
    projected = plan(queries.project_listing_columns(spark, base))
    assert "ReadSchema: struct<m2:int,oda:string,il:string,ilce:string,fiyat:int>" in projected
    for name in ("validate_quote_requests", "attach_district_count", "filter_district_support"):
        p = plan(getattr(queries, name)(spark, base))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in p, (name, node)
