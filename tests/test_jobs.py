"""The end-to-end jobs write what they promise: one CSV export, ranked reports, a complete quarantine."""

from __future__ import annotations

import os
import tempfile

import pytest

from emlak.config import ModelConfig
from emlak.operators import cleaning as C
from emlak.operators.quoting import predict_requests, validate_requests
from emlak.operators.splits import DRAW_COLUMN, with_draw
from emlak.plans import jobs, queries
from emlak.sources.csv_lines import parse_lines, parsed_rows

from rows import bag


def test_ingest_job_keeps_every_line_once(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "listing_csv_lines.parquet"))
    out = jobs.run_ingest_job(spark, lines, os.path.join(scratch, "ingest"))
    good = {(r.file_name, r.line_no) for r in out.rows.select("file_name", "line_no").collect()}
    bad = {(r.file_name, r.line_no) for r in out.quarantine.select("file_name", "line_no").collect()}
    data_lines = lines.filter("line_no > 1 AND line <> ''").select("file_name", "line_no").distinct().count()
    assert not good & bad
    assert len(good) + len(bad) == data_lines
    assert out.rows.count() == parse_lines(lines).filter("reason IS NULL").count()
    assert all(r.reason for r in out.quarantine.collect())


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    """The sample's clean table with the draws that split it."""
    raw = with_draw(spark.read.parquet(os.path.join(data_dir, "sf0.01", "listings_raw.parquet")))
    out = tempfile.mkdtemp(prefix="emlak-jobs-")
    return jobs.run_clean_job(spark, raw, out, keep=("_id", DRAW_COLUMN), export=False).clean


@pytest.fixture(scope="module")
def trained(spark, clean):
    folder = tempfile.mkdtemp(prefix="emlak-train-")
    return folder, jobs.run_train_job(spark, clean, folder, ModelConfig(max_iter=8))


def test_train_and_evaluate_jobs_agree(spark, clean, trained, scratch):
    folder, train = trained
    report = train.report.first()
    assert report.rows_train + report.rows_holdout == clean.count()
    assert train.preview.count() == 20 and train.profile.count() == 5
    evaluated = jobs.run_evaluate_job(spark, f"{folder}/model", train.split, scratch)
    m = evaluated.metrics.first()
    assert m.rows_scored + m.rows_unseen == report.rows_holdout and m.rows_unseen == report.rows_unseen
    assert m.r2 == pytest.approx(report.r2) and m.rmse == pytest.approx(report.rmse) and m.r2 > 0
    assert m.rmse**2 == pytest.approx(m.mse) and m.mae <= m.rmse
    assert evaluated.preview.count() == 20 and evaluated.random_preview.count() == 30


def test_quote_job_gives_one_quote_per_request(spark, data_dir, clean, trained, scratch):
    requests = spark.read.parquet(os.path.join(data_dir, "sf0.01", "quote_requests.parquet"))
    quotes = jobs.run_quote_job(spark, f"{trained[0]}/model", requests, clean, scratch).collect()
    assert len(quotes) == len({q.request_id for q in quotes}) == requests.select("request_id").distinct().count()
    for q in quotes:
        assert (q.price is None) == (q.prediction is None) == (q.quote is None)
        assert q.price is None or (q.status == "ok" and q.price % 1000 == 0 and abs(q.prediction - q.price) < 1000)


def test_predictions_keep_requests_with_places_the_model_never_saw(spark, trained):
    ok = [(1, 100, "3+1", "akdere", "kuzeytepe", "ok"), (2, 100, "3+1", "akdere", "nowhere", "ok")]  # made up for the test
    validated = spark.createDataFrame(ok, "request_id long, m2 int, oda string, il string, ilce string, status string")
    got = {r.request_id: r.prediction for r in predict_requests(trained[1].model, validated).collect()}
    assert got[1] > 0 and got[2] is None


def test_cleaning_exports_equals_cleaning_their_parsed_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = parsed_rows(parse_lines(spark.read.parquet(f"{base}/listing_csv_lines.parquet"))).drop("file_name", "line_no")
    assert bag(queries.clean_listing_exports(spark, base)) == bag(C.clean_listings(rows)) != []


def test_a_join_with_written_place_lists_does_not_shuffle_requests(spark, data_dir, clean, scratch):
    requests = spark.read.parquet(os.path.join(data_dir, "sf0.01", "quote_requests.parquet"))
    places = jobs.written_places(clean, scratch)
    plan = validate_requests(requests, places, deduplicate=False)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2
