"""Streaming jobs fed in stages, stopped and restarted, end equal to their batch counterparts."""

from __future__ import annotations

import os
import shutil

import pytest
from emlak.operators import cleaning as C
from emlak.operators.metrics import regression_metrics
from emlak.operators.quoting import quote_requests, validate_requests
from emlak.operators.reports import district_counts, room_counts
from emlak.sources.csv_lines import parse_lines, parsed_rows
from emlak.streaming import exports, listings, metrics

from rows import bag


def staged_files(df, folder, order_by, parts=4):
    """Write the table as `parts` files ordered by `order_by`; return their paths in order."""
    df.repartitionByRange(parts, order_by).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def run_in_two_phases(files, landing, run):
    """Land half the files and run; stop; land the rest and run again (a restart)."""
    half = len(files) // 2
    land(files[:half], landing)
    run()
    land(files[half:], landing)
    return run()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "listings_raw.parquet"))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_stream_clean_listings_equals_batch(spark, data_dir, sample, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, sample, "listings_raw.parquet"))
    files = staged_files(raw, os.path.join(scratch, "staged"), "scraped_at")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    result = run_in_two_phases(
        files, landing, lambda: listings.run_clean_listings(spark, landing, out, max_files_per_trigger=1)
    )
    assert bag(result) == bag(C.clean_listings(raw))
    report = {r.ilce: r.sayi for r in listings.district_report_so_far(spark, out).collect()}
    assert report == {r.ilce: r.sayi for r in district_counts(C.clean_listings(raw)).collect()}
    again = listings.run_clean_listings(spark, landing, out, max_files_per_trigger=1)
    assert again.count() == result.count()


def test_stream_counts_equal_batch(spark, raw, scratch):
    files = staged_files(raw, os.path.join(scratch, "staged"), "scraped_at")
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    land(files[:2], landing)
    listings.run_room_layout_counts(spark, landing, out, 1)
    listings.run_district_counts(spark, landing, out, max_files_per_trigger=1)
    land(files[2:], landing)
    layouts = listings.run_room_layout_counts(spark, landing, out, 1)
    districts = listings.run_district_counts(spark, landing, out, max_files_per_trigger=1)
    assert bag(layouts) == bag(room_counts(C.first_steps(raw)))
    assert bag(districts) == bag(district_counts(C.clean_listings(raw)))


def test_stream_metrics_equal_batch(spark, data_dir, scratch):
    scores = spark.read.parquet(os.path.join(data_dir, "sf0.01", "model_scores.parquet"))
    files = staged_files(scores, os.path.join(scratch, "staged"), "scored_at")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    got = run_in_two_phases(files, landing, lambda: metrics.run_model_metrics(spark, landing, out, 1))
    want = {r.model_version: r for r in regression_metrics(scores, ["model_version"]).collect()}
    for r in got.collect():
        w = want[r.model_version]
        assert (r.rows_scored, r.rows_invalid) == (w.rows_scored, w.rows_invalid)
        for m in ("rmse", "mse", "r2", "mae"):
            assert r[m] == pytest.approx(w[m], rel=1e-9)


def test_stream_ingest_equals_batch_and_skips_seen_files(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "listing_csv_lines.parquet"))
    files = staged_files(lines, os.path.join(scratch, "staged"), "file_name", parts=2)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    got = run_in_two_phases(files, landing, lambda: exports.run_ingest_exports(spark, landing, out, 1))
    # A file delivered a second time, under a new landing name, is not read twice.
    shutil.copy(files[0], os.path.join(landing, "again-" + os.path.basename(files[0])))
    got = exports.run_ingest_exports(spark, landing, out, 1)
    assert bag(got) == bag(parsed_rows(parse_lines(lines)))
