"""The command-line entry lists every query and writes a result when asked."""

from __future__ import annotations

import os

from emlak.__main__ import available, main


def test_every_catalog_query_is_available():
    names = available()
    assert "valid_district_support" in names and "stream_quote_requests" in names
    assert "clean_outputs" not in names and "keyed_model" not in names


def test_main_writes_the_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "districts")
    main(["valid_district_support", os.path.join(data_dir, "sf0.01"), "--out", out])
    rows = spark.read.parquet(out).orderBy("position").collect()
    assert rows and rows[0].position == 1 and all(r.sayi >= 50 for r in rows)
