"""Results that jobs store: they follow the input, stay readable, and survive empty tables."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from emlak.operators import cleaning as C
from emlak.operators.features import sparse_parts
from emlak.plans import jobs, queries
from emlak.sources.csv_lines import parse_lines
from emlak.streaming.listings import run_clean_listings

RAW = "_id string, m2 int, oda string, il string, ilce string, fiyat int, binaYasi int, metreKare string"


def listings(spark, district: str, n: int):
    """Listings of one district, made up for the test."""
    return spark.createDataFrame([(f"{district}{i}", 100, "3+1", "akdere", district, 500_000, 5, "100") for i in range(n)], RAW)


def test_an_ingest_result_stays_readable_after_the_next_run(spark, scratch):
    lines = [("a.csv", 1, "_id,m2,oda,il,ilce,fiyat,binaYasi,metreKare"), ("a.csv", 2, "x,1,3+1,il,ilce,5,2,90"), ("a.csv", 3, "x")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch}/listing_csv_lines.parquet")
    rows = queries.ingest_listing_csv(spark, scratch)
    assert queries.quarantine_listing_exports(spark, scratch).count() == 1
    assert [r._id for r in rows.collect()] == ["x"]


def test_an_empty_export_table_gives_empty_results(spark, scratch):
    none = spark.createDataFrame([], "file_name string, line_no long, line string")
    out = jobs.run_ingest_job(spark, none, os.path.join(scratch, "ingest"))
    assert out.rows.count() == 0 and out.quarantine.count() == 0


def test_a_stream_whose_first_batch_parks_nothing_goes_on(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    listings(spark, "yeni", 60).write.parquet(source)
    assert run_clean_listings(spark, source, out).count() == 60
    listings(spark, "eski", 60).write.mode("append").parquet(source)
    assert run_clean_listings(spark, source, out).count() == 120


def test_a_line_with_thousands_of_quoted_commas_parses_at_once(spark):
    header = "_id,m2,oda,il,ilce,fiyat,binaYasi,metreKare"
    long = "x" + "," * 8000
    lines = [("a", 1, header)] + [("a", i, f'{i},1,3+1,il,"{long}",5,,') for i in range(2, 102)]
    df = parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    started = time.time()
    assert {(r.ilce, r.fiyat, r.binaYasi, r.reason) for r in df.collect()} == {(long, 5, None, None)}
    assert time.time() - started < 20


def test_sparse_parts_reads_dense_and_sparse_vectors(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, Vectors.dense([0.0, 2.0, 3.0])), (2, Vectors.sparse(4, [1, 3], [5.0, 0.0]))], ["i", "v"])
    parts = df.orderBy("i").select(sparse_parts(F.col("v")).alias("p")).select("p.*")
    assert [tuple(r) for r in parts.collect()] == [(3, [1, 2], [2.0, 3.0]), (4, [1], [5.0])]
    assert "vector_to_array" not in parts._jdf.queryExecution().toString()


def test_support_counts_are_broadcast_by_the_clean_job(spark, scratch):
    raw = listings(spark, "yeni", 60).union(listings(spark, "az", 3))
    out = jobs.run_clean_job(spark, raw, scratch, export=False)
    assert out.clean.count() == 60 == C.clean_listings(raw).count()
