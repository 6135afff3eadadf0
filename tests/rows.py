"""Small hand-built tables for the tests. Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "_id string, m2 int, oda string, il string, ilce string, fiyat int, "
    "binaYasi int, metreKare string, ilan_tarihi timestamp, scraped_at timestamp"
)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def raw_listings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (_id, m2, oda, il, ilce, fiyat, binaYasi[, metreKare]) with timestamps filled in."""
    full = []
    for r in rows:
        r = tuple(r) + ("100",) * (8 - len(r))
        full.append((*r, T0, T0))
    return spark.createDataFrame(full, RAW_SCHEMA)


def bag(df: DataFrame) -> list[tuple]:
    """Rows as a sorted list of tuples, for comparing multisets."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
