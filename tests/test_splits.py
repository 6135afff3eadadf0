"""Keyed and random holdout splits."""

from __future__ import annotations

import hashlib
import math
import os

from emlak.operators import cleaning as C
from emlak.operators.splits import DRAW_COLUMN, with_draw, with_keyed_side, with_random_side


def python_side(key):
    if key is None:
        return "train"
    bucket = int(hashlib.md5(f"1234|{key}".encode("utf-8")).hexdigest()[:8], 16) % 10000
    return "train" if bucket < 9000 else "holdout"


def test_keyed_side_matches_the_hash_rule(spark):
    # Made up for the test: ids, including a repeated one, an empty one and a missing one.
    ids = ["a", "b", "659379c25e22000000e5e1d0", "ç", "", None, "a"] + [f"id{i}" for i in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "_id string")
    got = [(r._id, r.side) for r in with_keyed_side(df).collect()]
    assert got == [(i, python_side(i)) for i in ids]


def test_random_split_is_repeatable_and_near_its_weights(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "listings_raw.parquet"))


    def split():
        clean = C.clean_listings(with_draw(raw), keep=("_id", DRAW_COLUMN))
        return sorted(tuple(r) for r in with_random_side(clean).collect())

    a = split()
    broadcast, size = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.files.maxPartitionBytes"
    spark.conf.set(broadcast, "-1")
    spark.conf.set(size, "100k")
    try:
        assert split() == a
    finally:
        spark.conf.unset(broadcast)
        spark.conf.unset(size)
    n = len(a)
    share = sum(1 for r in a if r[-1] == "holdout") / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n) + 1 / n
