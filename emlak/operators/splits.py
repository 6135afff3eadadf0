"""Train/holdout splits of the clean table.

Both splits tag rows with a `side` column instead of producing two DataFrames,
so one pass over the input serves both sides.

* The keyed split hashes the listing id: stable across runs, engines and
  partitionings, and all captures of one listing share a side.
* The random split draws one uniform number per raw row from the seed and the
  row's place: its file's name and its number in that file. Whatever joins,
  partitions and cores a run has, a row draws the same number. The draw rides
  along through cleaning as a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.config import KEYED_SPLIT_BUCKETS, KEYED_SPLIT_TRAIN_BELOW, SPLIT_SEED, SPLIT_WEIGHTS

TRAIN = "train"
HOLDOUT = "holdout"
VALIDATION = "validation"
DRAW_COLUMN = "_draw"


def keyed_bucket(key, seed: int = SPLIT_SEED, buckets: int = KEYED_SPLIT_BUCKETS) -> Column:
    """md5 of '<seed>|<key>', first 8 hex digits read as an unsigned number, modulo `buckets`."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def keyed_side(key="_id", seed: int = SPLIT_SEED, train_below: int = KEYED_SPLIT_TRAIN_BELOW) -> Column:
    """'train' for a null key or a bucket below `train_below`, else 'holdout'."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.when(key_col.isNull() | (keyed_bucket(key_col, seed) < F.lit(train_below)), F.lit(TRAIN)).otherwise(
        F.lit(HOLDOUT)
    )


def with_keyed_side(df: DataFrame, key: str = "_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Tag rows with the keyed side."""
    return df.withColumn("side", keyed_side(key, seed))


def with_draw(raw: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Attach the uniform draw of the random split; `raw` must be a table as read from Parquet files."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return raw.withColumn(DRAW_COLUMN, F.pmod(place, F.lit(1 << 53)) / F.lit(float(1 << 53)))


def random_side(weights=SPLIT_WEIGHTS, draw: str = DRAW_COLUMN) -> Column:
    """'train' when the draw falls below the train weight's share, else 'holdout'."""
    share = weights[0] / float(sum(weights))
    return F.when(F.col(draw) < F.lit(share), F.lit(TRAIN)).otherwise(F.lit(HOLDOUT))


def with_random_side(df: DataFrame, weights=SPLIT_WEIGHTS, draw: str = DRAW_COLUMN) -> DataFrame:
    """Replace the draw column by the random side."""
    return df.withColumn("side", random_side(weights, draw)).drop(draw)
