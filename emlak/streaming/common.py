"""Shared pieces of the streaming jobs: file sources, runs, and batch-keyed outputs.

Every streaming job keeps its progress in a checkpoint folder and writes its
outputs so that replaying a micro-batch after a restart rewrites the same
files instead of adding new ones: batch outputs live in `batch_id=<n>`
partitions written in overwrite mode, and small running tables (counts,
metrics) are rewritten whole on every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emlak.sources.tables import path_exists


def file_stream(
    spark: SparkSession, path: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A parquet file source over `path` (a folder where files land, or one file).

    The schema is declared, as streaming sources need; by default it is read
    from the files already there.
    """
    schema = schema if schema is not None else spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish, raising if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def latest_batch_below(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """The largest batch number below `batch_id` that has a committed output in `folder`."""
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        n = int(name.split("=", 1)[1])
        if n < batch_id and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            best = n if best is None else max(best, n)
    return best


def overwrite_table(df: DataFrame, path: str) -> None:
    """Rewrite a small running table whole."""
    df.write.mode("overwrite").parquet(path)
