"""Reading the input tables and locating the jobs' shared output folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTINGS_RAW = "listings_raw"
LISTING_CSV_LINES = "listing_csv_lines"
QUOTE_REQUESTS = "quote_requests"
MODEL_SCORES = "model_scores"
QUOTE_LOG = "quote_log"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """The table's file and any later files landing beside it under the same name (`<name>*.parquet`).

    Streaming file sources need a folder or a pattern; this pattern lets a
    stream start from the table as stored and pick up new drops next to it.
    """
    return f"{base_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


def written(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """`df` written to `path` and read back: later steps start from its files, and Spark knows its size."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    # With the schema given, a table without rows, which may have no file, reads back too.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, models and checkpoints.

    It is the session's checkpoint folder (`spark.checkpoint.dir`), which a
    cluster points at storage that every executor can reach. Only when a local
    session has none, a fresh folder is made and set as the checkpoint folder, so
    that later checkpoints land beside the outputs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="emlak-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def dataset_folder(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder of the work root reserved for outputs derived from `base_dir`."""
    absolute = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(absolute.rstrip("/")) or "data"
    return "/".join((work_root(spark), "emlak", f"{name}-{tag}", *parts))


def fresh_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """A new folder for one run's outputs, which no later run writes to."""
    return dataset_folder(spark, base_dir, name, uuid.uuid4().hex)


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, the one that Spark itself reads and writes with."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, local or not."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def input_version(spark: SparkSession, base_dir: str, name: str) -> str:
    """A text that changes whenever the table's files do: their names, sizes or times of change."""
    hpath, fs = _file_system(spark, table_path(base_dir, name))
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:12]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Leave a marker that everything a job writes to `folder` is there."""
    hpath, fs = _file_system(spark, f"{folder}/_COMPLETE")
    fs.create(hpath).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_COMPLETE")
