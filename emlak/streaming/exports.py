"""Streaming ingestion of CSV export files landing in a folder.

Each landing parquet file carries whole export files as (file_name, line_no,
line) rows, so a file's header always arrives in the same micro-batch as its
lines. Every batch is parsed with the batch parser; parsed lines (good and
quarantined) and the names of the files seen are written to `batch_id=<n>`
partitions. An export file name already seen in an earlier batch is skipped,
so a re-delivered file is not read twice, and a replayed batch rewrites its
own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.sources.csv_lines import parse_lines, parsed_rows, quarantine
from emlak.streaming.common import batch_path, file_stream, latest_batch_below, run_until_caught_up


class IngestBatch:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.files_dir = f"{out_dir}/files"
        self.lines_dir = f"{out_dir}/lines"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_name", "line_no"])
        if latest_batch_below(self.spark, self.files_dir, batch_id) is not None:
            seen = self.spark.read.parquet(self.files_dir).filter(F.col("batch_id") < F.lit(batch_id))
            lines = lines.join(seen.select("file_name"), on="file_name", how="left_anti")
        lines = lines.persist()
        try:
            parsed = parse_lines(lines).withColumn(
                "outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantined"))
            )
            parsed.write.mode("overwrite").partitionBy("outcome").parquet(batch_path(self.lines_dir, batch_id))
            lines.select("file_name").distinct().write.mode("overwrite").parquet(batch_path(self.files_dir, batch_id))
        finally:
            lines.unpersist()


def run_ingest_exports(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every export file that has landed; returns all parsed rows so far."""
    query = (
        file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint_ingest")
        .foreachBatch(IngestBatch(spark, out_dir))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return ingested_rows(spark, out_dir)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Well-formed rows from every committed batch, keyed by (file_name, line_no)."""
    return parsed_rows(spark.read.parquet(f"{out_dir}/lines").filter(F.col("outcome") == "parsed"))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines from every committed batch, with their reasons."""
    return quarantine(spark.read.parquet(f"{out_dir}/lines").filter(F.col("outcome") == "quarantined"))
