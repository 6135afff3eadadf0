"""Streaming versions of the listing cleaning job and its reports.

Raw captures keep arriving; these jobs keep the layout counts, the district
counts and the clean table current, and resume from their checkpoints after
a stop without counting or emitting any row twice.

The clean table needs care because district support is a property of all rows
seen so far: a row may only be emitted once its district has 50 rows, and a
district that reaches 50 late must release its earlier rows too. Each
micro-batch therefore:

1. applies every per-row cleaning rule and the price filter;
2. adds the batch's per-district counts to the previous counts snapshot
   (a table with one row per district);
3. emits the batch's rows of districts already supported before the batch,
   plus, for districts that cross the threshold in this batch, the batch's
   rows and every pending row from earlier batches;
4. parks the rows of districts still below the threshold as pending, in
   partitions by a hash bucket of the district, so releasing a district reads
   only its bucket.

All of it is joins of the batch against the small counts snapshot, so a hot
district is never gathered into one task; every write goes to a
`batch_id=<n>` partition in overwrite mode, so a replayed batch rewrites its
own outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.config import CLEAN_COLUMNS, CleaningConfig
from emlak.operators.cleaning import DEFAULT_CLEANING, filter_below, first_steps, group_counts, row_rules
from emlak.operators.reports import ranked, room_counts
from emlak.streaming.common import (
    batch_path,
    file_stream,
    latest_batch_below,
    overwrite_table,
    run_until_caught_up,
)


def run_room_layout_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep (oda, sayi) over rows after the first cleaning steps current; returns the latest table."""
    counts = room_counts(first_steps(file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)))
    table = f"{out_dir}/room_layout_counts"
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_layouts")
        .foreachBatch(lambda df, _: overwrite_table(df, table))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(table)


def run_district_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    config: CleaningConfig = DEFAULT_CLEANING,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep (ilce, sayi) of supported districts current; districts below the threshold are left out."""
    rows = filter_below(
        row_rules(file_stream(spark, source, max_files_per_trigger=max_files_per_trigger), config),
        "fiyat",
        config.price_bound,
    )
    counts = group_counts(rows, config.support_key, "sayi")
    table = f"{out_dir}/district_counts"

    def publish(df: DataFrame, _batch_id: int) -> None:
        overwrite_table(df.filter(F.col("sayi") >= F.lit(config.min_support)), table)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_districts")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(table)


# Parked rows are spread over this many district-hash partitions.
PENDING_BUCKETS = 64


def district_bucket(key: str) -> Column:
    """The hash bucket of a district, the partition column of parked rows."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(PENDING_BUCKETS)).cast("int")


class CleanListingsBatch:
    """The foreachBatch step of the streaming clean job (see the module notes)."""

    def __init__(self, spark: SparkSession, out_dir: str, config: CleaningConfig = DEFAULT_CLEANING):
        self.spark = spark
        self.config = config
        self.key = config.support_key
        self.counts_dir = f"{out_dir}/counts"
        self.pending_dir = f"{out_dir}/pending"
        self.clean_dir = f"{out_dir}/clean"
        self.report_dir = f"{out_dir}/district_report"

    def previous_counts(self, batch_id: int) -> DataFrame | None:
        prev = latest_batch_below(self.spark, self.counts_dir, batch_id)
        if prev is None:
            return None
        return self.spark.read.parquet(batch_path(self.counts_dir, prev)).select(self.key, "count")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, key, threshold = self.spark, self.key, self.config.min_support
        rows = filter_below(row_rules(batch, self.config), "fiyat", self.config.price_bound).persist()
        try:
            added = group_counts(rows, key, "added")
            before = self.previous_counts(batch_id)
            if before is None:
                before = spark.createDataFrame([], f"{key} string, count long")
            merged = (
                before.withColumnRenamed("count", "before")
                .join(added, on=key, how="full_outer")
                .select(
                    key,
                    F.coalesce(F.col("before"), F.lit(0)).alias("before"),
                    (F.coalesce(F.col("before"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))).alias("count"),
                )
            )
            snapshot = batch_path(self.counts_dir, batch_id)
            merged.write.mode("overwrite").parquet(snapshot)
            merged = spark.read.parquet(snapshot)

            supported_after = merged.filter(F.col("count") >= F.lit(threshold))
            crossing = supported_after.filter(F.col("before") < F.lit(threshold)).select(key)

            emitted = rows.join(supported_after.select(key), on=key, how="left_semi")
            # Parked rows are read only in a batch where some district crosses the threshold,
            # and only from the hash buckets of those districts (partition pruning).
            pending_before = latest_batch_below(spark, self.pending_dir, batch_id) is not None
            buckets = [r.bucket for r in crossing.select(district_bucket(key).alias("bucket")).distinct().collect()]
            if pending_before and buckets:
                # Declared, since batches that parked nothing leave no file to read a schema from.
                schema = rows.select(*CLEAN_COLUMNS).schema.add("batch_id", "long").add("bucket", "integer")
                parked = spark.read.schema(schema).parquet(self.pending_dir).filter(
                    (F.col("batch_id") < F.lit(batch_id)) & F.col("bucket").isin(*buckets)
                )
                released = parked.join(crossing, on=key, how="left_semi").select(*CLEAN_COLUMNS)
                emitted = emitted.select(*CLEAN_COLUMNS).unionByName(released)
            emitted.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(batch_path(self.clean_dir, batch_id))

            waiting = rows.join(supported_after.select(key), on=key, how="left_anti")
            waiting.select(*CLEAN_COLUMNS).withColumn("bucket", district_bucket(key)).write.mode(
                "overwrite"
            ).partitionBy("bucket").parquet(batch_path(self.pending_dir, batch_id))

            supported = supported_after.select(key, F.col("count").alias("sayi"))
            overwrite_table(supported, self.report_dir)
        finally:
            rows.unpersist()


def run_clean_listings(
    spark: SparkSession,
    source: str,
    out_dir: str,
    config: CleaningConfig = DEFAULT_CLEANING,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the clean table current from a stream of raw captures; returns every clean row emitted so far."""
    step = CleanListingsBatch(spark, out_dir, config)
    query = (
        file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint_clean")
        .foreachBatch(step)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return clean_so_far(spark, out_dir)


def clean_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every clean row the streaming job has emitted, across all committed batches."""
    return spark.read.parquet(f"{out_dir}/clean").select(*CLEAN_COLUMNS)


def district_report_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current district report of the streaming clean job, ranked as the batch report is."""
    counts = spark.read.parquet(f"{out_dir}/district_report")
    return ranked(counts, F.col("sayi").desc(), F.col(counts.columns[0]).asc())
