"""Price drops of listings, reported while captures keep arriving.

A late capture takes its place in its listing's history and may add a drop, move one or
take one back. So the stream's state holds each listing's distinct captures. Each batch
works out the drops of the listings it touched anew and writes them as those listings'
latest report. A listing without drops has an empty report, which takes earlier ones back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.operators.history import price_history
from emlak.streaming.common import batch_path, file_stream, run_until_caught_up

REPORT_SCHEMA = "_id string, drops array<struct<dropped_at: timestamp, old_price: int, new_price: int>>, batch_id long"


def price_drops(captures: DataFrame) -> DataFrame:
    """Each fall of a listing's price: (_id, dropped_at, old_price, new_price)."""
    old = (F.col("fiyat") - F.col("change")).cast("int")
    return price_history(captures).where("change < 0").select("_id", F.col("valid_from").alias("dropped_at"), old.alias("old_price"), F.col("fiyat").alias("new_price"))


def run_price_drops(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the drops of all listings current from a stream of raw captures; returns those known now."""
    reports = f"{out_dir}/reports"

    def report(touched: DataFrame, batch_id: int) -> None:
        touched = touched.persist()
        try:
            drops = price_drops(touched.select("_id", F.inline("captures"))).groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("dropped_at", "old_price", "new_price"))).alias("drops"))
            current = touched.select("_id").join(drops, "_id", "left").withColumn("drops", F.coalesce("drops", F.array().cast(drops.schema["drops"].dataType)))
            current.write.mode("overwrite").parquet(batch_path(reports, batch_id))
        finally:
            touched.unpersist()

    captures = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger).where("_id IS NOT NULL AND fiyat > 1")
    query = (
        captures.groupBy("_id")
        .agg(F.collect_set(F.struct("scraped_at", "fiyat")).alias("captures"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(report)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return drops_so_far(spark, out_dir)


def drops_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The drops in each listing's latest report."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/reports")
    return reports.groupBy("_id").agg(F.max_by("drops", "batch_id").alias("drops")).select("_id", F.inline("drops"))
