"""Quoting price requests continuously as they arrive.

A retried request repeats its whole row, so requests are deduplicated by id in
the streaming state store before quoting: each id is quoted once however
often it is retried or redelivered, and late requests are quoted like any
other. No watermark bounds that state, because forgetting an id would let a
late retry be quoted twice; at scale the state store should be the RocksDB
provider. The model is loaded and the lists of known places are written once
per run; every batch joins those small tables.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from emlak.operators.quoting import quote_requests, validate_requests
from emlak.plans.jobs import written_places
from emlak.sources.models import load_model
from emlak.streaming.common import batch_path, file_stream, run_until_caught_up


def run_quote_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    clean: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Quote every request that has arrived; returns all quotes written so far."""
    model: PipelineModel = load_model(model_path)
    places = written_places(clean, f"{out_dir}/places/{uuid.uuid4().hex}")
    quotes_dir = f"{out_dir}/quotes"

    def quote_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch, places, deduplicate=False)
        quote_requests(model, validated).write.mode("overwrite").parquet(batch_path(quotes_dir, batch_id))

    requests = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger).dropDuplicates(["request_id"])
    query = (
        requests.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint_quotes")
        .foreachBatch(quote_batch)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return quotes_so_far(spark, out_dir)


def quotes_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ("request_id", "m2", "oda", "il", "ilce", "status", "prediction", "price", "quote")
    return spark.read.parquet(f"{out_dir}/quotes").select(*cols)
