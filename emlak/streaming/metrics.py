"""Error metrics per model version over a live stream of scored rows.

The batch metric expressions run unchanged as a streaming aggregation: their
buffers (counts, sums, variance moments) live in the state store, one small
entry per model version, so a restart resumes without counting a row twice.
Every trigger rewrites the small result table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emlak.operators.metrics import regression_metrics
from emlak.streaming.common import file_stream, overwrite_table, run_until_caught_up


def run_model_metrics(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-version rows_scored, rows_invalid, RMSE, MSE, R² and MAE current; returns the latest table."""
    scores = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    metrics = regression_metrics(scores, ["model_version"])
    table = f"{out_dir}/model_metrics"
    query = (
        metrics.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_metrics")
        .foreachBatch(lambda df, _: overwrite_table(df, table))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(table)
