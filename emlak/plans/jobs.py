"""End-to-end jobs: clean, ingest exports, train, evaluate, quote.

Each job takes DataFrames and an output folder, writes its tables there and
returns DataFrames read back from what it wrote. Reading back cuts the lineage
(a lost executor recomputes from the written files, not from the raw scan)
and lets several reports share one materialised table instead of rescanning
the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emlak.config import (
    CATEGORY_COLUMNS,
    CLEAN_COLUMNS,
    SPLIT_WEIGHTS,
    TUNING_SETTINGS,
    VALIDATION_SHARE,
    CleaningConfig,
    ModelConfig,
)
from emlak.operators.cleaning import (
    DEFAULT_CLEANING,
    filter_below,
    labelled,
    project,
    row_rules,
    supported_keys,
)
from emlak.operators.metrics import regression_metrics
from emlak.operators.model import fit_price_model, known_categories, score, spread
from emlak.operators.quoting import Places, place_vocabulary, quote_requests, validate_requests
from emlak.operators.reports import district_report, preview, profile, random_rows, room_report
from emlak.operators.splits import DRAW_COLUMN, HOLDOUT, TRAIN, VALIDATION, with_random_side
from emlak.sources.csv_files import RAW_CSV_SCHEMA, read_csv_by_name, write_csv
from emlak.sources.csv_lines import headers, parse_lines, parsed_rows, quarantine
from emlak.sources.models import load_model, save_model
from emlak.sources.tables import written


@dataclass
class CleanOutputs:
    clean: DataFrame
    layout_report: DataFrame
    district_report: DataFrame
    csv_path: str


def run_clean_job(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    config: CleaningConfig = DEFAULT_CLEANING,
    keep: tuple[str, ...] = ("_id",),
    export: bool = True,
) -> CleanOutputs:
    """Clean raw listings; write the clean table, both reports and, with `export`, the one-file CSV export.

    The raw table is scanned once: every per-row rule runs in that scan and
    its five-column result is written. The layout report, the district
    support counts and the clean rows are then computed from that narrow table.
    `keep` columns (the listing id by default) ride along in the parquet table
    but not in the CSV export.
    """
    staged = written(row_rules(raw, config, keep), f"{out_dir}/stage")
    layout = room_report(staged)
    priced = filter_below(staged, "fiyat", config.price_bound)
    # Read back, the counts have a known size, so Spark can broadcast them instead of shuffling all rows.
    supported = written(supported_keys(priced, config.support_key, config.min_support), f"{out_dir}/supported")
    clean = written(priced.join(supported, config.support_key, "left_semi").select(priced.columns), f"{out_dir}/clean")
    layout = written(layout, f"{out_dir}/layout_report")
    districts = written(district_report(clean, config.support_key), f"{out_dir}/district_report")
    csv_path = f"{out_dir}/clean_csv"
    if export:
        write_csv(project(clean, CLEAN_COLUMNS), csv_path)
    return CleanOutputs(clean, layout, districts, csv_path)


def run_clean_folder_job(spark: SparkSession, folder: str, out_dir: str) -> CleanOutputs:
    """Clean the listings in a folder of headed CSV files, whose columns may come in any order."""
    rows = read_csv_by_name(spark, folder, RAW_CSV_SCHEMA, out_dir)
    return run_clean_job(spark, rows, out_dir, keep=())


@dataclass
class IngestOutputs:
    rows: DataFrame
    quarantine: DataFrame


def run_ingest_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestOutputs:
    """Parse export lines once; write well-formed rows and quarantined lines side by side.

    The parsed lines are written in one pass, partitioned by outcome, so the
    raw-listing table and the quarantine are two partitions of one write.
    """
    parsed = parse_lines(lines, written(headers(lines), f"{out_dir}/headers")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantined"))
    )
    done = written(parsed, f"{out_dir}/lines", ("outcome",))
    rows = parsed_rows(done.filter(F.col("outcome") == "parsed"))
    bad = quarantine(done.filter(F.col("outcome") == "quarantined"))
    return IngestOutputs(rows, bad)


@dataclass
class TrainOutputs:
    model: PipelineModel
    report: DataFrame
    split: DataFrame
    profile: DataFrame
    preview: DataFrame


def split_clean(clean: DataFrame, weights=SPLIT_WEIGHTS) -> DataFrame:
    """Clean rows tagged 'train' or 'holdout' by the draw they carry from the scan of the raw table."""
    return with_random_side(clean, weights)


def holdout_scores(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """Holdout rows whose categories the model knows, scored; the others are counted apart.

    `holdout` is a scan of the written split, so it can be spread over every core cheaply.
    """
    known = spread(holdout.filter(known_categories(model)))
    return score(model, known, keep=("m2", *CATEGORY_COLUMNS, "label"))


def run_train_job(
    spark: SparkSession,
    clean: DataFrame,
    out_dir: str,
    config: ModelConfig = ModelConfig(),
) -> TrainOutputs:
    """Split the clean table by the draw its rows carry, profile it, fit the model on the train side, save it and score the holdout.

    Report: rows_train, rows_holdout, rows_unseen (holdout rows with a
    category the training rows lack), and RMSE and R² on the scored holdout.
    """
    tagged = split_clean(clean)
    split = written(
        tagged.select(*(c for c in ("_id",) if c in tagged.columns), *CLEAN_COLUMNS, "side"),
        f"{out_dir}/split",
        ("side",),
    )
    lab = labelled(split.select(*CLEAN_COLUMNS))
    prof = written(profile(lab), f"{out_dir}/profile")

    train = labelled(split.filter(F.col("side") == TRAIN).select(*CLEAN_COLUMNS))
    model = fit_price_model(train, config)
    save_model(model, f"{out_dir}/model")

    holdout = labelled(split.filter(F.col("side") == HOLDOUT).select(*CLEAN_COLUMNS))
    scored = written(holdout_scores(model, holdout), f"{out_dir}/holdout_scored")
    peek = written(preview(scored, 20), f"{out_dir}/holdout_preview")

    counts = split.agg(
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("rows_train"),
        F.count(F.when(F.col("side") == HOLDOUT, 1)).alias("rows_holdout"),
        F.count(F.when((F.col("side") == HOLDOUT) & ~known_categories(model), 1)).alias("rows_unseen"),
    )
    quality = regression_metrics(scored, metrics=("rmse", "r2")).select("rmse", "r2")
    report = counts.unionByName(quality, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("rows_train", "rows_holdout", "rows_unseen", "rmse", "r2")]
    )
    report = written(report, f"{out_dir}/report")
    return TrainOutputs(model, report, split, prof, peek)


#: Models fitted side by side. Each holds its training rows in memory while its trees grow.
FITS_AT_ONCE = 4


def _side_by_side(run: Callable, items: Iterable) -> list:
    """`run` for each item, a few at a time: trees grow in many short steps, which leave cores idle."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(run), items))


def run_tune_job(
    spark: SparkSession, clean: DataFrame, out_dir: str, settings: Sequence[ModelConfig] = TUNING_SETTINGS
) -> DataFrame:
    """Fit every setting, choose the one with the lowest validation error, refit it and score the holdout once.

    The rows' draw decides: `run_train_job` trains on the lowest 90%; here the upper tenth
    of those validates and the rest is fitted. The holdout plays no part in the choice. The
    refitted model is saved to `model` in the job's folder. One row per setting comes back.
    """
    train_share = SPLIT_WEIGHTS[0] / sum(SPLIT_WEIGHTS)
    draw = F.col(DRAW_COLUMN)
    part = F.when(draw >= train_share, HOLDOUT).when(draw >= train_share * (1 - VALIDATION_SHARE), VALIDATION).otherwise(TRAIN)
    rows = written(clean.select(*CLEAN_COLUMNS, part.alias("part")), f"{out_dir}/parts", ("part",))

    def of(*parts: str) -> DataFrame:
        return labelled(rows.where(F.col("part").isin(*parts)))

    def quality(model: PipelineModel, part: str) -> Row:
        return regression_metrics(holdout_scores(model, of(part)), metrics=("rmse", "r2")).first()

    tried = _side_by_side(lambda s: (s, quality(fit_price_model(of(TRAIN), s), VALIDATION)), settings)

    def order(t: tuple[ModelConfig, Row]) -> tuple:
        s, q = t
        return (q.rmse is None, q.rmse, s.max_iter, s.max_depth, s.step_size, s.max_bins)

    best = min(tried, key=order)[0]
    model = fit_price_model(of(TRAIN, VALIDATION), best)
    save_model(model, f"{out_dir}/model")
    final = quality(model, HOLDOUT)
    report = [
        (s.max_iter, s.max_depth, s.step_size, s.max_bins, q.rows_scored, q.rmse, q.r2, s is best)
        + ((final.rmse, final.r2) if s is best else (None, None))
        for s, q in tried
    ]
    columns = (
        "trees int, depth int, step double, bins int, rows_scored long, rmse double, r2 double, "
        "chosen boolean, holdout_rmse double, holdout_r2 double"
    )
    return written(spark.createDataFrame(report, columns), f"{out_dir}/report")


def run_backtest_job(spark: SparkSession, raw: DataFrame, out_dir: str, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Train on the listings captured before each half-year (UTC) and score those posted in it.

    Per half-year with rows on both sides: period_start, rows_train, rows_scored, rows_unseen
    (rows with a category that no training row has, not scored), and over the scored rows
    rmse, r2 and bias, the mean of prediction less price. Test rows are captured from the start
    of the half-year on and cleaned as the training rows are, but small districts stay.
    """
    quarter = F.trunc(F.to_utc_timestamp("ilan_tarihi", F.current_timezone()), "quarter")
    half = F.when(F.month(quarter).isin(4, 10), F.add_months(quarter, -3)).otherwise(quarter)
    periods = sorted(r.half for r in raw.select(half.alias("half")).distinct().collect())
    captured = F.to_date(F.to_utc_timestamp("scraped_at", F.current_timezone()))

    def tried(start: date) -> tuple | None:
        out = f"{out_dir}/{start:%Y-%m}"
        train = run_clean_job(spark, raw.where(captured < F.lit(start)), out, keep=(), export=False).clean
        tested = raw.where((captured >= F.lit(start)) & (half == F.lit(start)))
        tested = written(filter_below(row_rules(tested, DEFAULT_CLEANING)).select(*CLEAN_COLUMNS), f"{out}/tested")
        rows_train = train.count()
        if not rows_train or tested.isEmpty():
            return None
        model = fit_price_model(labelled(train), config)
        scored = written(holdout_scores(model, labelled(tested)), f"{out}/scored")
        error = F.col("prediction") - F.col("label")
        found = scored.agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"), F.var_pop("label").alias("spread")).first()
        r2 = 1 - found.rmse**2 / found.spread if found.spread else None
        return start, rows_train, found.n, tested.count() - found.n, found.rmse, r2, found.bias

    report = [row for row in _side_by_side(tried, periods) if row]
    columns = "period_start date, rows_train long, rows_scored long, rows_unseen long, rmse double, r2 double, bias double"
    return written(spark.createDataFrame(report, columns), f"{out_dir}/report")


@dataclass
class EvaluateOutputs:
    metrics: DataFrame
    preview: DataFrame
    random_preview: DataFrame


def run_evaluate_job(
    spark: SparkSession, model_path: str, split: DataFrame, out_dir: str, seed: int | None = None
) -> EvaluateOutputs:
    """Load a saved model, score the holdout side of its own split and report four metrics.

    Holdout rows with a category the model never saw are counted in
    rows_unseen and not scored. The scored holdout is written once; the two
    previews (the first 20 scored rows and 30 drawn at random) and the metrics
    are read from it, so the trees run once per row.
    """
    model = load_model(model_path)
    holdout = labelled(split.filter(F.col("side") == HOLDOUT).select(*CLEAN_COLUMNS))
    scored = written(holdout_scores(model, holdout), f"{out_dir}/holdout_scored")
    peek = written(preview(scored, 20), f"{out_dir}/preview")
    peek_random = written(random_rows(scored, 30, seed), f"{out_dir}/random_preview")
    unseen = holdout.agg(F.count(F.when(~known_categories(model), 1)).alias("rows_unseen"))
    quality = regression_metrics(scored).drop("rows_invalid")
    metrics = unseen.unionByName(quality, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("rows_scored", "rows_unseen", "rmse", "mse", "r2", "mae")]
    )
    return EvaluateOutputs(written(metrics, f"{out_dir}/metrics"), peek, peek_random)


def written_places(clean: DataFrame, out_dir: str) -> Places:
    """The place lists of the clean table as written tables, so small that Spark can broadcast them."""
    places = place_vocabulary(clean)
    return Places(written(places.provinces, f"{out_dir}/provinces"), written(places.districts, f"{out_dir}/districts"))


def run_quote_job(
    spark: SparkSession, model_path: str, requests: DataFrame, clean: DataFrame, out_dir: str
) -> DataFrame:
    """Validate requests against the clean vocabulary, quote the valid ones and write the quotes table.

    The validated requests are written first: scoring is the heavy part, and a
    scan of that table can be spread over every core without rerunning the
    deduplication and the vocabulary joins.
    """
    model = load_model(model_path)
    validated = written(validate_requests(requests, written_places(clean, out_dir)), f"{out_dir}/validated")
    quotes = quote_requests(model, spread(validated))
    return written(quotes, f"{out_dir}/quotes")
