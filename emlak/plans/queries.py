"""Every job and report of the library as a function of (spark, base_dir).

`base_dir` is a folder holding the input tables as `<name>.parquet`
(listings_raw, listing_csv_lines, quote_requests, model_scores). Outputs that
several reports share — the clean table, the fitted price models — are
written into the session's work folder and reused by later calls until the
input files change, the way the cleaning, training and scoring programs hand
files to each other. A result stays readable whatever runs after it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.config import CATEGORY_COLUMNS, CLEAN_COLUMNS, STATUS_OK, ModelConfig
from emlak.functions import numbers as N
from emlak.functions.text import compound_key
from emlak.operators import cleaning as C
from emlak.operators import features as FT
from emlak.operators import history as H
from emlak.operators import market as M
from emlak.operators import price_levels as PL
from emlak.operators import quoting as Q
from emlak.operators import reports as R
from emlak.operators.distributions import model_drift as score_drift
from emlak.operators.metrics import regression_metrics
from emlak.operators.model import fit_price_model, known_categories, score, spread, tree_summary
from emlak.operators.splits import DRAW_COLUMN, HOLDOUT, TRAIN, with_draw, with_keyed_side
from emlak.plans import jobs
from emlak.sources.tables import (
    LISTING_CSV_LINES,
    LISTINGS_RAW,
    MODEL_SCORES,
    QUOTE_LOG,
    QUOTE_REQUESTS,
    dataset_folder,
    fresh_folder,
    input_version,
    is_complete,
    mark_complete,
    read_table,
    table_glob,
    written,
)
from emlak.streaming import exports as stream_exports
from emlak.streaming import listings as stream_listings
from emlak.streaming import metrics as stream_metrics
from emlak.streaming import price_drops as stream_drops
from emlak.streaming import quotes as stream_quotes

MODEL_CONFIG = ModelConfig()


# ---------------------------------------------------------------- shared outputs


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LISTINGS_RAW)


def clean_outputs(spark: SparkSession, base_dir: str) -> jobs.CleanOutputs:
    """The clean job's tables for this folder's listings, running the job when they are new or have changed."""
    out = dataset_folder(spark, base_dir, "clean_job", input_version(spark, base_dir, LISTINGS_RAW))
    if not is_complete(spark, out):
        jobs.run_clean_job(spark, with_draw(_raw(spark, base_dir)), out, keep=("_id", DRAW_COLUMN), export=False)
        mark_complete(spark, out)
    return jobs.CleanOutputs(
        spark.read.parquet(f"{out}/clean"),
        spark.read.parquet(f"{out}/layout_report"),
        spark.read.parquet(f"{out}/district_report"),
        f"{out}/clean_csv",
    )


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_outputs(spark, base_dir).clean.select(*CLEAN_COLUMNS)


def _clean_with_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_outputs(spark, base_dir).clean.select("_id", *CLEAN_COLUMNS)


def _clean_with_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_outputs(spark, base_dir).clean.select("_id", *CLEAN_COLUMNS, DRAW_COLUMN)


def train_outputs(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame, DataFrame]:
    """(model folder, report, split) of the price model trained on a seeded random split of the current listings."""
    version = input_version(spark, base_dir, LISTINGS_RAW)
    out = dataset_folder(spark, base_dir, "train_job", MODEL_CONFIG.key(), version)
    if not is_complete(spark, out):
        jobs.run_train_job(spark, _clean_with_draw(spark, base_dir), out, MODEL_CONFIG)
        mark_complete(spark, out)
    return f"{out}/model", spark.read.parquet(f"{out}/report"), spark.read.parquet(f"{out}/split")


def _keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_keyed_side(_clean_with_id(spark, base_dir))


def _keyed_train(spark: SparkSession, base_dir: str) -> DataFrame:
    return _keyed(spark, base_dir).filter(F.col("side") == TRAIN).drop("side")


def _keyed_holdout_scored(spark: SparkSession, base_dir: str, model: PipelineModel) -> DataFrame:
    holdout = _keyed(spark, base_dir).filter(F.col("side") == HOLDOUT).withColumnRenamed("fiyat", "label")
    known = holdout.filter(known_categories(model)).select("_id", "m2", *CATEGORY_COLUMNS, "label")
    return score(model, spread(known))


# ---------------------------------------------------------------- raw listing steps


def drop_listing_id(spark, base_dir):
    """Raw listings without the source id."""
    return C.drop_columns(_raw(spark, base_dir), ("_id",))


def project_listing_columns(spark, base_dir):
    """Raw listings reduced to the five model columns."""
    return C.project(_raw(spark, base_dir), CLEAN_COLUMNS)


def drop_incomplete_listings(spark, base_dir):
    """Raw listings, id dropped and text trimmed, with any null dropping the row."""
    df = C.trim_columns(C.drop_columns(_raw(spark, base_dir), ("_id",)))
    return C.drop_incomplete(df)


def require_listing_columns(spark, base_dir):
    """Raw listings with price, layout, area text, province and district present."""
    df = C.trim_columns(C.drop_columns(_raw(spark, base_dir), ("_id",)))
    return C.require_columns(df, ("fiyat", "oda", "metreKare", "il", "ilce"))


def merge_room_layouts(spark, base_dir):
    """Listing ids with their trimmed layout merged onto the six merged layouts."""
    df = C.trim_columns(_raw(spark, base_dir).select("_id", "oda"), ("oda",))
    return C.merge_room_layouts(df)


def filter_price_bound(spark, base_dir):
    """Raw listings priced below the bound."""
    return C.filter_below(_raw(spark, base_dir))


def qualify_central_district(spark, base_dir):
    """Trimmed, lower-cased places with each province's central district qualified."""
    df = _raw(spark, base_dir).select("_id", "il", "ilce")
    return C.qualify_category(C.lower_columns(C.trim_columns(df, ("il", "ilce"))))


def trim_text_columns(spark, base_dir):
    """Listing ids with layout, province and district stripped of outer spaces."""
    return C.trim_columns(_raw(spark, base_dir).select("_id", "oda", "il", "ilce"))


def lower_place_names(spark, base_dir):
    """Listing ids with province and district lower-cased and the layout untouched."""
    return C.lower_columns(_raw(spark, base_dir).select("_id", "oda", "il", "ilce"))


def compound_district_key(spark, base_dir):
    """Listing ids with the hyphenated province-district key."""
    df = _raw(spark, base_dir).select("_id", "il", "ilce")
    return df.withColumn("district_key", compound_key("il", "ilce"))


def attach_district_count(spark, base_dir):
    """Listings with the number of listings sharing their exact district text."""
    df = C.project(_raw(spark, base_dir), CLEAN_COLUMNS)
    counts = written(C.group_counts(df, "ilce"), fresh_folder(spark, base_dir, "district_counts"))
    return C.attach_group_count(df, "ilce", counts)


def filter_district_support(spark, base_dir):
    """Raw listings whose exact district text has at least 50 listings."""
    raw, least = _raw(spark, base_dir), C.DEFAULT_CLEANING.min_support
    keys = written(C.supported_keys(raw, "ilce", least), fresh_folder(spark, base_dir, "supported_districts"))
    return C.filter_min_support(raw, "ilce", least, keys)


# ---------------------------------------------------------------- area-text and age reports


def building_age_counts(spark, base_dir):
    """Listings per building age, oldest first, unknown ages last."""
    return R.age_counts(_raw(spark, base_dir))


def oldest_listings(spark, base_dir):
    """The 100 listings in the oldest buildings."""
    return R.top_k(_raw(spark, base_dir), "binaYasi", 100)


def digit_only_area_text(spark, base_dir):
    """Listings whose area text is made of ASCII digits only."""
    return R.filter_digits(_raw(spark, base_dir))


def area_text_contains(spark, base_dir):
    """Listings whose area text contains '180000'."""
    return R.filter_contains(_raw(spark, base_dir), text="180000")


def _after_first_steps(spark, base_dir):
    return C.first_steps(_raw(spark, base_dir))


def count_area_between(spark, base_dir):
    """Number of cleaned listings whose area text reads strictly between 400 and 1000."""
    return R.count_between(_after_first_steps(spark, base_dir), lo=400, hi=1000)


def filter_area_below(spark, base_dir):
    """Cleaned listings whose area text reads as a number below 500."""
    return R.filter_area(_after_first_steps(spark, base_dir), bound=500)


# ---------------------------------------------------------------- the clean table and its reports


def valid_district_support(spark, base_dir):
    """Districts with enough valid listings to price, ranked by listing count."""
    return clean_outputs(spark, base_dir).district_report.select("position", "ilce", "sayi")


def district_counts(spark, base_dir):
    """Clean listings per district."""
    return R.district_counts(_clean(spark, base_dir))


def room_layout_counts(spark, base_dir):
    """Listings per merged layout, before the price and support filters."""
    return R.room_counts(_after_first_steps(spark, base_dir))


def room_layout_report(spark, base_dir):
    """Merged layouts with their counts, ranked by layout text descending."""
    return clean_outputs(spark, base_dir).layout_report.select("position", "oda", "sayi")


def category_cardinality(spark, base_dir):
    """Distinct layouts of the layout report and distinct districts of the clean table."""
    return R.category_cardinality(_after_first_steps(spark, base_dir), _clean(spark, base_dir))


def rename_price_to_label(spark, base_dir):
    """The clean table as the labelled training table."""
    return C.labelled(_clean(spark, base_dir))


def profile_labelled_listings(spark, base_dir):
    """Type, count, mean, deviation, min and max of each labelled column."""
    return R.profile(rename_price_to_label(spark, base_dir))


def preview_clean_rows(spark, base_dir):
    """Twenty clean rows, in no particular order."""
    return R.preview(_clean(spark, base_dir), 20)


# ---------------------------------------------------------------- splits and features


def keyed_holdout_split(spark, base_dir):
    """Clean rows with their id, on a side chosen by a stable hash of the id."""
    return _keyed(spark, base_dir)


def random_holdout_split(spark, base_dir):
    """Clean rows with their id, on a side drawn at random with seed 1234."""
    return jobs.split_clean(_clean_with_draw(spark, base_dir))


def index_categories(spark, base_dir):
    """Layout, province and district values numbered by training frequency."""
    return FT.category_index(_keyed_train(spark, base_dir))


def one_hot_categories(spark, base_dir):
    """The one-hot slot of each training row's layout, province and district."""
    return FT.one_hot_slots(_keyed_train(spark, base_dir))


def assemble_features(spark, base_dir):
    """Each training row's sparse feature vector: area then the three one-hot blocks."""
    return FT.assembled_vectors(_keyed_train(spark, base_dir))


def scale_features(spark, base_dir):
    """Each training row's feature vector divided slot-wise by the training deviations."""
    return FT.scaled_vectors(_keyed_train(spark, base_dir))


def normalize_feature_rows(spark, base_dir):
    """Each training row's scaled vector at unit length."""
    return FT.normalized_vectors(_keyed_train(spark, base_dir))


# ---------------------------------------------------------------- the price model


def train_price_model(spark, base_dir):
    """Train on a seeded random 90% of the clean table, save the model, report holdout quality."""
    return train_outputs(spark, base_dir)[1]


def tune_price_model(spark, base_dir):
    """Settings of the price model compared on validation rows; the best one refitted and tried on the holdout."""
    return jobs.run_tune_job(spark, _clean_with_draw(spark, base_dir), fresh_folder(spark, base_dir, "tune_job"))


def evaluate_price_model(spark, base_dir):
    """Load the saved model and report RMSE, MSE, R² and MAE on its own holdout."""
    model_path, _, split = train_outputs(spark, base_dir)
    out = fresh_folder(spark, base_dir, "evaluate_job")
    return jobs.run_evaluate_job(spark, model_path, split, out).metrics


# ---------------------------------------------------------------- prices over time


def latest_listing_captures(spark, base_dir):
    """One row per listing id: its latest capture."""
    return H.latest_captures(_raw(spark, base_dir))


def monthly_district_prices(spark, base_dir):
    """Listings and median prices by district and month of posting, each listing counted once."""
    return H.monthly_prices(latest_listing_captures(spark, base_dir))


def listing_price_history(spark, base_dir):
    """Each listing's asking prices, from when until when, and each change."""
    return H.price_history(_raw(spark, base_dir))


def quote_price_changes(spark, base_dir):
    """Prices that two model versions gave the same request, and their difference."""
    return H.version_price_changes(read_table(spark, base_dir, QUOTE_LOG))


def relisted_homes(spark, base_dir):
    """Postings of homes that were taken offline and posted again under a new id."""
    return M.relisted_homes(latest_listing_captures(spark, base_dir), fresh_folder(spark, base_dir, "relisted_homes"))


def comparable_listings(spark, base_dir):
    """The five most similar listings of each one's district and layout, with their prices."""
    return M.comparable_listings(latest_listing_captures(spark, base_dir))


def house_price_index(spark, base_dir):
    """Price level by month of posting, with district, layout, area and age held equal."""
    return M.house_price_index(latest_listing_captures(spark, base_dir))


def time_on_market(spark, base_dir):
    """How long listings stay online by district and layout, those still online counted as unfinished."""
    return M.time_on_market(latest_listing_captures(spark, base_dir))


def district_price_levels(spark, base_dir):
    """Quartiles of the price per square metre by district, province and country, kept current from monthly sketches."""
    path = dataset_folder(spark, base_dir, "price_sketches")
    return PL.price_levels(PL.update_price_sketches(spark, _raw(spark, base_dir), path))


def backtest_price_model(spark, base_dir):
    """The price model trained on what was known before each half-year and tried on the listings posted in it."""
    return jobs.run_backtest_job(spark, _raw(spark, base_dir), fresh_folder(spark, base_dir, "backtest_job"), MODEL_CONFIG)


# ---------------------------------------------------------------- requests and quotes


def _requests(spark, base_dir):
    return read_table(spark, base_dir, QUOTE_REQUESTS)


def build_request_table(spark, base_dir):
    """One typed row per request id."""
    return Q.build_request_table(_requests(spark, base_dir))


def normalize_request_text(spark, base_dir):
    """Requests with trimmed, lower-cased layout and places."""
    return Q.normalize_request_text(_requests(spark, base_dir).select("request_id", "oda", "il", "ilce"))


def parse_request_area(spark, base_dir):
    """Requests with their area text and its whole-number reading."""
    df = _requests(spark, base_dir).select("request_id", F.col("m2").alias("m2_text"))
    return Q.parse_request_area(df, "m2_text", "m2")


def check_room_domain(spark, base_dir):
    """Requests with a flag for a layout the form offers."""
    return Q.check_room_domain(_requests(spark, base_dir).select("request_id", "oda"))


def validate_quote_requests(spark, base_dir):
    """Normalised requests with their validation status."""
    places = jobs.written_places(_clean(spark, base_dir), fresh_folder(spark, base_dir, "places"))
    return Q.validate_requests(_requests(spark, base_dir), places)


def quote_status_counts(spark, base_dir):
    """Requests per validation status."""
    return Q.status_counts(validate_quote_requests(spark, base_dir))


def unknown_request_places(spark, base_dir):
    """Provinces and districts that requests name but the clean table lacks."""
    return Q.unknown_places(validate_quote_requests(spark, base_dir))


def request_market_prices(spark, base_dir):
    """Each valid request with its district's market as known when the request was made."""
    out = fresh_folder(spark, base_dir, "request_market")
    places = jobs.written_places(_clean(spark, base_dir), f"{out}/places")
    valid = Q.validate_requests(_requests(spark, base_dir), places, keep=("requested_at",)).where(F.col("status") == STATUS_OK)
    return M.prices_when_requested(valid, written(M.market_prices(_raw(spark, base_dir)), f"{out}/market"))


def quote_requests(spark, base_dir):
    """Quotes for every request: status, prediction, whole-thousand price and quote text."""
    model_path = train_outputs(spark, base_dir)[0]
    out = fresh_folder(spark, base_dir, "quote_job")
    return jobs.run_quote_job(spark, model_path, _requests(spark, base_dir), _clean(spark, base_dir), out)


# ---------------------------------------------------------------- logged model scores


def _scores(spark, base_dir):
    return read_table(spark, base_dir, MODEL_SCORES)


def truncate_price(spark, base_dir):
    """Logged predictions turned into whole-thousand prices."""
    return _scores(spark, base_dir).select("score_id", "prediction", N.truncate_price("prediction").alias("price"))


def format_quote(spark, base_dir):
    """Whole-thousand prices rendered as quote text."""
    prices = truncate_price(spark, base_dir)
    return prices.select("score_id", "price", N.format_quote("price").alias("quote"))


def score_rmse(spark, base_dir):
    """RMSE of logged predictions per model version."""
    return regression_metrics(_scores(spark, base_dir), ["model_version"], metrics=("rmse",))


def score_mse(spark, base_dir):
    """MSE of logged predictions per model version."""
    return regression_metrics(_scores(spark, base_dir), ["model_version"], metrics=("mse",))


def score_r2(spark, base_dir):
    """R² of logged predictions per model version."""
    return regression_metrics(_scores(spark, base_dir), ["model_version"], metrics=("r2",))


def score_mae(spark, base_dir):
    """MAE of logged predictions per model version."""
    return regression_metrics(_scores(spark, base_dir), ["model_version"], metrics=("mae",))


def regression_metrics_by_version(spark, base_dir):
    """All four error metrics of logged predictions per model version."""
    return regression_metrics(_scores(spark, base_dir), ["model_version"])


def metrics_by_province(spark, base_dir):
    """RMSE, MAE and R² of logged predictions per model version and province."""
    return regression_metrics(_scores(spark, base_dir), ["model_version", "il"], metrics=("rmse", "mae", "r2"))


def model_drift(spark, base_dir):
    """How far each model version's predictions, labels and errors of a month differ from the month before."""
    return score_drift(_scores(spark, base_dir))


def random_scored_rows(spark, base_dir):
    """Thirty logged score rows drawn at random."""
    return R.random_rows(_scores(spark, base_dir), 30)


# ---------------------------------------------------------------- CSV exports


def ingest_listing_csv(spark, base_dir):
    """Export lines parsed into typed raw listings; malformed lines go to a quarantine table."""
    lines = read_table(spark, base_dir, LISTING_CSV_LINES)
    return jobs.run_ingest_job(spark, lines, fresh_folder(spark, base_dir, "ingest_job")).rows


def quarantine_listing_exports(spark, base_dir):
    """Malformed export lines set aside by the ingest job, with the first check each one failed."""
    lines = read_table(spark, base_dir, LISTING_CSV_LINES)
    return jobs.run_ingest_job(spark, lines, fresh_folder(spark, base_dir, "ingest_job")).quarantine


def clean_listing_exports(spark, base_dir):
    """The clean table built from CSV export files instead of the scraped captures."""
    rows = ingest_listing_csv(spark, base_dir).drop("file_name", "line_no")
    out = fresh_folder(spark, base_dir, "clean_exports_job")
    return jobs.run_clean_job(spark, rows, out, keep=()).clean.select(*CLEAN_COLUMNS)


def clean_csv_folder(spark, base_dir):
    """The clean table built from a folder of headed CSV files; here `base_dir` is that folder."""
    out = fresh_folder(spark, base_dir, "clean_folder_job")
    return jobs.run_clean_folder_job(spark, base_dir, out).clean.select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- streams
#
# Each stream reads its table's file as a file source and runs until it has
# caught up; its checkpoint lives in the work folder, so calling it again
# resumes where the last run stopped and adds nothing for rows already seen.


def _stream_dir(spark, base_dir, name):
    return dataset_folder(spark, base_dir, "streams", name)


def stream_clean_listings(spark, base_dir):
    """The clean table kept current from the stream of raw captures."""
    out = _stream_dir(spark, base_dir, "clean_listings")
    return stream_listings.run_clean_listings(spark, table_glob(base_dir, LISTINGS_RAW), out)


def stream_district_counts(spark, base_dir):
    """Counts of clean listings per supported district, kept current from the raw stream."""
    out = _stream_dir(spark, base_dir, "district_counts")
    return stream_listings.run_district_counts(spark, table_glob(base_dir, LISTINGS_RAW), out)


def stream_room_layout_counts(spark, base_dir):
    """Counts per merged layout, kept current from the raw stream."""
    out = _stream_dir(spark, base_dir, "room_layout_counts")
    return stream_listings.run_room_layout_counts(spark, table_glob(base_dir, LISTINGS_RAW), out)


def stream_ingest_listing_exports(spark, base_dir):
    """Parsed rows of every export file that has landed, with malformed lines quarantined."""
    out = _stream_dir(spark, base_dir, "ingest_listing_exports")
    return stream_exports.run_ingest_exports(spark, table_glob(base_dir, LISTING_CSV_LINES), out)


def stream_quote_requests(spark, base_dir):
    """Quotes for every request that has arrived, each request id quoted once."""
    model_path = train_outputs(spark, base_dir)[0]
    out = _stream_dir(spark, base_dir, "quote_requests")
    clean = _clean(spark, base_dir)
    return stream_quotes.run_quote_stream(spark, table_glob(base_dir, QUOTE_REQUESTS), model_path, clean, out)


def stream_model_metrics(spark, base_dir):
    """Per-version error metrics kept current from the stream of logged scores."""
    out = _stream_dir(spark, base_dir, "model_metrics")
    return stream_metrics.run_model_metrics(spark, table_glob(base_dir, MODEL_SCORES), out)


def stream_price_drops(spark, base_dir):
    """Price drops of all listings, kept current from the stream of raw captures."""
    return stream_drops.run_price_drops(spark, table_glob(base_dir, LISTINGS_RAW), _stream_dir(spark, base_dir, "price_drops"))
