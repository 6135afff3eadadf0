"""Price requests: normalisation, validation against the clean vocabulary, scoring and quotes.

Requests arrive as free text typed into a form. They are normalised the way
the form does it (strip characters up to U+0020, lower-case), the central
district is qualified by province as in cleaning, and each request gets the
status of its first failing check: area, layout, province, district.

Quoting scores every request in one pass: requests that are not 'ok' are
given placeholder features the model knows and their prediction is blanked
afterwards. That keeps the job a single projection over the requests, with no
second scan and no join back by request id.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.config import (
    CENTRAL_DISTRICT,
    STATUS_INVALID_AREA,
    STATUS_INVALID_LAYOUT,
    STATUS_OK,
    STATUS_UNKNOWN_DISTRICT,
    STATUS_UNKNOWN_PROVINCE,
)
from emlak.functions.numbers import format_quote, parse_int_any_script, truncate_price
from emlak.functions.text import form_layout_valid, normalize_form_text, qualify_central
from emlak.operators.distributions import kth_smallest
from emlak.operators.model import vocabularies

REQUEST_TEXT = ("oda", "il", "ilce")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; a retried request repeats its whole row, so any copy will do."""
    return requests.dropDuplicates(["request_id"])


def normalize_request_text(requests: DataFrame, cols=REQUEST_TEXT) -> DataFrame:
    """Apply the form's text rule to the layout, province and district."""
    return requests.withColumns({c: normalize_form_text(c) for c in cols})


def parse_request_area(requests: DataFrame, col: str = "m2", out: str = "m2") -> DataFrame:
    """Area text to a 32-bit integer (digits of any script), null when it is not a whole number."""
    return requests.withColumn(out, parse_int_any_script(col))


def check_room_domain(requests: DataFrame, col: str = "oda", out: str = "oda_valid") -> DataFrame:
    """Flag layouts that the request form offers, ignoring case and outer characters up to U+0020."""
    return requests.withColumn(out, form_layout_valid(normalize_form_text(col)))


def build_request_table(requests: DataFrame) -> DataFrame:
    """Typed request table: one row per request id, integer area, the three texts as given."""
    return parse_request_area(distinct_requests(requests)).select("request_id", "m2", *REQUEST_TEXT)


class Places(NamedTuple):
    """The known provinces (il, il_known) and districts (ilce, ilce_known)."""

    provinces: DataFrame
    districts: DataFrame


def place_vocabulary(clean: DataFrame) -> Places:
    """Distinct provinces and districts of the clean table, each with a `known` flag."""
    provinces = clean.select("il").distinct().withColumn("il_known", F.lit(True))
    districts = clean.select("ilce").distinct().withColumn("ilce_known", F.lit(True))
    return Places(provinces, districts)


def request_status() -> Column:
    """The first failing check wins: area, layout, province, district."""
    return (
        F.when(F.col("m2").isNull(), F.lit(STATUS_INVALID_AREA))
        .when(~form_layout_valid(F.col("oda")), F.lit(STATUS_INVALID_LAYOUT))
        .when(~F.coalesce(F.col("il_known"), F.lit(False)), F.lit(STATUS_UNKNOWN_PROVINCE))
        .when(~F.coalesce(F.col("ilce_known"), F.lit(False)), F.lit(STATUS_UNKNOWN_DISTRICT))
        .otherwise(F.lit(STATUS_OK))
    )


def validate_requests(
    requests: DataFrame,
    known: DataFrame | Places,
    central: str = CENTRAL_DISTRICT,
    deduplicate: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(request_id, m2, oda, il, ilce, status) and the columns `keep`, one row per request id, normalised text kept for every status.

    `known` is the clean table or its place lists. Give the lists as written
    tables where there are many requests: Spark then knows how small they are and
    broadcasts them, instead of shuffling all requests of a large province into
    one task. Pass `deduplicate=False` when the requests are already one per id.
    """
    reqs = distinct_requests(requests) if deduplicate else requests
    reqs = normalize_request_text(parse_request_area(reqs))
    reqs = reqs.withColumn("ilce", qualify_central("ilce", "il", central))
    provinces, districts = known if isinstance(known, Places) else place_vocabulary(known)
    joined = reqs.join(provinces, on="il", how="left").join(districts, on="ilce", how="left")
    return joined.select("request_id", "m2", "oda", "il", "ilce", request_status().alias("status"), *keep)


def model_layout(model: PipelineModel, col: str = "oda") -> Column:
    """The model's layout label equal to a normalised layout ignoring case.

    When several labels differ only in case, the most frequent one in training
    (lowest index) is used. The vocabulary is part of the model, so this is a
    literal lookup map in the plan.
    """
    labels = vocabularies(model)["oda"]
    chosen: dict[str, str] = {}
    for label in labels:
        chosen.setdefault(label.lower(), label)
    if not chosen:
        return F.lit(None).cast("string")
    pairs = [F.lit(x) for kv in chosen.items() for x in kv]
    return F.element_at(F.create_map(*pairs), F.lower(F.col(col)))


def _placeholder_features(model: PipelineModel, ok: Column) -> dict[str, Column]:
    """Features that the model can always score; used only for rows whose prediction is blanked."""
    vocab = vocabularies(model)
    layout = model_layout(model)
    # A request can pass validation with a place the training side never saw; it stays unscored.
    known_places = F.col("il").isin(*vocab["il"]) & F.col("ilce").isin(*vocab["ilce"])
    usable = ok & layout.isNotNull() & F.coalesce(known_places, F.lit(False))
    return {
        "__usable": usable,
        "__m2": F.when(usable, F.col("m2")).otherwise(F.lit(0)),
        "__oda": F.when(usable, layout).otherwise(F.lit(vocab["oda"][0])),
        "__il": F.when(usable, F.col("il")).otherwise(F.lit(vocab["il"][0])),
        "__ilce": F.when(usable, F.col("ilce")).otherwise(F.lit(vocab["ilce"][0])),
    }


def _score_masked(model: PipelineModel, validated: DataFrame) -> DataFrame:
    ok = F.col("status") == F.lit(STATUS_OK)
    staged = validated.withColumns(_placeholder_features(model, ok))
    # The pipeline reads its inputs by name, so the model-ready columns take the
    # input names and the request's own values move aside until after scoring.
    feats = staged.select(
        "request_id", "status", "__usable",
        *[F.col(c).alias(f"r_{c}") for c in ("m2", "oda", "il", "ilce")],
        *[F.col(f"__{c}").alias(c) for c in ("m2", "oda", "il", "ilce")],
    )
    scored = model.transform(feats)
    return scored.select(
        "request_id",
        F.col("r_m2").alias("m2"),
        F.col("r_oda").alias("oda"),
        F.col("r_il").alias("il"),
        F.col("r_ilce").alias("ilce"),
        "status",
        F.when(F.col("__usable"), F.col("prediction")).alias("prediction"),
    )


def predict_requests(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Predicted price of every 'ok' request, with its normalised inputs.

    The price is null where no training row had the request's layout, province or district.
    """
    ok = validated.filter(F.col("status") == F.lit(STATUS_OK))
    return _score_masked(model, ok).select("request_id", "m2", "oda", "il", "ilce", "prediction")


def quote_requests(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Every request with its status and, for 'ok' requests, prediction, whole-thousand price and quote text."""
    scored = _score_masked(model, validated)
    price = truncate_price(F.col("prediction"))
    return scored.select(
        "request_id", "m2", "oda", "il", "ilce", "status", "prediction",
        price.alias("price"),
        F.when(price.isNotNull(), format_quote(price)).alias("quote"),
    )


def status_counts(validated: DataFrame) -> DataFrame:
    """Requests per validation status."""
    return validated.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def unknown_places(validated: DataFrame) -> DataFrame:
    """Provinces and districts that requests name but the clean table does not know, with request counts."""
    kind = (
        F.when(F.col("status") == F.lit(STATUS_UNKNOWN_PROVINCE), F.lit("il"))
        .when(F.col("status") == F.lit(STATUS_UNKNOWN_DISTRICT), F.lit("ilce"))
    )
    value = F.when(F.col("status") == F.lit(STATUS_UNKNOWN_PROVINCE), F.col("il")).otherwise(F.col("ilce"))
    picked = validated.select(kind.alias("kind"), value.alias("value")).filter(F.col("kind").isNotNull())
    return picked.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("requests"))


#: The share of homes that a price range leaves out on either side.
RANGE_TAIL = 0.05


def range_factors(calibration: DataFrame, tail: float = RANGE_TAIL) -> tuple[float, float] | None:
    """What to multiply a prediction by for a range that holds for all but 2 * `tail` of homes like these.

    `calibration` has rows (label, prediction) that the model wasn't trained on, as a written table.
    Of n ratios of label to prediction, the k-th smallest and largest are taken, k being tail * (n + 1) rounded
    down. None if that is 0.
    """
    ratios = calibration.where(F.col("prediction") > 0).select((F.col("label") / F.col("prediction")).alias("ratio"))
    n = ratios.count()
    k = math.floor(round(tail * (n + 1), 9))
    return (kth_smallest(ratios, "ratio", k, n), kth_smallest(ratios, "ratio", n + 1 - k, n)) if k else None


def with_price_ranges(predicted: DataFrame, factors: tuple[float, float] | None) -> DataFrame:
    """Predictions with the columns low and high; without a range where the prediction isn't above 0."""
    sides = factors or (None, None)
    return predicted.withColumns(
        {name: F.when(F.col("prediction") > 0, F.col("prediction") * F.lit(f).cast("double")) for name, f in zip(("low", "high"), sides, strict=True)}
    )
