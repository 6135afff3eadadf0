"""DuckDB SQL stating what queries return, used to test the Spark jobs.

Each constant is one query's result over the input tables registered as views
under their names (listings_raw, quote_requests, model_scores). The SQL
restates the rules independently of the Spark code; queries whose result is
open (previews, random draws, fitted models) have no entry.

Two engine differences are bridged here: DuckDB lower-cases 'İ' to a bare
'i' where Spark keeps the combining dot (U+0307), and DuckDB's plain `trim`
also strips no-break spaces, so only U+0020 is named.
"""

from __future__ import annotations

from emlak.config import FORM_LAYOUTS, ROOM_MERGE
from emlak.functions.numbers import ASCII_DIGIT_VALUES, NON_ASCII_DIGITS


def _lower(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _strip_control(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _merge(x: str) -> str:
    cases = " ".join(
        f"WHEN {x} IN ({', '.join(repr(s) for s in spellings)}) THEN '{merged}'"
        for merged, spellings in ROOM_MERGE.items()
    )
    return f"CASE {cases} ELSE {x} END"


def _area_number(x: str) -> str:
    t = _strip_control(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _int_any_script(x: str) -> str:
    t = f"translate({x}, '{NON_ASCII_DIGITS}', '{ASCII_DIGIT_VALUES}')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


_NOT_NULL_ALL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ("m2", "oda", "il", "ilce", "fiyat", "binaYasi", "metreKare", "ilan_tarihi", "scraped_at")
)

# Rows after the first cleaning steps: id kept aside, text trimmed, nulls dropped, layouts merged.
FIRST_STEPS_CTE = f"""
first_steps AS (
  SELECT _id, m2, {_merge(_trim('oda'))} AS oda, {_trim('il')} AS il, {_trim('ilce')} AS ilce,
         fiyat, binaYasi, metreKare, ilan_tarihi, scraped_at
  FROM listings_raw
  WHERE m2 IS NOT NULL AND {_trim('oda')} IS NOT NULL AND il IS NOT NULL AND ilce IS NOT NULL
    AND fiyat IS NOT NULL AND binaYasi IS NOT NULL AND metreKare IS NOT NULL
    AND ilan_tarihi IS NOT NULL AND scraped_at IS NOT NULL
)"""

# The clean table with each row's listing id.
CLEAN_CTE = f"""{FIRST_STEPS_CTE},
row_rules AS (
  SELECT _id, m2, oda, {_lower('il')} AS il,
         CASE WHEN {_lower('ilce')} = 'merkez' THEN {_lower('il')} || '-merkez' ELSE {_lower('ilce')} END AS ilce,
         fiyat
  FROM first_steps WHERE fiyat < 2000001
),
clean AS (
  SELECT * FROM row_rules
  WHERE ilce IN (SELECT ilce FROM row_rules GROUP BY ilce HAVING count(*) >= 50)
)"""

KEYED_CTE = f"""{CLEAN_CTE},
keyed AS (
  SELECT *, CASE WHEN _id IS NULL
                   OR CAST('0x' || substr(md5('1234|' || _id), 1, 8) AS BIGINT) % 10000 < 9000
                 THEN 'train' ELSE 'holdout' END AS side
  FROM clean
),
train AS (SELECT * FROM keyed WHERE side = 'train')"""

CATEGORY_INDEX_CTE = f"""{KEYED_CTE},
stacked AS (
  SELECT 'oda' AS "column", oda AS value FROM train
  UNION ALL SELECT 'il', il FROM train
  UNION ALL SELECT 'ilce', ilce FROM train
),
counted AS (SELECT "column", value, count(*) AS count FROM stacked GROUP BY ALL),
indexed AS (
  SELECT "column", value, count,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) - 1 AS DOUBLE) AS "index",
         count(*) OVER (PARTITION BY "column") AS levels
  FROM counted
)"""

VALIDATED_CTE = f"""{CLEAN_CTE},
requests AS (SELECT DISTINCT ON (request_id) * FROM quote_requests),
normalized AS (
  SELECT request_id, {_int_any_script('m2')} AS m2,
         {_lower(_strip_control('oda'))} AS oda,
         {_lower(_strip_control('il'))} AS il,
         {_lower(_strip_control('ilce'))} AS ilce0
  FROM requests
),
qualified AS (
  SELECT request_id, m2, oda, il,
         CASE WHEN ilce0 = 'merkez' THEN il || '-merkez' ELSE ilce0 END AS ilce
  FROM normalized
),
validated AS (
  SELECT request_id, m2, oda, il, ilce,
         CASE WHEN m2 IS NULL THEN 'invalid_area'
              WHEN oda IS NULL OR oda NOT IN ({', '.join(repr(x.lower()) for x in FORM_LAYOUTS)}) THEN 'invalid_layout'
              WHEN il IS NULL OR il NOT IN (SELECT il FROM clean) THEN 'unknown_province'
              WHEN ilce IS NULL OR ilce NOT IN (SELECT ilce FROM clean) THEN 'unknown_district'
              ELSE 'ok' END AS status
  FROM qualified
)"""

_NINE = "m2, oda, il, ilce, fiyat, binaYasi, metreKare, ilan_tarihi, scraped_at"
_ALL = f"_id, {_NINE}"
# DuckDB's isnan misses NaNs with the sign bit set; isfinite and isinf catch every pattern.
_NAN = "(NOT isfinite(prediction) AND NOT isinf(prediction))"
_VALID = "(prediction IS NOT NULL AND isfinite(prediction))"


def _metric_sql(metrics: tuple[str, ...], by: str = "model_version") -> str:
    e = "(label - prediction)"
    mse = f"avg(CASE WHEN {_VALID} THEN {e} * {e} END)"
    var = f"var_pop(CASE WHEN {_VALID} THEN CAST(label AS DOUBLE) END)"
    exprs = {
        "rmse": f"sqrt({mse})",
        "mse": mse,
        "r2": f"CASE WHEN {var} > 0 THEN 1 - {mse} / {var} END",
        "mae": f"avg(CASE WHEN {_VALID} THEN abs{e} END)",
    }
    cols = ", ".join(f"{exprs[m]} AS {m}" for m in metrics)
    return f"""
SELECT {by}, count(CASE WHEN {_VALID} THEN 1 END) AS rows_scored,
       count(CASE WHEN NOT ({_VALID}) THEN 1 END) AS rows_invalid, {cols}
FROM model_scores GROUP BY {by}"""


_TRUNCATED = """
CAST(CASE WHEN NOT isfinite(prediction) AND NOT isinf(prediction) THEN 0
          WHEN prediction >= 2147483647 THEN 2147483647
          WHEN prediction <= -2147483648 THEN -2147483648
          ELSE CAST(trunc(prediction) AS INTEGER) END AS BIGINT)"""
_PRICE = f"CAST(({_TRUNCATED}) - ({_TRUNCATED}) % 1000 AS INTEGER)"

DROP_LISTING_ID = f"SELECT {_NINE} FROM listings_raw"
PROJECT_LISTING_COLUMNS = "SELECT m2, oda, il, ilce, fiyat FROM listings_raw"
DROP_INCOMPLETE_LISTINGS = f"""
SELECT m2, {_trim('oda')} AS oda, {_trim('il')} AS il, {_trim('ilce')} AS ilce,
       fiyat, binaYasi, metreKare, ilan_tarihi, scraped_at
FROM listings_raw WHERE {_NOT_NULL_ALL}"""
REQUIRE_LISTING_COLUMNS = f"""
SELECT m2, {_trim('oda')} AS oda, {_trim('il')} AS il, {_trim('ilce')} AS ilce,
       fiyat, binaYasi, metreKare, ilan_tarihi, scraped_at
FROM listings_raw
WHERE fiyat IS NOT NULL AND oda IS NOT NULL AND metreKare IS NOT NULL AND il IS NOT NULL AND ilce IS NOT NULL"""
MERGE_ROOM_LAYOUTS = f"SELECT _id, {_merge(_trim('oda'))} AS oda FROM listings_raw"
FILTER_PRICE_BOUND = f"SELECT {_ALL} FROM listings_raw WHERE fiyat < 2000001"
QUALIFY_CENTRAL_DISTRICT = f"""
SELECT _id, {_lower(_trim('il'))} AS il,
       CASE WHEN {_lower(_trim('ilce'))} = 'merkez' THEN {_lower(_trim('il'))} || '-merkez'
            ELSE {_lower(_trim('ilce'))} END AS ilce
FROM listings_raw"""
TRIM_TEXT_COLUMNS = f"SELECT _id, {_trim('oda')} AS oda, {_trim('il')} AS il, {_trim('ilce')} AS ilce FROM listings_raw"
LOWER_PLACE_NAMES = f"SELECT _id, oda, {_lower('il')} AS il, {_lower('ilce')} AS ilce FROM listings_raw"
COMPOUND_DISTRICT_KEY = "SELECT _id, il, ilce, il || '-' || ilce AS district_key FROM listings_raw"
ATTACH_DISTRICT_COUNT = """
SELECT r.m2, r.oda, r.il, r.ilce, r.fiyat, c.count
FROM listings_raw r JOIN (SELECT ilce, count(*) AS count FROM listings_raw GROUP BY ilce) c ON r.ilce = c.ilce"""
FILTER_DISTRICT_SUPPORT = f"""
SELECT {_ALL} FROM listings_raw
WHERE ilce IN (SELECT ilce FROM listings_raw GROUP BY ilce HAVING count(*) >= 50)"""
BUILDING_AGE_COUNTS = """
SELECT CAST(row_number() OVER (ORDER BY binaYasi DESC NULLS LAST) AS INTEGER) AS position, binaYasi, sayi
FROM (SELECT binaYasi, count(*) AS sayi FROM listings_raw GROUP BY binaYasi)"""
DIGIT_ONLY_AREA_TEXT = f"SELECT {_ALL} FROM listings_raw WHERE regexp_full_match(metreKare, '[0-9]+')"
AREA_TEXT_CONTAINS = f"SELECT {_ALL} FROM listings_raw WHERE contains(metreKare, '180000')"
COUNT_AREA_BETWEEN = f"""WITH {FIRST_STEPS_CTE}
SELECT count(CASE WHEN {_area_number('metreKare')} > 400 AND {_area_number('metreKare')} < 1000 THEN 1 END) AS count
FROM first_steps"""
FILTER_AREA_BELOW = f"""WITH {FIRST_STEPS_CTE}
SELECT {_NINE} FROM first_steps WHERE {_area_number('metreKare')} < 500"""
CLEAN_LISTINGS = f"WITH {CLEAN_CTE} SELECT m2, oda, il, ilce, fiyat FROM clean"
RENAME_PRICE_TO_LABEL = f"WITH {CLEAN_CTE} SELECT m2, oda, il, ilce, fiyat AS label FROM clean"
DISTRICT_COUNTS = f"WITH {CLEAN_CTE} SELECT ilce, count(*) AS sayi FROM clean GROUP BY ilce"
VALID_DISTRICT_SUPPORT = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY sayi DESC, ilce) AS INTEGER) AS position, ilce, sayi
FROM (SELECT ilce, count(*) AS sayi FROM clean GROUP BY ilce)"""
ROOM_LAYOUT_COUNTS = f"WITH {FIRST_STEPS_CTE} SELECT oda, count(*) AS sayi FROM first_steps GROUP BY oda"
ROOM_LAYOUT_REPORT = f"""WITH {FIRST_STEPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY oda DESC) AS INTEGER) AS position, oda, sayi
FROM (SELECT oda, count(*) AS sayi FROM first_steps GROUP BY oda)"""
CATEGORY_CARDINALITY = f"""WITH {CLEAN_CTE}
SELECT (SELECT count(DISTINCT oda) FROM first_steps) AS layouts, (SELECT count(DISTINCT ilce) FROM clean) AS districts"""
PROFILE_LABELLED_LISTINGS = f"""WITH {CLEAN_CTE}
SELECT 'm2' AS "column", 'int' AS type, count(m2) AS count, avg(m2) AS mean, stddev_samp(m2) AS stddev,
       CAST(min(m2) AS VARCHAR) AS min, CAST(max(m2) AS VARCHAR) AS max FROM clean
UNION ALL SELECT 'oda', 'string', count(oda), NULL, NULL, min(oda), max(oda) FROM clean
UNION ALL SELECT 'il', 'string', count(il), NULL, NULL, min(il), max(il) FROM clean
UNION ALL SELECT 'ilce', 'string', count(ilce), NULL, NULL, min(ilce), max(ilce) FROM clean
UNION ALL SELECT 'label', 'int', count(fiyat), avg(fiyat), stddev_samp(fiyat),
       CAST(min(fiyat) AS VARCHAR), CAST(max(fiyat) AS VARCHAR) FROM clean"""
KEYED_HOLDOUT_SPLIT = f"WITH {KEYED_CTE} SELECT _id, m2, oda, il, ilce, fiyat, side FROM keyed"
INDEX_CATEGORIES = f'WITH {CATEGORY_INDEX_CTE} SELECT "column", value, count, "index" FROM indexed'
ONE_HOT_CATEGORIES = f"""WITH {CATEGORY_INDEX_CTE},
slots AS (
  SELECT "column", value, CASE WHEN "index" < levels - 1 THEN CAST("index" AS INTEGER) END AS slot,
         CAST(levels - 1 AS INTEGER) AS size
  FROM indexed
)
SELECT t._id, t.oda, t.il, t.ilce, a.slot AS oda_slot, b.slot AS il_slot, c.slot AS ilce_slot,
       a.size AS oda_size, b.size AS il_size, c.size AS ilce_size
FROM train t
JOIN slots a ON a."column" = 'oda' AND a.value = t.oda
JOIN slots b ON b."column" = 'il' AND b.value = t.il
JOIN slots c ON c."column" = 'ilce' AND c.value = t.ilce"""

SCORE_RMSE = _metric_sql(("rmse",))
SCORE_MSE = _metric_sql(("mse",))
SCORE_R2 = _metric_sql(("r2",))
SCORE_MAE = _metric_sql(("mae",))
REGRESSION_METRICS_BY_VERSION = _metric_sql(("rmse", "mse", "r2", "mae"))
METRICS_BY_PROVINCE = _metric_sql(("rmse", "mae", "r2"), "model_version, il")
TRUNCATE_PRICE = f"SELECT score_id, prediction, {_PRICE} AS price FROM model_scores"
FORMAT_QUOTE = f"SELECT score_id, {_PRICE} AS price, 'Fiyat ' || CAST({_PRICE} AS VARCHAR) || ' TL' AS quote FROM model_scores"

BUILD_REQUEST_TABLE = f"""
SELECT request_id, {_int_any_script('m2')} AS m2, oda, il, ilce
FROM (SELECT DISTINCT ON (request_id) * FROM quote_requests)"""
NORMALIZE_REQUEST_TEXT = f"""
SELECT request_id, {_lower(_strip_control('oda'))} AS oda, {_lower(_strip_control('il'))} AS il,
       {_lower(_strip_control('ilce'))} AS ilce
FROM quote_requests"""
PARSE_REQUEST_AREA = f"SELECT request_id, m2 AS m2_text, {_int_any_script('m2')} AS m2 FROM quote_requests"
CHECK_ROOM_DOMAIN = f"""
SELECT request_id, oda,
       coalesce({_lower(_strip_control('oda'))} IN ({', '.join(repr(x.lower()) for x in FORM_LAYOUTS)}), false) AS oda_valid
FROM quote_requests"""
VALIDATE_QUOTE_REQUESTS = f"WITH {VALIDATED_CTE} SELECT request_id, m2, oda, il, ilce, status FROM validated"
QUOTE_STATUS_COUNTS = f"WITH {VALIDATED_CTE} SELECT status, count(*) AS requests FROM validated GROUP BY status"
UNKNOWN_REQUEST_PLACES = f"""WITH {VALIDATED_CTE}
SELECT kind, value, count(*) AS requests FROM (
  SELECT 'il' AS kind, il AS value FROM validated WHERE status = 'unknown_province'
  UNION ALL SELECT 'ilce', ilce FROM validated WHERE status = 'unknown_district'
) GROUP BY kind, value"""

def _valid_listings(per: str = "") -> str:
    """Each listing's latest capture (by `per` as well) that the market queries count, in clean form."""
    by = ", ".join(("_id", *([per] if per else [])))
    return f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY scraped_at DESC,
      fiyat NULLS LAST, m2 NULLS LAST, oda NULLS LAST, il NULLS LAST, ilce NULLS LAST, binaYasi NULLS LAST, metreKare NULLS LAST, ilan_tarihi) AS n
    FROM (SELECT *, date_trunc('month', scraped_at)::DATE AS seen_in FROM listings_raw WHERE _id IS NOT NULL)
  ) WHERE n = 1
),
valid AS (
  SELECT _id, m2, {_merge(_trim('oda'))} AS oda, {_lower(_trim('il'))} AS il,
         CASE WHEN {_lower(_trim('ilce'))} = 'merkez' THEN {_lower(_trim('il'))} || '-merkez' ELSE {_lower(_trim('ilce'))} END AS ilce,
         fiyat, binaYasi, ilan_tarihi, scraped_at, seen_in
  FROM latest WHERE {_NOT_NULL_ALL} AND fiyat BETWEEN 2 AND 2000000 AND m2 > 0
)"""


MONTHLY_DISTRICT_PRICES = f"""WITH {_valid_listings()}
SELECT il, ilce, date_trunc('month', ilan_tarihi)::DATE AS month, count(*) AS listings,
       median(fiyat) AS median_price, median(fiyat / m2) AS median_price_m2
FROM valid GROUP BY ALL"""

RELISTED_HOMES = f"""WITH RECURSIVE {_valid_listings()},
links AS (
  SELECT a._id AS a, b._id AS b FROM valid a JOIN valid b USING (il, ilce, oda, m2, binaYasi)
  WHERE b.ilan_tarihi > a.scraped_at AND b.ilan_tarihi <= a.scraped_at + INTERVAL 2160 HOURS
    AND 10 * abs(a.fiyat - b.fiyat) <= greatest(a.fiyat, b.fiyat)
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a, b FROM both_ways UNION SELECT r.a, l.b FROM reached r JOIN both_ways l ON r.b = l.a),
homes AS (SELECT a AS _id, min(b) AS home FROM reached GROUP BY a)
SELECT first_value(_id) OVER w AS home_id, _id, row_number() OVER w AS posting, ilan_tarihi, fiyat
FROM homes JOIN valid USING (_id) WINDOW w AS (PARTITION BY home ORDER BY ilan_tarihi, _id)"""

TIME_ON_MARKET = f"""WITH {_valid_listings()},
watched AS (
  SELECT il, ilce, oda, greatest((epoch_us(scraped_at) - epoch_us(ilan_tarihi)) // 86400000000, 0)::INT AS days,
         scraped_at < (SELECT max(scraped_at) FROM latest) - INTERVAL 1440 HOURS AS is_gone
  FROM valid
),
ages AS (SELECT DISTINCT il, ilce, oda, days FROM watched),
counted AS (
  SELECT a.*, count(*) AS at_risk, count(*) FILTER (w.days = a.days AND is_gone) AS gone
  FROM ages a JOIN watched w ON a.il = w.il AND a.ilce = w.ilce AND a.oda = w.oda AND w.days >= a.days GROUP BY ALL
)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY il, ilce, oda ORDER BY days) AS online_share FROM counted"""

COMPARABLE_LISTINGS = f"""WITH {_valid_listings()},
ranked AS (
  SELECT a._id, b._id AS comparable_id, abs(a.m2 - b.m2)::BIGINT + abs(a.binaYasi - b.binaYasi) AS difference, b.fiyat, b.scraped_at
  FROM valid a JOIN valid b ON a.il = b.il AND a.ilce = b.ilce AND a.oda = b.oda AND a._id <> b._id
)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY difference, scraped_at DESC, comparable_id)::INT AS rank, comparable_id, difference, fiyat
FROM ranked QUALIFY rank <= 5"""

REQUEST_MARKET_PRICES = f"""WITH {VALIDATED_CTE}, {_valid_listings("seen_in")},
market AS (SELECT il, ilce, seen_in AS month, count(*) AS listings, median(fiyat / m2) AS median_price_m2 FROM valid GROUP BY ALL),
asked AS (
  SELECT v.request_id, r.requested_at, v.m2, v.il, v.ilce, date_trunc('month', r.requested_at)::DATE AS asked_in
  FROM validated v JOIN requests r USING (request_id) WHERE v.status = 'ok'
),
known AS (
  SELECT a.*, (SELECT max(month) FROM market k WHERE k.il = a.il AND k.ilce = a.ilce AND k.month < a.asked_in) AS month FROM asked a
)
SELECT request_id, requested_at, m2, il, ilce, month, listings, median_price_m2, CASE WHEN m2 > 0 THEN median_price_m2 * m2 END AS market_price
FROM known LEFT JOIN market USING (il, ilce, month)"""

_SHIFTED_VALUES = "(VALUES ('prediction', prediction), ('label', label::DOUBLE), ('error', label - prediction)) AS m(measure, x)"
MODEL_DRIFT = f"""WITH rows AS (
  SELECT *, date_trunc('month', scored_at)::DATE AS month FROM model_scores WHERE isfinite(prediction)
),
counts AS (SELECT model_version, month, count(*) AS scores FROM rows GROUP BY ALL),
pairs AS (
  SELECT n.model_version, n.month, n.scores, b.scores AS scores_before
  FROM counts n JOIN counts b ON n.model_version = b.model_version AND b.month = n.month - INTERVAL 1 MONTH
),
sided AS (
  SELECT p.*, measure, x, (r.month = p.month)::INT AS now FROM pairs p
  JOIN rows r ON r.model_version = p.model_version AND r.month IN (p.month, p.month - INTERVAL 1 MONTH), LATERAL {_SHIFTED_VALUES}
),
shares AS (
  SELECT *, abs(sum(now) OVER w / scores - sum(1 - now) OVER w / scores_before) AS distance
  FROM sided WINDOW w AS (PARTITION BY model_version, month, measure ORDER BY x RANGE UNBOUNDED PRECEDING)
)
SELECT model_version, month, scores, scores_before, max(distance) FILTER (measure = 'prediction') AS prediction_shift,
       max(distance) FILTER (measure = 'label') AS label_shift, max(distance) FILTER (measure = 'error') AS error_shift
FROM shares GROUP BY ALL"""

PRICE_DROPS = """WITH captures AS (
  SELECT _id, scraped_at, min(fiyat) AS fiyat FROM listings_raw WHERE _id IS NOT NULL AND fiyat > 1 GROUP BY ALL
),
priced AS (SELECT *, lag(fiyat) OVER (PARTITION BY _id ORDER BY scraped_at) AS before FROM captures)
SELECT _id, scraped_at AS dropped_at, before AS old_price, fiyat AS new_price FROM priced WHERE fiyat < before"""

REFERENCE_SQL: dict[str, str] = {
    "drop_listing_id": DROP_LISTING_ID,
    "project_listing_columns": PROJECT_LISTING_COLUMNS,
    "drop_incomplete_listings": DROP_INCOMPLETE_LISTINGS,
    "require_listing_columns": REQUIRE_LISTING_COLUMNS,
    "merge_room_layouts": MERGE_ROOM_LAYOUTS,
    "filter_price_bound": FILTER_PRICE_BOUND,
    "qualify_central_district": QUALIFY_CENTRAL_DISTRICT,
    "trim_text_columns": TRIM_TEXT_COLUMNS,
    "lower_place_names": LOWER_PLACE_NAMES,
    "compound_district_key": COMPOUND_DISTRICT_KEY,
    "attach_district_count": ATTACH_DISTRICT_COUNT,
    "filter_district_support": FILTER_DISTRICT_SUPPORT,
    "building_age_counts": BUILDING_AGE_COUNTS,
    "digit_only_area_text": DIGIT_ONLY_AREA_TEXT,
    "area_text_contains": AREA_TEXT_CONTAINS,
    "count_area_between": COUNT_AREA_BETWEEN,
    "filter_area_below": FILTER_AREA_BELOW,
    "rename_price_to_label": RENAME_PRICE_TO_LABEL,
    "district_counts": DISTRICT_COUNTS,
    "valid_district_support": VALID_DISTRICT_SUPPORT,
    "room_layout_counts": ROOM_LAYOUT_COUNTS,
    "room_layout_report": ROOM_LAYOUT_REPORT,
    "category_cardinality": CATEGORY_CARDINALITY,
    "profile_labelled_listings": PROFILE_LABELLED_LISTINGS,
    "keyed_holdout_split": KEYED_HOLDOUT_SPLIT,
    "index_categories": INDEX_CATEGORIES,
    "one_hot_categories": ONE_HOT_CATEGORIES,
    "score_rmse": SCORE_RMSE,
    "score_mse": SCORE_MSE,
    "score_r2": SCORE_R2,
    "score_mae": SCORE_MAE,
    "regression_metrics_by_version": REGRESSION_METRICS_BY_VERSION,
    "metrics_by_province": METRICS_BY_PROVINCE,
    "truncate_price": TRUNCATE_PRICE,
    "format_quote": FORMAT_QUOTE,
    "build_request_table": BUILD_REQUEST_TABLE,
    "normalize_request_text": NORMALIZE_REQUEST_TEXT,
    "parse_request_area": PARSE_REQUEST_AREA,
    "check_room_domain": CHECK_ROOM_DOMAIN,
    "validate_quote_requests": VALIDATE_QUOTE_REQUESTS,
    "quote_status_counts": QUOTE_STATUS_COUNTS,
    "unknown_request_places": UNKNOWN_REQUEST_PLACES,
    "monthly_district_prices": MONTHLY_DISTRICT_PRICES,
    "relisted_homes": RELISTED_HOMES,
    "comparable_listings": COMPARABLE_LISTINGS,
    "time_on_market": TIME_ON_MARKET,
    "request_market_prices": REQUEST_MARKET_PRICES,
    "model_drift": MODEL_DRIFT,
    # Streams end, once every row has arrived, equal to these batch results.
    "stream_clean_listings": CLEAN_LISTINGS,
    "stream_district_counts": DISTRICT_COUNTS,
    "stream_room_layout_counts": ROOM_LAYOUT_COUNTS,
    "stream_model_metrics": REGRESSION_METRICS_BY_VERSION,
    "stream_price_drops": PRICE_DROPS,
}
