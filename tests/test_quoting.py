"""Request validation, masked scoring and quotes on hand-built requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emlak.config import ModelConfig
from emlak.functions.numbers import truncate_price
from emlak.operators.cleaning import labelled
from emlak.operators.model import fit_price_model
from emlak.operators.quoting import (
    build_request_table,
    check_room_domain,
    predict_requests,
    quote_requests,
    status_counts,
    unknown_places,
    validate_requests,
)

REQ_SCHEMA = "request_id long, requested_at timestamp, m2 string, oda string, il string, ilce string"


@pytest.fixture(scope="module")
def clean(spark):
    # Made up for the test: a clean table with three provinces, their districts and three layouts.
    places = [("ankara", "mamak"), ("sivas", "sivas-merkez"), ("bursa", "yenişehir")]
    layouts = ["2+1", "3+1", "Stüdyo", "2+1"]
    rows = []
    for i in range(240):
        il, ilce = places[i % 3]
        oda = layouts[i % 4]
        m2 = 60 + (i * 7) % 140
        rows.append((m2, oda, il, ilce, m2 * (2000 + 500 * (i % 3)) + 1000 * (i % 4)))
    return spark.createDataFrame(rows, "m2 int, oda string, il string, ilce string, fiyat int")


@pytest.fixture(scope="module")
def model(clean):
    return fit_price_model(labelled(clean), ModelConfig(max_iter=5))


# Made up for the test: typed requests with odd spacing, case, digits and a retried row.
REQUESTS = [
    (1, "150", "2+1", " ANKARA ", "Mamak", "ok"),
    (2, "45", "Stüdyo", "Bursa", "Yenişehir", "ok"),
    (3, "120", "3+1", "Sivas", "Merkez", "ok"),
    (4, "12.5", "2+1", "Sivas", "Merkez", "invalid_area"),
    (5, "", "2+1", "Sivas", "Merkez", "invalid_area"),
    (6, " 150", "2+1", "Sivas", "Merkez", "invalid_area"),
    (7, "3000000000", "2+1", "Sivas", "Merkez", "invalid_area"),
    (8, "120", "9+9", "Sivas", "Merkez", "invalid_layout"),
    (9, "120", "3+1", "Atlantis", "Merkez", "unknown_province"),
    (10, "150", "2+1", "ankara", "akyurt", "unknown_district"),
    (11, "١٢٠", "\t3+1 ", "sivas", "MERKEZ", "ok"),
    (12, "120", "3 + 1", "sivas", "merkez", "invalid_layout"),
    (13, "120", None, "sivas", "merkez", "invalid_layout"),
    (14, "120", "3+1", None, "merkez", "unknown_province"),
    (15, None, "3+1", "sivas", "merkez", "invalid_area"),
    (1, "150", "2+1", " ANKARA ", "Mamak", "ok"),
]


@pytest.fixture(scope="module")
def requests(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(r[0], t, *r[1:5]) for r in REQUESTS], REQ_SCHEMA)


def test_statuses_follow_the_first_failing_check(requests, clean):
    got = {r.request_id: r.status for r in validate_requests(requests, clean).collect()}
    assert got == {r[0]: r[5] for r in REQUESTS}


def test_normalised_text_is_returned_for_every_status(requests, clean):
    rows = {r.request_id: r for r in validate_requests(requests, clean).collect()}
    assert (rows[3].il, rows[3].ilce) == ("sivas", "sivas-merkez")
    assert rows[11].m2 == 120 and rows[11].oda == "3+1"
    assert rows[9].il == "atlantis"


def test_quotes_one_row_per_request_with_nulls_unless_ok(requests, clean, model):
    quotes = quote_requests(model, validate_requests(requests, clean)).collect()
    assert sorted(q.request_id for q in quotes) == sorted({r[0] for r in REQUESTS})
    for q in quotes:
        if q.status == "ok":
            assert q.prediction is not None and q.price is not None
            assert abs(q.prediction - q.price) < 1000
            assert q.quote == f"Fiyat {q.price} TL"
        else:
            assert (q.prediction, q.price, q.quote) == (None, None, None)


def test_predictions_match_between_predict_and_quote(requests, clean, model):
    validated = validate_requests(requests, clean)
    predicted = {r.request_id: r.prediction for r in predict_requests(model, validated).collect()}
    quoted = {r.request_id: r.prediction for r in quote_requests(model, validated).collect() if r.status == "ok"}
    assert predicted == quoted
    assert predicted[3] == predicted[11]


def test_layout_matches_the_model_label_ignoring_case(requests, clean, model):
    validated = validate_requests(requests, clean)
    stud = predict_requests(model, validated.filter("request_id = 2")).first()
    assert stud.oda == "stüdyo" and stud.prediction is not None


def test_request_table_and_reports(requests, clean):
    table = build_request_table(requests)
    assert table.count() == 15
    assert table.filter("request_id = 11").first().m2 == 120
    flags = {r.request_id: r.oda_valid for r in check_room_domain(requests.select("request_id", "oda")).collect()}
    assert flags[11] is True and flags[12] is False and flags[13] is False
    validated = validate_requests(requests, clean)
    counts = {r.status: r.requests for r in status_counts(validated).collect()}
    assert sum(counts.values()) == 15
    places = {(r.kind, r.value): r.requests for r in unknown_places(validated).collect()}
    assert places == {("il", "atlantis"): 1, ("il", None): 1, ("ilce", "akyurt"): 1}


def test_truncation_is_toward_zero(spark):
    df = spark.createDataFrame([(-1999.9,), (1999.9,)], "p double")
    assert [r.x for r in df.select(truncate_price(F.col("p")).alias("x")).collect()] == [-1000, 1000]
