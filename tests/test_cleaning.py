"""Listing cleaning rules: order of steps, bag semantics, support threshold, odd text."""

from __future__ import annotations


from emlak.config import CleaningConfig
from emlak.operators import cleaning as C
from emlak.operators.reports import room_counts

from rows import bag, raw_listings

# Made up for the test: odd spacing and case, a null id, prices at the bound, a layout outside the merge table.
EDGE_ROWS = [
    ("r01", 100, " 2.5+1 ", " Ankara ", "Mamak", 250000, 5),
    ("r02", 120, "3.5+1", "ANKARA", "MAMAK ", 2000000, 3),
    ("r03", 120, "3+1", "Ankara", "Mamak", 2000001, 3),
    ("r04", None, "3+1", "Ankara", "Mamak", 300000, 3),
    ("r05", 90, "2+1", "Ankara", "Mamak", 200000, None),
    (None, 45, "Stüdyo", "Ankara", "Mamak", 0, 1),
    ("r07", 150, "4+1", "Sivas", "Merkez", 400000, 8),
    ("r08", 160, "4.5+1", "Sivas", "merkez", 450000, 8),
    ("r09", 110, "3+1", "Çorum", "Merkez", 220000, 2),
    ("r10", 115, "3+1", "Çorum", "Merkez", 2500000, 2),
    ("r11", 130, "5+3", "Bursa", "Yenişehir", 500000, 4),
    ("r12", 140, "7+1", "Mersin", "Yenişehir", 550000, 4),
    ("r13", 100, "2+1", "Ankara", "Mamak", 250000, 5),
]

EDGE_CLEAN = [
    (100, "2+1", "ankara", "mamak", 250000),
    (120, "3+1", "ankara", "mamak", 2000000),
    (45, "Stüdyo", "ankara", "mamak", 0),
    (150, "4+1", "sivas", "sivas-merkez", 400000),
    (160, "4+2", "sivas", "sivas-merkez", 450000),
    (130, "5+2", "bursa", "yenişehir", 500000),
    (140, "7+1", "mersin", "yenişehir", 550000),
    (100, "2+1", "ankara", "mamak", 250000),
]


def test_clean_listings_edge_cases(spark):
    raw = raw_listings(spark, EDGE_ROWS)
    clean = C.clean_listings(raw, CleaningConfig(min_support=2))
    assert clean.columns == ["m2", "oda", "il", "ilce", "fiyat"]
    assert bag(clean) == sorted(EDGE_CLEAN, key=lambda t: tuple(str(x) for x in t))


def test_support_threshold_counts_after_filters(spark):
    rows = []
    for name, n in (("a49", 49), ("b50", 50), ("c51", 51)):
        rows += [(f"{name}-{i}", 100, "2+1", "Il", name, 1000, 1) for i in range(n)]
    # Made up for the test: a priced-out row that must not count toward support.
    rows.append(("b50-x", 100, "2+1", "Il", "a49", 2000001, 1))
    clean = C.clean_listings(raw_listings(spark, rows))
    counts = {r.ilce: r["count"] for r in clean.groupBy("ilce").count().collect()}
    assert counts == {"b50": 50, "c51": 51}


def test_trim_only_strips_spaces(spark):
    raw = raw_listings(spark, [("x", 1, "\t3+1 ", "  a ", "   ", 1, 1)])
    row = C.trim_columns(raw).first()
    assert (row.oda, row.il, row.ilce) == ("\t3+1", "a ", "")


def test_lower_is_locale_free_and_idempotent(spark):
    raw = raw_listings(spark, [("x", 1, "Stüdyo", "İZMİR", "IĞDIR", 1, 1)])
    once = C.lower_columns(raw)
    twice = C.lower_columns(once)
    row = once.first()
    assert row.il == "i̇zmi̇r"
    assert row.ilce == "iğdir"
    assert row.oda == "Stüdyo"
    assert bag(once) == bag(twice)


def test_merge_is_exact_and_case_sensitive(spark):
    spellings = ["1.5+1", "2+0", "2+2", "2.5+1", "3.5+1", "4.5+1", "4+3", "4+4", "5+3", "5+4", "6+2", "6+3",
                 "4+1", "5+1", "stüdyo", "7+1", "3+1 ", None]
    raw = raw_listings(spark, [(str(i), 1, s, "a", "b", 1, 1) for i, s in enumerate(spellings)])
    merged = {r._id: r.oda for r in C.merge_room_layouts(raw).collect()}
    got = [merged[str(i)] for i in range(len(spellings))]
    assert got == ["1+1", "2+1", "2+1", "2+1", "3+1", "4+2", "4+2", "4+2", "5+2", "5+2", "6+1", "6+1",
                   "4+1", "5+1", "stüdyo", "7+1", "3+1 ", None]


def test_qualify_central_needs_exact_match_and_province(spark):
    raw = raw_listings(spark, [("1", 1, "a", "sivas", "merkez", 1, 1), ("2", 1, "a", None, "merkez", 1, 1),
                               ("3", 1, "a", "sivas", "merkez\t", 1, 1)])
    got = {r._id: r.ilce for r in C.qualify_category(raw).collect()}
    assert got == {"1": "sivas-merkez", "2": None, "3": "merkez\t"}


def test_drop_incomplete_keeps_empty_text_and_exempt_columns(spark):
    raw = raw_listings(spark, [(None, 1, "", "a", "b", 1, 1, ""), ("2", 1, "a", "a", "b", 1, None)])
    kept = C.drop_incomplete(raw, keep=("_id",))
    assert [r.oda for r in kept.collect()] == [""]


def test_attach_group_count_drops_null_keys_and_counts_copies(spark):
    raw = raw_listings(spark, [("1", 1, "a", "x", "d", 1, 1)] * 3 + [("2", 1, "a", "x", None, 1, 1)])
    out = C.attach_group_count(raw.select("m2", "oda", "il", "ilce", "fiyat"), "ilce")
    assert [r["count"] for r in out.collect()] == [3, 3, 3]


def test_layout_counts_precede_price_filter(spark):
    raw = raw_listings(spark, [("1", 1, "2+2", "a", "b", 5000000, 1), ("2", 1, "2+1", "a", "b", 1, 1)])
    counts = {r.oda: r.sayi for r in room_counts(C.first_steps(raw)).collect()}
    assert counts == {"2+1": 2}


def test_filter_min_support_is_monotone(spark):
    rows = [(str(i), 1, "a", "x", f"d{i % 7}", 1, 1) for i in range(60)]
    raw = raw_listings(spark, rows)
    sizes = [C.filter_min_support(raw, "ilce", k).count() for k in (1, 8, 9, 10)]
    assert sizes[0] == 60
    assert sizes == sorted(sizes, reverse=True)


def test_clean_plan_has_no_python_udf_or_cartesian(spark):
    raw = raw_listings(spark, EDGE_ROWS)
    plan = C.clean_listings(raw)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
