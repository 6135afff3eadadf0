"""Laws of the text rules, on generated strings (odd characters included), checked in one Spark pass per example."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emlak.functions.text import lower_text, merge_layout, normalize_form_text, strip_spaces

# Letters the listings use, spaces of several kinds, digits and layout punctuation.
ALPHABET = st.sampled_from(list("aıiIİçÇğĞöÖşŞüÜkMerkz +.0123456789\t\n\xa0\x00\x1f"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(TEXTS)
def test_form_text_rule_is_idempotent(spark, values):
    once = column(spark, values).select(normalize_form_text("v").alias("v"))
    twice = once.select(normalize_form_text("v").alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]


@SETTINGS
@given(TEXTS)
def test_case_and_outer_spaces_do_not_matter(spark, values):
    variants = [v if v is None else f" \t{v.upper()}\n " for v in values]
    a = column(spark, values).select(normalize_form_text("v").alias("v")).collect()
    b = column(spark, variants).select(normalize_form_text("v").alias("v")).collect()
    # Upper-casing a dotless or dotted i does not come back as the same letter, so those are left out.
    for x, y, v in zip(a, b, values):
        if v is None or not set(v) & set("ıİiI"):
            assert x.v == y.v


@SETTINGS
@given(TEXTS)
def test_trim_lower_and_merge_are_idempotent(spark, values):
    df = column(spark, values)
    for fn in (strip_spaces, lower_text, merge_layout):
        once = df.select(fn("v").alias("v"))
        assert [r.v for r in once.collect()] == [r.v for r in once.select(fn("v").alias("v")).collect()]
