"""Column expressions for listing and request text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emlak.config import CENTRAL_DISTRICT, FORM_LAYOUTS, ROOM_MERGE

# Characters U+0000 to U+0020: what a form's trim removes (tabs and line
# breaks included, the no-break space not).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_control(c) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def lower_text(c) -> Column:
    """Locale-free lower-casing: 'İ' becomes 'i' plus U+0307 and 'I' becomes 'i'."""
    return F.lower(_col(c))


def normalize_form_text(c) -> Column:
    """The request form's text rule: strip characters up to U+0020, then lower-case."""
    return lower_text(strip_control(c))


def merge_layout(c, mapping: dict | None = None) -> Column:
    """Map raw layout spellings onto merged layouts; other values pass through unchanged."""
    mapping = ROOM_MERGE if mapping is None else mapping
    c = _col(c)
    expr = None
    for merged, spellings in mapping.items():
        cond = c.isin(*spellings)
        expr = F.when(cond, F.lit(merged)) if expr is None else expr.when(cond, F.lit(merged))
    return c if expr is None else expr.otherwise(c)


def compound_key(left, right, sep: str = "-") -> Column:
    """Join two texts with a separator; null when either side is null."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def qualify_central(district, province, value: str = CENTRAL_DISTRICT) -> Column:
    """Rewrite a district exactly equal to `value` as '<province>-<value>'."""
    district = _col(district)
    return F.when(district == F.lit(value), compound_key(province, district)).otherwise(district)


def form_layout_valid(normalized_oda, layouts=FORM_LAYOUTS) -> Column:
    """True when an already normalised layout is one the request form offers; false for null."""
    lowered = sorted({layout.lower() for layout in layouts})
    return F.coalesce(_col(normalized_oda).isin(*lowered), F.lit(False))
