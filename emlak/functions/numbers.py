"""Column expressions that read numbers from text and shape predicted prices."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from emlak.config import QUOTE_PREFIX, QUOTE_STEP, QUOTE_SUFFIX
from emlak.functions.text import _col, strip_control

INT_MIN = -2147483648
INT_MAX = 2147483647


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII digit.

    Built from the Unicode database by rule rather than listed: the category
    holds several hundred characters across many scripts.
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


# Non-ASCII decimal digits and, position by position, their ASCII digit.
NON_ASCII_DIGITS, ASCII_DIGIT_VALUES = _decimal_digit_table()

# A whole integer: optional ASCII sign, then ASCII digits, nothing else.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A plain decimal: optional sign, digits, optional point with more digits.
_DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def ascii_digits(c) -> Column:
    """Replace decimal digits of any script (full-width, Arabic-Indic, ...) by ASCII digits."""
    return F.translate(_col(c), NON_ASCII_DIGITS, ASCII_DIGIT_VALUES)


def parse_int_strict(c) -> Column:
    """Whole text as a 32-bit integer: optional sign and ASCII digits; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def parse_int_any_script(c) -> Column:
    """Like parse_int_strict, but digits of every script count, each by its digit value."""
    return parse_int_strict(ascii_digits(c))


def parse_decimal_text(c) -> Column:
    """Area text as a number: outer characters up to U+0020 removed, then sign, digits, optional fraction.

    Text such as '120 m2', '1,5' or '' is not a number and gives null.
    """
    t = strip_control(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def to_int_saturating(c) -> Column:
    """Double to 32-bit integer, truncating toward zero; NaN gives 0 and values beyond the range the nearest limit."""
    c = _col(c)
    return (
        F.when(F.isnan(c), F.lit(0))
        .when(c >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(c <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(c.cast("int"))
    )


def truncate_price(c, step: int = QUOTE_STEP) -> Column:
    """Predicted price to a whole multiple of `step`, truncating toward zero, as a 32-bit integer."""
    whole = to_int_saturating(c)
    # The remainder takes the dividend's sign, so subtracting it truncates toward zero.
    return (whole - whole % F.lit(step)).cast("int")


def format_quote(price) -> Column:
    """Customer-facing quote text: 'Fiyat <digits> TL', no separators or decimals."""
    return F.concat(F.lit(QUOTE_PREFIX), _col(price).cast("string"), F.lit(QUOTE_SUFFIX))
