"""Column expressions shared by the listing, model and quote jobs."""

from emlak.functions.numbers import (
    ascii_digits,
    format_quote,
    parse_decimal_text,
    parse_int_any_script,
    parse_int_strict,
    to_int_saturating,
    truncate_price,
)
from emlak.functions.text import (
    CONTROL_AND_SPACE,
    compound_key,
    form_layout_valid,
    lower_text,
    merge_layout,
    normalize_form_text,
    qualify_central,
    strip_control,
    strip_spaces,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "ascii_digits",
    "compound_key",
    "form_layout_valid",
    "format_quote",
    "lower_text",
    "merge_layout",
    "normalize_form_text",
    "parse_decimal_text",
    "parse_int_any_script",
    "parse_int_strict",
    "qualify_central",
    "strip_control",
    "strip_spaces",
    "to_int_saturating",
    "truncate_price",
]
