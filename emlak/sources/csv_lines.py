"""Parsing CSV export files held as one row per physical line.

An export table has (file_name, line_no, line). Line 1 of each file is its
header; columns are bound by header name, so files may order them
differently. Parsing is a handful of built-in expressions over each line plus
one join of every line to its file's header. The header table has one row per
file. Write it first where there are many lines, so that Spark knows its size and
can broadcast it.

A line is malformed when a quote never closes or stands where it may not, when
its field count differs from its header's, or when a number column holds
anything but an optional sign and ASCII digits within 32-bit range. Malformed
lines are kept aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.functions.numbers import parse_int_strict

TEXT_FIELDS = ("_id", "oda", "il", "ilce", "metreKare")
INT_FIELDS = ("m2", "fiyat", "binaYasi")
# Parsed row layout, in raw-table order.
PARSED_FIELDS = ("_id", "m2", "oda", "il", "ilce", "fiyat", "binaYasi", "metreKare")

# One field: a quoted run (doubled quotes inside) or unquoted text without quotes or commas.
# Possessive quantifiers keep long pasted descriptions from deep regex backtracking.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_BOM = "\ufeff"  # byte-order mark

REASON_QUOTE = "unbalanced_or_misplaced_quote"
REASON_FIELDS = "field_count"
REASON_HEADER = "missing_header"


def split_fields(line) -> Column:
    """Fields of a well-formed line, unquoted, with doubled quotes undone; empty fields become null."""
    # With a comma put first, every field is a comma and what follows it: one pass from left to right.
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, r'(?s)\A"(.*)"\z', 1), '""', '"')
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(parts, unquote)


def headers(lines: DataFrame) -> DataFrame:
    """Per file, the header's column names (a leading byte-order mark removed)."""
    first = lines.filter(F.col("line_no") == F.lit(1))
    text = F.regexp_replace(F.col("line"), f"\\A{_BOM}", "")
    return first.select("file_name", split_fields(text).alias("header"))


def parse_lines(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Every data line with its parsed fields and a `reason` (null for a well-formed line).

    Blank lines and headers are left out. Columns: file_name, line_no, line,
    the eight listing fields typed as in the raw table, and reason. `file_headers`
    is the result of `headers(lines)` where the caller has it already.
    """
    data = lines.filter((F.col("line_no") > F.lit(1)) & (F.col("line") != F.lit("")))
    joined = data.join(headers(lines) if file_headers is None else file_headers, on="file_name", how="left")

    fields = split_fields(F.col("line"))
    header = F.col("header")

    def field(name: str) -> Column:
        pos = F.array_position(header, F.lit(name)).cast("int")
        return F.when(pos > F.lit(0), F.try_element_at(F.col("__fields"), pos))

    staged = joined.select(
        "file_name",
        "line_no",
        "line",
        "header",
        header.isNull().alias("__no_header"),
        F.col("line").rlike(_WELL_FORMED).alias("__quotes_ok"),
        fields.alias("__fields"),
        F.size(header).alias("__width"),
    ).withColumns({name: field(name) for name in PARSED_FIELDS})

    typed = {name: parse_int_strict(F.col(name)) for name in INT_FIELDS}
    bad_int = {name: F.col(name).isNotNull() & typed[name].isNull() for name in INT_FIELDS}

    reason = F.when(F.col("__no_header"), F.lit(REASON_HEADER)).when(~F.col("__quotes_ok"), F.lit(REASON_QUOTE))
    reason = reason.when(F.size("__fields") != F.col("__width"), F.lit(REASON_FIELDS))
    for name in INT_FIELDS:
        reason = reason.when(bad_int[name], F.lit(f"bad_integer:{name}"))

    out = staged.withColumn("reason", reason).withColumns(typed)
    return out.select("file_name", "line_no", "line", *PARSED_FIELDS, "reason")


def parsed_rows(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as typed raw listing rows keyed by (file_name, line_no)."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *PARSED_FIELDS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed lines with file_name, line_no, the line and the first failing check."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
