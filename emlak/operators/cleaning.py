"""Listing cleaning steps and their composition into the clean training table.

The order of the steps is part of the meaning: the id goes first, text is
trimmed before the null test and the layout merge, the layout report is taken
before the price filter, place names are lower-cased before the central-district
rewrite, and district support is counted last, over the surviving rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.config import (
    CLEAN_COLUMNS,
    LABELLED_COLUMNS,
    PLACE_COLUMNS,
    TEXT_COLUMNS,
    CleaningConfig,
)
from emlak.functions.text import lower_text, merge_layout, qualify_central, strip_spaces

DEFAULT_CLEANING = CleaningConfig()


def drop_columns(df: DataFrame, cols: Iterable[str] = ("_id",)) -> DataFrame:
    """Remove columns; a missing name is ignored."""
    return df.drop(*cols)


def project(df: DataFrame, cols: Iterable[str] = CLEAN_COLUMNS) -> DataFrame:
    """Select and order columns."""
    return df.select(*cols)


def rename_positional(df: DataFrame, names: Iterable[str] = LABELLED_COLUMNS) -> DataFrame:
    """Rename every column by position, so the clean price column becomes `label`."""
    return df.toDF(*names)


def trim_columns(df: DataFrame, cols: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip outer U+0020 spaces from text columns."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def lower_columns(df: DataFrame, cols: Iterable[str] = PLACE_COLUMNS) -> DataFrame:
    """Lower-case place names with the locale-free mapping."""
    return df.withColumns({c: lower_text(c) for c in cols})


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Drop a row with a null (or NaN) in any column of `subset`, by default every column not in `keep`."""
    keep = set(keep)
    cols = list(subset) if subset is not None else [c for c in df.columns if c not in keep]
    return df.dropna(how="any", subset=cols)


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where each named column is non-null; unlike drop_incomplete it keeps NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def merge_room_layouts(df: DataFrame, col: str = "oda", mapping: dict | None = None) -> DataFrame:
    """Map raw layout spellings onto the merged layouts."""
    return df.withColumn(col, merge_layout(col, mapping))


def filter_below(df: DataFrame, col: str = "fiyat", bound: int = DEFAULT_CLEANING.price_bound) -> DataFrame:
    """Keep rows with `col` below `bound`; rows at or above it (or null) are dropped."""
    return df.filter(F.col(col) < F.lit(bound))


def qualify_category(
    df: DataFrame, col: str = "ilce", parent: str = "il", value: str = DEFAULT_CLEANING.central_district
) -> DataFrame:
    """Rewrite `value` in `col` as '<parent>-<value>', keeping provinces' central districts apart."""
    return df.withColumn(col, qualify_central(col, parent, value))


def group_counts(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key value; aggregated partially on the map side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def attach_group_count(df: DataFrame, key: str = "ilce", counts: DataFrame | None = None) -> DataFrame:
    """Append to each row the number of rows sharing its key; rows with a null key match nothing.

    `counts` is `group_counts(df, key)` as a written table: Spark then knows how
    small it is and broadcasts it, so that rows of a frequent key stay where they are.
    """
    counts = group_counts(df, key) if counts is None else counts
    return df.join(counts, on=key, how="inner").select(*df.columns, "count")


def supported_keys(df: DataFrame, key: str = "ilce", min_count: int = DEFAULT_CLEANING.min_support) -> DataFrame:
    """Key values with at least `min_count` rows, with their counts."""
    return group_counts(df, key).filter(F.col("count") >= F.lit(min_count))


def filter_min_support(
    df: DataFrame, key: str = "ilce", min_count: int = DEFAULT_CLEANING.min_support, keys: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose key value occurs in at least `min_count` rows (a semi-join on the counts).

    `keys` is `supported_keys(df, key, min_count)` as a written table; see `attach_group_count`.
    """
    keys = (supported_keys(df, key, min_count) if keys is None else keys).select(key)
    return df.join(keys, on=key, how="left_semi").select(*df.columns)


def first_steps(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING, keep: Iterable[str] = ()) -> DataFrame:
    """Drop the id, trim the text columns, drop incomplete rows and merge layouts.

    Columns named in `keep` (such as `_id`) are carried along and exempt from
    the null test, so later steps can still tell rows apart.
    """
    keep = tuple(keep)
    df = raw if "_id" in keep else drop_columns(raw, ("_id",))
    df = trim_columns(df)
    df = drop_incomplete(df, keep=keep)
    return merge_room_layouts(df, mapping=config.room_merge)


def row_rules(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING, keep: Iterable[str] = ()) -> DataFrame:
    """Every cleaning rule that looks at one row only, before the price filter.

    Output: the clean columns plus `keep`. The price filter and the district
    support come after, in `clean_listings`.
    """
    keep = tuple(keep)
    df = first_steps(raw, config, keep)
    df = lower_columns(df)
    df = project(df, (*CLEAN_COLUMNS, *keep))
    return qualify_category(df, value=config.central_district)


def clean_listings(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING, keep: Iterable[str] = ()) -> DataFrame:
    """The clean training table: m2, oda, il, ilce, fiyat (plus `keep`), duplicates kept."""
    df = filter_below(row_rules(raw, config, keep), "fiyat", config.price_bound)
    return filter_min_support(df, config.support_key, config.min_support)


def labelled(clean: DataFrame) -> DataFrame:
    """The clean table with its columns renamed by position, price becoming `label`."""
    return rename_positional(project(clean, CLEAN_COLUMNS), LABELLED_COLUMNS)
