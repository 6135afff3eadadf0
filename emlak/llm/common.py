"""Helpers shared by the corpus operators: unused column names, document keys and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.sources.tables import work_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Stands for a missing document id, so that rows without one can be joined and sorted (last).
NO_ID = 2**63 - 1

#: A word: a run without the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, stem: str) -> str:
    """A column name based on `stem` that `df` doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem


def column(df: DataFrame, name: str) -> Column:
    """The column called exactly `name`, dots and spaces included."""
    return df[f"`{name}`"]


def document_id(df: DataFrame, id_col: str) -> Column:
    """The document's id as a long, with NO_ID for a missing one."""
    return F.coalesce(column(df, id_col).cast("long"), F.lit(NO_ID))


def content_key(df: DataFrame, text_col: str) -> Column:
    """Tells apart rows that share an id but not a text; with the id it names a document."""
    return F.xxhash64(column(df, text_col))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else; `lower` does it faster where every character is ASCII."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a new folder of the session's shared work folder and read back.

    Later steps then read files that survive a lost executor, and Spark knows
    their size when it plans joins.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_root(spark)}/emlak/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
