"""Exact dedup by progressive refinement: group by length, then by a prefix hash, then by a full hash.

The first two steps need a length and a hash of the text's beginning for each
document. Only documents that still share both with another one have their whole
text normalised and hashed. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import NO_ID, column, document_id, free_name, lower_ascii, stored

PREFIX_CHARS = 200
#: Parts to which the copies of one text are dealt, so that they don't all meet in one task.
PARTS = 64


def normalized_text(df: DataFrame, text_col: str) -> Column:
    """The text under which copies are equal: A-Z in lower case, a missing text empty."""
    return lower_ascii(F.coalesce(column(df, text_col).cast("string"), F.lit("")))


def _per_part(groups: DataFrame) -> DataFrame:
    """Each group once for every part that has rows of it; `parts` lists them."""
    return groups.withColumn("part", F.explode("parts")).drop("parts")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per document: (doc, keep_id, group_size, kept, text_sha256).

    Texts are copies when they are equal after lower-casing A-Z; a missing text equals
    an empty one. Of a group of copies the row with the largest id is kept. `doc` is the
    id. A row without an id comes before all others, and a group that has only such rows
    has no `keep_id`. Rows repeated as a whole are each marked as kept, as no column
    tells them apart. An empty table gives an empty one.

    `text_sha256` is the full hash. It is missing where a length or prefix that no other
    document shares has settled the case without one, unless `hash_all` asks for it.
    """
    text = column(docs, text_col).cast("string")
    start = lower_ascii(F.coalesce(F.left(text, F.lit(PREFIX_CHARS)), F.lit("")))
    doc, part = document_id(docs, id_col).alias("doc"), F.floor(F.rand() * PARTS).cast("int").alias("part")
    outlines = stored(
        docs.select(doc, F.coalesce(F.octet_length(text), F.lit(0)).alias("length"), F.xxhash64(start).alias("prefix"), part), "outlines"
    )
    # Counted before they are grouped again, copies weigh no more than single texts.
    in_part = outlines.groupBy("length", "prefix", "part").agg(F.count("*").alias("n"))
    counts = in_part.groupBy("length", "prefix").agg(F.sum("n").alias("n"), F.collect_set("part").alias("parts"))
    by_length = counts.groupBy("length").agg(F.sum("n").alias("same_length")).where("same_length > 1").select("length")
    by_prefix = counts.join(by_length, "length", "left_semi").where("n > 1").select("length", "prefix", "parts")
    candidates = stored(
        outlines.join(_per_part(by_prefix), ["length", "prefix", "part"], "left_semi").select("doc").distinct(), "candidates"
    )
    hashes = stored(
        docs.select(doc, text.alias("text"))
        .join(candidates, "doc", "left_semi")
        .transform(lambda df: df.select("doc", F.sha2(normalized_text(df, "text"), 256).alias("text_sha256"), part)),
        "text-hashes",
    )
    known = F.nullif(F.col("doc"), F.lit(NO_ID))
    in_part = hashes.groupBy("text_sha256", "part").agg(F.max(known).alias("keep_id"), F.count("*").alias("n"))
    groups = in_part.groupBy("text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_set("part").alias("parts")
    )
    grouped = hashes.join(_per_part(groups), ["text_sha256", "part"]).select("doc", "keep_id", "group_size", "text_sha256")
    if hash_all:
        # An outer join leaves the hash below it, so that no text is shuffled.
        hashed = docs.select(doc, F.sha2(normalized_text(docs, text_col), 256).alias("text_sha256"))
        rest = hashed.join(candidates.withColumn("candidate", F.lit(True)), "doc", "left").where("candidate IS NULL")
    else:
        rest = outlines.join(candidates, "doc", "left_anti").withColumn("text_sha256", F.lit(None).cast("string"))
    single = rest.select("doc", known.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return grouped.union(single).select(
        known.alias("doc"), "keep_id", "group_size", known.eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text a row with a larger id repeats. Ids should be unique."""
    doc = free_name(docs, "doc")
    dropped = exact_copies(docs, id_col, text_col).where("not kept").select(F.col("doc").alias(doc)).distinct()
    return docs.withColumn(doc, document_id(docs, id_col)).join(dropped, doc, "left_anti").drop(doc)
