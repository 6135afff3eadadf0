"""The corpus operators as queries over a folder of tables, each f(spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emlak.llm import (
    alignment,
    exact_dedup,
    line_dedup,
    lm_scoring,
    minhash,
    mixing,
    neighbours,
    packing,
    prefix_trie,
    pseudonyms,
    simhash,
    token_counts,
    toxicity,
)
from emlak.llm.common import stored
from emlak.sources.tables import read_table

TOKEN_LIMIT = 512

#: The session setting that holds the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.emlak.pseudonym.secret"  # Spark hides settings named so


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document already holds, and a hash of the rest."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    left = line_dedup.apply_line_bitmaps(docs, line_dedup.line_bitmaps(docs), "lines")
    kept = F.coalesce("lines.text", F.lit(""))
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the words that a mix of all sources at weights 5, 2, 1 takes from it."""
    # Counted before the join with the mix, so that no text has to move for it.
    size = mixing.count_words(F.col("text")).alias("size")
    docs = _documents(spark, base_dir).select("doc_id", "text", "source", size)
    return mixing.with_mix(docs, "mix").select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.size("mix.shards")).alias("taken"), "source"
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of 1024 tokens."""
    pieces = packing.pack_documents(_documents(spark, base_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its SimHash and the smallest document it is linked to by near-equal fingerprints."""
    groups = simhash.near_duplicate_groups(_documents(spark, base_dir))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("doc").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than TOKEN_LIMIT tokens."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    return token_counts.with_token_counts(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the copy of its text that stays, the number of copies and a hash of the text."""
    copies = exact_dedup.exact_copies(_documents(spark, base_dir), hash_all=True)
    return copies.withColumnRenamed("doc", "doc_id")


def _taught(id_col: str = "doc_id") -> Column:
    """Labelled rows that models may learn from; the other third is kept for checking them."""
    return F.crc32(F.col(id_col).cast("string")) % 3 != 1


def target_resemblance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much more it resembles documents marked as good than the corpus as a whole."""
    good = read_table(spark, base_dir, "labels").where((F.col("quality") == 1) & _taught())
    # Stored, its size is known: Spark broadcasts it where it is small, and otherwise shuffles.
    marked = stored(good.select("doc_id", F.lit(True).alias("good")).distinct(), "good-documents")
    docs = _documents(spark, base_dir).select("doc_id", "text")
    return lm_scoring.document_losses(docs, lm_scoring.train(docs.join(marked, "doc_id", "left"), F.col("good")))


def pseudonymized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal numbers, addresses and dates replaced; needs a key in PSEUDONYM_KEY."""
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        raise ValueError(f"set {PSEUDONYM_KEY} to a secret key: whoever knows it can undo the pseudonyms")
    docs = _documents(spark, base_dir).select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, key, "new").select("doc_id", "new.text", "new.n_replaced")


def toxicity_model(docs: DataFrame, spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model that the labels teach, two thirds of them."""
    return toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(_taught()))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, and whether its label was kept from the model."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(docs, spark, base_dir))
    return docs.select("doc_id", (~_taught()).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how its tokens by two tokenizers lie over each other, and a hash of the groups that end together."""
    found = alignment.align_tokenizers(_documents(spark, base_dir), groups=lambda text: F.when(text != "", F.sha2(text, 256)).otherwise(""))
    return found.withColumnRenamed("groups", "groups_sha256")


def shared_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of documents that share 85% of their three-word shingles, and whether it stays."""
    groups = minhash.near_duplicate_groups(_documents(spark, base_dir), shingle_words=3, percent=85)
    return groups.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("doc").eqNullSafe(F.col("component")).alias("kept"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per distinct beginning of conversations: how many share it, what lies below it and what sharing saves."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    ends = F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(prefix_trie.member_hashes(trie.members), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), ends
    )
