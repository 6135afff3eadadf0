"""LM scoring: how much more a text resembles target documents than the corpus as a whole.

Two bigram models are trained over one vocabulary: one on target documents, one on all.
A text's score is its mean loss per word under the background model minus that under the
target model (Moore and Lewis, 2010): the higher, the closer to the target. A word's loss
depends on the word before it, and falls back to the word alone where the pair is new:

    P(w | v) = (count(v w) + PRIOR * P(w)) / (count(v) + PRIOR)

The background's counts are scaled to the size of the target documents, so that both
models trust their counts alike.

The logarithm of this splits into a value for each word and one for each known pair, so
a text's loss is a sum over its words and pairs. The vocabulary grows with the corpus and
is a distributed table. The commonest entries, a fixed number of them, are known to every
task, as is a bitmap of fixed size that tells most unknown pairs from known ones. What
is left meets the table in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, stored
from emlak.llm.pieces import text_blocks

#: Words and pairs seen less often than this in all documents are unknown to both models.
LEAST_COUNT = 3
#: Added to a word's count, so that unknown words have a loss too.
SMOOTHING = 0.1
#: How many words after v a model must have seen to trust them as much as words alone.
PRIOR = 10.0
#: At most so many words and pairs are known to every task.
COMMON = 1_000_000
#: The bitmap has 2 ** BITMAP_BITS places. If it fills up, more pairs go to the join.
BITMAP_BITS = 27
#: Bytes of text counted together. Terms are looked up in smaller blocks, as a task then holds the known ones too.
BLOCK_BYTES, LOOK_UP_BYTES = 2_000_000, 500_000

MODELS = ("background", "target")
#: Keys of the word before and after each text, and of the number of all words.
EDGE, TOTAL = 0, 2
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH, _WORD = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFE)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts and their pairs: (number of the text, 64-bit key, words of each text).

    A word's key is even, a pair's odd. A pair has 31 bits in common with its second word. Each
    text that has words begins and ends with EDGE, which counts as a word only in pairs.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owner, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    filled = pc.not_equal(words, "")
    owner, coded = owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], dtype=np.uint64)
    word = distinct[coded.indices.to_numpy()] & ~np.uint64(1) if len(distinct) else np.empty(0, np.uint64)
    n = np.bincount(owner, minlength=len(texts))

    # With an edge behind every text, each word has one before it and one after it.
    ends = np.cumsum(n)[n > 0]
    after = np.insert(word, ends, EDGE)
    before = np.concatenate([[np.uint64(EDGE)], after[:-1]]) if len(after) else after
    mixed = (before ^ (before >> np.uint64(29))) * _MIX + after
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    pair = (mixed & _HIGH) | (after & _WORD) | np.uint64(1)
    return np.concatenate([owner, np.insert(owner, ends, np.flatnonzero(n))]), np.concatenate([word, pair]).view(np.int64), n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each block with their numbers in all texts and in target texts."""
    for block in text_blocks(batches, BLOCK_BYTES):
        owner, keys, n = terms(block.column("text"))
        is_target = block.column("target").to_numpy(zero_copy_only=False)
        found, at = np.unique(keys, return_inverse=True)
        background, target = np.bincount(at, minlength=len(found)), np.bincount(at[is_target[owner]], minlength=len(found))
        sides = [(c, np.array([(n[rows] > 0).sum(), n[rows].sum()])) for c, rows in ((background, slice(None)), (target, is_target))]
        columns = [np.concatenate([found, [EDGE, TOTAL]]), *(np.concatenate([c, more]).astype(np.int64) for c, more in sides)]
        for start in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[start : start + 100_000]) for c in columns], names=["term", "background", "target"])


class Known(NamedTuple):
    """What every task knows: the commonest terms in order with their values, and the bitmap of all others."""

    term: bytes
    background: bytes
    target: bytes
    bitmap: bytes


class LanguageModels(NamedTuple):
    """Both models as values to add up: (term, background, target) of the vocabulary, the commonest ones apart.

    A text's loss is `per_text`, plus `per_word` for each word, plus the values of its terms.
    """

    known: Known
    others: DataFrame
    per_text: tuple[float, float]
    per_word: float


def train(docs: DataFrame, target: Column, text_col: str = "text", common: int = COMMON, least: int = LEAST_COUNT) -> LanguageModels:
    """Count all documents for the background model and those where `target` is true for the target model."""
    counts = (
        docs.select(column(docs, text_col).cast("string").alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
        .mapInArrow(_count, "term long, background long, target long")
        .groupBy("term")
        .agg(F.sum("background").alias("background"), F.sum("target").alias("target"))
        .where((F.col("background") >= least) | F.col("term").isin(EDGE, TOTAL))
    )
    counts = stored(counts, "terms")
    fixed = {r.term: r for r in counts.where(F.col("term").isin(EDGE, TOTAL)).collect()}
    vocabulary = counts.where(~F.col("term").isin(EDGE, TOTAL))
    words, pairs = vocabulary.where("term % 2 = 0"), vocabulary.where("term % 2 != 0")
    texts, size = (tuple(fixed[k][1:]) if k in fixed else (0, 0) for k in (EDGE, TOTAL))
    total = size[1] + texts[1]
    scale = dict(zip(MODELS, (total / max(size[0] + texts[0], 1), 1.0), strict=True))
    mass = total + SMOOTHING * (words.count() + 2)  # with the edge and all unknown words
    unknown = SMOOTHING / mass

    # What a word costs alone and saves as the word before, beside an unknown one.
    alone = {m: (F.col(m) * s + SMOOTHING) / mass for m, s in scale.items()}
    as_word = {m: F.log(unknown / alone[m]) + F.log(1 + F.col(m) * s / PRIOR) for m, s in scale.items()}
    edges = {m: (n * scale[m], (n * scale[m] + SMOOTHING) / mass) for m, n in zip(MODELS, texts, strict=True)}
    per_text = tuple(math.log((1 + n / PRIOR) / chance) for n, chance in edges.values())

    # A pair is measured against its second word alone.
    second = F.col("term").bitwiseAND(F.lit(int(_WORD))).alias("word")
    chances = words.groupBy(second).agg(*(F.max(x).alias(f"{m}_alone") for m, x in alone.items()))
    edge = docs.sparkSession.createDataFrame([(EDGE, *(chance for _, chance in edges.values()))], "word long, background_alone double, target_alone double")
    as_pair = {m: -F.log(1 + F.col(m) * s / (PRIOR * F.col(f"{m}_alone"))) for m, s in scale.items()}
    measured = pairs.select("*", second).join(chances.union(edge), "word")

    table = stored(
        words.select("term", F.col("background").alias("n"), *(x.cast("float").alias(m) for m, x in as_word.items()))
        .union(measured.select("term", F.col("background").alias("n"), *(x.cast("float").alias(m) for m, x in as_pair.items()))),
        "term-values",
    )
    enough = F.col("n") >= _least_common(table, common)
    top, others = table.where(enough).toArrow().sort_by("term"), table.where(~enough).drop("n")
    place = F.shiftrightunsigned("term", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    bits = others.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    bitmap[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    known = Known(*(top[c].to_numpy().tobytes() for c in ("term", *MODELS)), bitmap.tobytes())
    return LanguageModels(known, others, per_text, -math.log(unknown))


def _least_common(table: DataFrame, common: int) -> int:
    """The count from which terms are so few that every task can know them."""
    least, total = 2**63 - 1, 0
    for n, terms_ in sorted(((r.n, r.terms) for r in table.groupBy("n").agg(F.count("*").alias("terms")).collect()), reverse=True):
        total += terms_
        if total > common:
            break
        least = n
    return least


def _arrays(known: Known) -> tuple[np.ndarray, ...]:
    """Views of the values, which are not copied."""
    kinds = (np.int64, np.float32, np.float32, np.uint64)
    return tuple(np.frombuffer(b, kind) for b, kind in zip(known, kinds, strict=True))


_FOUND = "row long, doc_id long, n_tokens long, background double, target double, others array<struct<term: long, times: long>>"


def _look_up(known: Broadcast[Known]):
    """Each text's summed values of known terms, and its terms that the table may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, *values, bitmap = _arrays(known.value)
        row = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches, LOOK_UP_BYTES):
            owner, keys, n = terms(block.column("text"))
            order = np.argsort(keys)  # terms in order find their places sooner
            owner, keys = owner[order], keys[order]
            at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
            hit = table[at] == keys if len(table) else np.zeros(len(keys), dtype=bool)
            sums = [np.bincount(owner[hit], weights=v[at[hit]], minlength=len(n)).astype(float) for v in values]
            owner, keys = owner[~hit], keys[~hit]
            place = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            maybe = (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            owner, keys = owner[maybe], keys[maybe]
            order = np.lexsort([keys, owner])
            owner, keys = owner[order], keys[order]
            new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])])[: len(keys)])
            times = np.diff(np.append(new, len(keys)))
            starts = np.searchsorted(owner[new], np.arange(len(n) + 1)).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays([pa.array(keys[new]), pa.array(times)], names=["term", "times"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(n))), block.column("doc_id"), pa.array(n), *map(pa.array, sums), others],
                names=["row", "doc_id", "n_tokens", "background", "target", "others"],
            )
            row += len(n)

    return run


def document_losses(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: (doc_id, n_tokens, background_loss, target_loss, score).

    Tokens are words. Losses are means over the words and the text's end; `score` is
    background_loss - target_loss. A missing or empty text has no tokens, losses of 0 and so
    a score of 0. An empty table gives an empty one.
    """
    texts = docs.select(column(docs, id_col).cast("long").alias("doc_id"), column(docs, text_col).cast("string").alias("text"))
    # Sent by itself, a worker holds it once; as part of the function it would hold the function's bytes too.
    known = docs.sparkSession.sparkContext.broadcast(models.known)
    found = stored(texts.mapInArrow(_look_up(known), _FOUND), "losses")
    known.unpersist()
    more = (
        found.select("row", F.inline("others"))
        .join(models.others.withColumnsRenamed({"background": "b", "target": "t"}), "term")
        .groupBy("row")
        .agg(F.sum(F.col("b") * F.col("times")).alias("more_background"), F.sum(F.col("t") * F.col("times")).alias("more_target"))
    )
    n = F.col("n_tokens")
    losses = {
        m: F.when(n > 0, (F.lit(text) + n * F.lit(models.per_word) + F.col(m) + F.coalesce(f"more_{m}", F.lit(0.0))) / (n + 1)).otherwise(0.0)
        for m, text in zip(MODELS, models.per_text, strict=True)
    }
    return (
        found.join(more, "row", "left")
        .select("doc_id", "n_tokens", *(x.alias(f"{m}_loss") for m, x in losses.items()))
        .withColumn("score", F.col("background_loss") - F.col("target_loss"))
    )
