"""Mixing sources to target weights: choose whole blocks of documents and deal them to output shards.

The documents of each source fall into blocks by hash. A source's target says how
many of its blocks the mix takes, and how often. A splitting tree then deals these
exact quotas to the output shards: at every node the blocks of all sources on hand
are divided between the two halves of the shards by a multivariate hypergeometric
draw, as if all blocks had been shuffled and dealt like cards. Each node seeds its
own draw, so every shard works out its path from the root by itself. A shard's quota
is a range of its source's permuted blocks, ranges of different shards are disjoint,
and rows are shuffled within their shard only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emlak.llm.common import WORD, column, content_key, document_id, free_name, stored

WEIGHTS = (5.0, 2.0, 1.0)
#: A source can be repeated so many times at most.
MOST_REPEATS = 3
#: Blocks that a source's documents fall into: its target is met to about one block.
BLOCKS = 16_384
SHARD_WORDS = 4_000_000
SEED = 42


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float], share: float = 1.0, most: float = MOST_REPEATS) -> list[float]:
    """Divide `share` of all sizes by weight, no source above `most` times its size.

    What a source can't take is divided again by weight among the others.
    """
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    out, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    rest = share * sizes.sum()
    while open_.any():
        fair = rest * weights / weights[open_].sum()
        full = open_ & (fair > most * sizes)
        if not full.any():
            out[open_] = fair[open_]
            break
        out[full] = most * sizes[full]
        rest -= out[full].sum()
        open_ &= ~full
    return out.tolist()


def _source_key(source: Column) -> Column:
    """A join key that is never null: sources by name, then the rows without one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


#: Exchanges of a block in the mix for one outside it that may bring a source nearer to its target.
EXCHANGES = 20


def _exchange(words: np.ndarray, copies: np.ndarray, rest: float) -> None:
    """Add, take out or exchange single copies of blocks, as long as that comes nearer to `rest` words more."""
    order = np.argsort(words, kind="stable")
    for _ in range(EXCHANGES):
        inside, outside = order[copies[order] > 0], order[copies[order] < MOST_REPEATS]
        # Exchanging with nothing puts a block in or leaves it out.
        leaving, entering = np.append(0, words[inside]), np.append(0, words[outside])
        at = np.searchsorted(entering, leaving + rest)
        near = np.stack([np.clip(at - 1, 0, len(entering) - 1), np.clip(at, 0, len(entering) - 1)])
        error = np.abs(leaving + rest - entering[near])
        side, best = np.unravel_index(int(np.argmin(error)), error.shape)
        if error[side, best] >= abs(rest):
            return
        other = int(near[side, best])
        rest += float(leaving[best] - entering[other])
        if best:
            copies[inside[best - 1]] -= 1
        if other:
            copies[outside[other - 1]] += 1


def _choose_blocks(target_of: dict[str, tuple[float, float]], seed: int):
    """How often the mix takes each block of one source."""

    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        size, target = target_of[blocks["source_key"].iat[0]]
        whole = int(target // size) if size else 0
        rest, extra = target - whole * size, np.zeros(len(blocks), dtype=np.int64)
        words = blocks["words"].to_numpy()
        for i in np.random.default_rng(seed).permutation(len(blocks)).tolist():
            if words[i] <= rest:
                extra[i] = 1
                rest -= words[i]
        # Blocks without words fit even a full target; they are repeated no more often than others.
        copies = np.minimum(whole + extra, MOST_REPEATS)
        _exchange(words, copies, rest)
        return blocks[["source_key", "block"]].assign(copies=copies)

    return run


def shard_quotas(quotas: Sequence[int], shards: int, shard: int, seed: int = SEED) -> list[tuple[int, int]]:
    """The shard's range (first, count) of each source's blocks, found by walking down the splitting tree."""
    have, first = np.asarray(quotas, dtype=np.int64), np.zeros(len(quotas), dtype=np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(have.sum())
        taken = total * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(have, taken, method="marginals") if total else have
        if shard < middle:
            have, high = left, middle
        else:
            have, first, low = have - left, first + left, middle
    return list(zip(first.tolist(), have.tolist(), strict=True))


def _deal(keys: list[str], quotas: list[int], shards: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                rows = [(k, shard, a, a + n - 1) for k, (a, n) in zip(keys, shard_quotas(quotas, shards, shard, seed), strict=True) if n]
                yield pd.DataFrame(rows, columns=["source_key", "shard", "first", "last"])

    return run


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    blocks: int = BLOCKS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """The output shards of each block of documents: (source_key, block, source_size, target, shards).

    Sizes are numbers of words. Sources, in the order of their names' code points and
    rows without a source last, take the given weights in turn. Their targets add up to
    the size of all documents; none exceeds MOST_REPEATS times its source's size. A shard
    listed twice takes the block twice. Only one number per source passes through the
    driver.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            _source_key(column(docs, source_col).cast("string")).alias("source_key"),
            document_block(docs, id_col, text_col, blocks, seed).alias("block"),
            count_words(column(docs, text_col)).alias("words"),
        )
        .groupBy("source_key", "block")
        .agg(F.sum("words").alias("words")),
        "blocks",
    )
    sources = [(r.source_key, r.words) for r in sized.groupBy("source_key").agg(F.sum("words").alias("words")).collect()]
    sources.sort(key=lambda s: (s[0] == "", s[0]))  # Python compares texts by code point
    sizes = [words for _, words in sources]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    target_of = {k: (size, target) for (k, size), target in zip(sources, goal, strict=True)}

    chosen = stored(
        sized.groupBy("source_key").applyInPandas(_choose_blocks(target_of, seed), "source_key string, block int, copies long"),
        "chosen-blocks",
    )
    quota_of = {r.source_key: r.n for r in chosen.groupBy("source_key").agg(F.sum("copies").alias("n")).collect()}
    keys = [k for k, _ in sources]
    shards = max(1, round(sum(sizes) / shard_words))
    dealt = (
        spark.range(shards)
        .mapInPandas(_deal(keys, [quota_of[k] for k in keys], shards, seed), "source_key string, shard long, first long, last long")
        .select("source_key", "shard", F.explode(F.sequence("first", "last")).alias("place"))
    )
    permuted = Window.partitionBy("source_key").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block", "copy")
    taken = (
        chosen.where("copies > 0")
        .select("source_key", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("source_key", "block", (F.row_number().over(permuted) - 1).cast("long").alias("place"))
        .join(dealt, ["source_key", "place"])
        .groupBy("source_key", "block")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    totals = spark.createDataFrame(
        [(k, int(size), float(target)) for k, (size, target) in target_of.items()], "source_key string, source_size long, target double"
    )
    return stored(
        chosen.join(taken, ["source_key", "block"], "left")
        .join(totals, "source_key")
        .select("source_key", "block", "source_size", "target", F.coalesce("shards", F.array().cast("array<long>")).alias("shards")),
        "mix",
    )


def document_block(docs: DataFrame, id_col: str, text_col: str, blocks: int, seed: int) -> Column:
    """The block that a document falls into."""
    return F.pmod(F.xxhash64(document_id(docs, id_col), content_key(docs, text_col), F.lit(seed)), F.lit(blocks)).cast("int")


def with_mix(docs: DataFrame, out: str, weights: Sequence[float] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", blocks: int = BLOCKS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """`docs` with a column `out`: struct(source_size, target, shards) of each document; see `plan_mix`."""
    plan = plan_mix(docs, weights, id_col, text_col, source_col, blocks, shard_words, seed)
    key, block = (free_name(docs, f"{out}_{c}") for c in ("source", "block"))
    plan = plan.select(
        F.col("source_key").alias(key), F.col("block").alias(block), F.struct("source_size", "target", "shards").alias(out)
    )
    return (
        docs.withColumns(
            {key: _source_key(column(docs, source_col).cast("string")), block: document_block(docs, id_col, text_col, blocks, seed)}
        )
        .join(plan, [key, block], "left")
        .drop(key, block)
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", blocks: int = BLOCKS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """The mix itself: the columns of `docs`, each row as often as the mix takes it, shuffled within its shard.

    Reruns over the same rows take the same rows. A table without words gives an empty mix.
    """
    mix, shard, copy = (free_name(docs, c) for c in ("mix", "shard", "copy"))
    taken = with_mix(docs, mix, weights, id_col, text_col, source_col, blocks, shard_words, seed)
    dealt = taken.select(*(column(taken, c) for c in docs.columns), F.posexplode(F.col(mix)["shards"]).alias(copy, shard))
    order = F.xxhash64(document_id(dealt, id_col), content_key(dealt, text_col), F.col(copy), F.lit(seed + 1))
    return dealt.repartition(shard).sortWithinPartitions(shard, order).drop(shard, copy)
