"""Token counts, packing and mixing: exact round trips and sums on small rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emlak.llm import mixing, packing, token_counts
from emlak.llm.pieces import _tokenizer, tokenizer_json

#: Made up for the test: odd white space, signs, special strings, other scripts, missing and empty texts.
TEXTS = [
    None, "", " ", "  two  spaces ", "It's \n here.\n\nNew\ttab", "a<|endoftext|> b", "naïve été ÀÉ 東京 🙂 don't", "x y  z",
    "one, two; three... 3.14 ²x _u_ é", "word " * 3000,
]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], "x") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")


def _ids(text):
    return _tokenizer(tokenizer_json()).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizers(docs):
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs).collect()}
    assert got == {i: len(_ids(t)) for i, t in enumerate(TEXTS * 3)}


def test_packed_pieces_give_every_document_back(docs):
    rows = packing.pack_documents(docs, part_bytes=9000, window=64, least_piece=8).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(tokens[r.doc_id])
        tokens[r.doc_id] += np.frombuffer(r.ids, dtype="<u4").tolist()
    assert tokens == {i: [*_ids(t), 0] for i, t in enumerate(TEXTS * 3)}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(sequences[r.sequence_id])
        sequences[r.sequence_id].append(r.length)
    assert all(sum(s).bit_count() == 1 and sum(s) <= 64 for s in sequences.values())


def test_round_robin_gives_each_window_its_shares():
    given = np.zeros(3)
    for queue, n in packing.round_robin([60_000, 30_000, 10_000], [0.6, 0.3, 0.1], [0, 0, 0]):
        given[queue] += n
        if 5000 < given.sum() < 90_000:
            assert np.abs(given - given.sum() * np.array([0.6, 0.3, 0.1])).max() <= 1024
    assert given.tolist() == [60_000, 30_000, 10_000]


def test_every_window_holds_every_source():
    shares = [0.01, *[0.0495] * 20]
    windows, at = np.zeros((100, 21)), 0
    for queue, n in packing.round_robin([100_000] * 21, shares, [0] * 21):
        if at + n > 100 * 1024:
            break
        assert at // 1024 == (at + n - 1) // 1024
        windows[at // 1024, queue] += n
        at += n
    assert at == 100 * 1024 and np.abs(windows - 1024 * np.array(shares)).max() < 2


def test_targets_share_out_what_small_sources_cannot_take():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert mixing.targets([10, 1000, 0], [5, 2, 1]) == [30, 980, 0]


def test_the_tree_deals_every_block_once():
    quotas, shards = [7, 0, 130, 41], 9
    ranges = [mixing.shard_quotas(quotas, shards, s) for s in range(shards)]
    for source, quota in enumerate(quotas):
        assert [i for r in ranges for i in range(r[source][0], sum(r[source]))] == list(range(quota))
    sizes = [sum(n for _, n in r) for r in ranges]
    assert max(sizes) - min(sizes) <= 2


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    rows = spark.range(900).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 13).cast("int")).alias("text"),
        F.when(F.col("id") % 10 > 2, "a").when(F.col("id") % 10 > 0, "b").alias("source"), F.lit(1).alias("shard"),
    )
    mixed = mixing.mix_sources(rows, shard_words=500)
    assert mixed.columns == rows.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("n")).collect()}
    target = {r.source: r.t for r in mixing.with_mix(rows, "m").groupBy("source").agg(F.first("m.target").alias("t")).collect()}
    assert all(abs(taken[s] - target[s]) <= 13 for s in ("a", "b", None))
    again = mixing.mix_sources(rows.repartition(3), shard_words=500)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in mixed.collect())


def test_a_small_source_meets_its_target():
    rng = np.random.default_rng(6)
    for _ in range(50):
        words = rng.integers(1, 400, 30)
        size, target = int(words.sum()), float(words.sum() * rng.uniform(0.1, 2.9))
        blocks = pd.DataFrame({"source_key": "s", "block": range(30), "words": words})
        copies = mixing._choose_blocks({"s": (size, target)}, 1)(blocks)["copies"].to_numpy()
        assert abs((copies * words).sum() - target) <= 0.01 * size and copies.max() <= 3


def test_empty_tables_give_empty_results(docs):
    assert packing.pack_documents(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
