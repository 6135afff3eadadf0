"""MinHash groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from emlak.llm import minhash


def brute_force(texts, size, percent):
    """(number of shingles, smallest reachable document) of each text, all pairs compared."""
    sets = []
    for text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: originals with near copies from close to too far, copies in other case, short and missing texts."""
    rng = random.Random(5)
    out = [None, "", " \t\n", "one", "One", "one two", "two one", "É one two", "é one two", "w " * 50_000]
    for size in (12, 40, 150, 400):
        for _ in range(6):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)]
            out += [edited(words, rng, rng.randrange(1 + size // 15)) for _ in range(9)] + [" ".join(words).upper()]
    return out


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], "doc_id long, text string, key string, doc int")
    rows = minhash.near_duplicate_groups(docs, shingle_words=size, percent=percent).collect()
    assert {r.doc: (r.n_shingles, r.component) for r in rows} == brute_force(texts, size, percent)


def test_a_large_group_around_one_original_is_split_and_joined(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART", 16)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    made = [edited(words, rng, 6) for _ in range(300)]  # each near the original, few near each other
    made.insert(170, " ".join(words))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc: r.component for r in minhash.near_duplicate_groups(docs, shingle_words=3, percent=85).collect()}
    want = {i: c for i, (_, c) in brute_force(made, 3, 85).items()}
    assert got == want and len(set(want.values())) < 150


def test_all_pairs_of_different_groups_in_a_large_bucket_are_verified(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART", 4)
    # One group of 12 and 28 members by themselves, all with equal signatures. Each has a near partner 20 places on.
    sets = {bytes([i]): np.arange(100, dtype="<u8") + 1000 * (i % 20) + i // 20 for i in range(40)}
    groups = spark.createDataFrame([(k, max(k[0], 11)) for k in sets], "key binary, component long")
    members = spark.createDataFrame([(7, k) for k in sets], "bucket long, key binary")
    rows = minhash._between_groups(members, groups).toPandas()
    rows = rows.sort_values([*minhash._BLOCK, "key", "asks"], ignore_index=True)
    assert rows.groupby(list(minhash._BLOCK)).ngroups > 10
    more = {"sketch": [bytes(144)] * len(rows), "buckets": [[7] * minhash.BANDS] * len(rows), "shingles": [sets[k].tobytes() for k in rows["key"]]}
    join = minhash._whole_groups(minhash._join_groups(0.73, 85), minhash._BLOCK)
    links = [pair for batch in join(iter(pa.RecordBatch.from_pandas(rows.assign(**more)).slice(i, 7) for i in range(0, len(rows), 7))) for pair in zip(*batch.to_pydict().values())]
    assert sorted(tuple(sorted(k[0] for k in pair)) for pair in links) == [(i, i + 20) for i in range(20)]


def test_dropping_keeps_one_document_a_group(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "one", 1)], "doc_id long, text string, doc int")
    out = minhash.drop_near_duplicates(docs, shingle_words=3, percent=85)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == sorted({c for _, c in brute_force(texts, 3, 85).values()})
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0
