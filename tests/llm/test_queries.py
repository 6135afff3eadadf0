"""The corpus queries as they are run, column by column against plain Python, on tables that include odd rows."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import xxhash

from emlak.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}


def test_fingerprints_and_groups(spark, tables):
    base, texts = tables
    prints = {}
    for doc, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {doc: doc for doc in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, base).collect()}
    assert got == {doc: (f"{p:016x}", label[doc]) for doc, p in prints.items()}


def test_repeated_lines(spark, tables):
    base, texts = tables
    strip = "".join(map(chr, [0x20, *range(9, 14)]))
    first: dict[str, int] = {}
    lines = {doc: (text or "").split("\n") for doc, text in texts.items()}
    keys = {doc: [x.strip(strip).translate(LOWER) for x in ls] for doc, ls in lines.items()}
    for doc in sorted(lines):
        for k in keys[doc]:
            first.setdefault(k, doc)
    want = {}
    for doc, ls in lines.items():
        kept = [x for x, k in zip(ls, keys[doc], strict=True) if len(k) < 10 or first[k] == doc]
        want[doc] = (len(ls), len(ls) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_lines(spark, base).collect()} == want


def test_source_mix(spark, tables):
    base, texts = tables
    rows = queries.source_mix(spark, base).collect()
    assert {r.doc_id: r.size for r in rows} == {doc: len(WORD.findall(text or "")) for doc, text in texts.items()}
    for source in {r.source for r in rows}:
        of = [r for r in rows if r.source == source]
        assert {r.source_size for r in of} == {sum(r.size for r in of)} and all(r.taken <= 3 * r.size for r in of)
        assert abs(sum(r.taken for r in of) - of[0].target) <= max(5, 0.02 * of[0].target), source


def test_exact_duplicates(spark, tables):
    base, texts = tables
    hashes = {doc: hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest() for doc, text in texts.items()}
    groups: dict[str, list[int]] = {}
    for doc, digest in hashes.items():
        groups.setdefault(digest, []).append(doc)
    want = sorted((doc, max(groups[h]), len(groups[h]), doc == max(groups[h]), h) for doc, h in hashes.items())
    rows = queries.exact_duplicates(spark, base)
    assert rows.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, rows.collect())) == want
