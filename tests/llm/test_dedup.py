"""Line, exact and near dedup against brute force, on small rows that include odd ones."""

from __future__ import annotations

import hashlib

import pytest

from emlak.llm import exact_dedup, line_dedup, simhash
from emlak.llm.components import connected_components

DOCS = "doc_id long, text string, source string, keep string, doc string, content string"
LONG = "a line that many documents hold"
#: Made up for the test: missing and empty texts, repeated rows and ids, a shared line, a long text.
TEXTS = [
    (1, f"{LONG}\nonly here\n{LONG}"), (2, f"  {LONG.upper()}\t\nshort\nshort"), (3, "short"), (4, None), (5, ""), (5, ""),
    (6, f"x\n{LONG}\ny"), (7, "ÀÉ " * 9), (8, "àé " * 9), (9, "word " * 30_000 + f"\n{LONG}"), (6, "another text of six\nshort"), (None, LONG),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, None, "k", "d", "c") for i, t in TEXTS], DOCS)


def test_repeated_lines_stay_in_the_first_document_only(spark, docs):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        out = line_dedup.drop_repeated_lines(docs)
        assert out.columns == docs.columns
        got = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in out.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        want.append((i is None, i or 0, "\n".join(x for x in lines if x.strip().lower() != LONG or i == 1)))
    assert got == sorted(want)


def test_a_line_in_every_document_spreads_over_partitions(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", f"'{LONG}' AS text").repartition(7)
    left = line_dedup.drop_repeated_lines(rows).where("text != ''").collect()
    assert [r.doc_id for r in left] == [0]


def test_exact_copies_keep_the_largest_id(docs):
    got = {(r.doc, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    groups: dict[str, list] = {}
    for i, text in TEXTS:
        groups.setdefault((text or "").translate({c: c + 32 for c in range(65, 91)}), []).append(i)
    assert got == {
        (i, max((x for x in g if x is not None), default=None), len(g), i == max((x for x in g if x is not None), default=None))
        for g in groups.values() for i in g
    }
    hashes = [r.text_sha256 for r in exact_dedup.exact_copies(docs).where("doc = 4").collect()]
    assert hashes == [hashlib.sha256(b"").hexdigest()]


def test_every_row_gets_its_hash_when_asked(docs):
    """Rows that share an id or have none included."""
    got = [(r.doc, r.text_sha256) for r in exact_dedup.exact_copies(docs, hash_all=True).collect()]
    lower = {c: c + 32 for c in range(65, 91)}
    want = [(i, hashlib.sha256((text or "").translate(lower).encode()).hexdigest()) for i, text in TEXTS]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_copies_of_one_text_meet_in_many_parts(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "'Copied Text' AS text").repartition(7)
    got = exact_dedup.exact_copies(rows).groupBy("keep_id", "group_size", "kept").count().collect()
    assert {tuple(r) for r in got} == {(2999, 3000, False, 2999), (2999, 3000, True, 1)}


def test_links_and_components_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(16, rng.integers(0, 5), replace=False))) for _ in range(400)]
    prints = sorted({int(centres[i % 12] ^ f) for i, f in enumerate(flips)})  # long lists and short ones
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes)).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        new = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == label:
            break
        label = new
    assert {i: got.get(i, i) for i in range(len(prints))} == dict(enumerate(label))


def test_near_duplicates_keep_one_document_of_each_group(docs):
    out = simhash.drop_near_duplicates(docs)
    assert out.columns == docs.columns
    ids = [r.doc_id for r in out.collect()]
    assert ids.count(5) == 0 and 4 in ids  # missing and empty texts are one group
    assert simhash.fingerprint(b" \t") == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert exact_dedup.exact_copies(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
