"""Tokens of two vocabularies over the same bytes, against a plain comparison of byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from emlak.llm import alignment
from emlak.llm.pieces import _byte_signs

#: Made up for the test: special strings, odd white space, other scripts, a text that B doesn't give back.
TEXTS = [
    "It's a test of alignment, nothing more", None, "", " ", "  two  spaces \n", "a<|endoftext|> b <s> <0x41>", "東京 naïve 🙂é don't",
    "odd ▁ sign", "x" * 300 + " ab" * 400, "It's a test of alignment, nothing more", "line\nline   tab\there ", "\x00 zero",
]


def brute_force(texts):
    """The alignment of whole texts, link by link."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = {c: i for i, c in enumerate(_byte_signs())}
    rows, counts = [], Counter()
    for text in texts:
        text = text or ""
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text)
        a_parts = [bytes(signs[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            rows.append(((0, 0, 0, 0, 0), [], ""))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_parts]).tolist(), np.cumsum([len(x) for x in b_parts]).tolist()
        a_spans, b_spans = list(zip([0, *a_ends], a_ends)), list(zip([0, *b_ends], b_ends))
        links = [(i, j) for i, (s, e) in zip(a_ids, a_spans) for j, (t, f) in zip(b_ids, b_spans) if s < f and t < e]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [([i for i, e in zip(a_ids, a_ends) if s < e <= c], [j for j, e in zip(b_ids, b_ends) if s < e <= c]) for s, c in zip([0, *cuts], cuts)]
        spelled = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append(((len(a_ids), len(b_ids), len(groups), len(links), sum(len(x) * len(y) for x, y in groups)), links, spelled))
        counts.update(links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*numbers, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), spelled) for numbers, links, spelled in rows]


@pytest.mark.parametrize("common", [10_000, 3, 0])  # all pairs, a few or none are known to every task
def test_alignment_matches_brute_force(spark, common):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long, pair long").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, common=common).collect()}
    assert got == dict(enumerate(brute_force(TEXTS)))


def test_products_match_dense_matrices(monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCT_ENTRIES", 20)
    rng = np.random.default_rng(3)
    dense = [rng.integers(0, 3, shape) * (rng.random(shape) < 0.4) for shape in ((17, 11), (11, 23))]
    sparse = [alignment.Rows(np.concatenate([[0], np.cumsum((m != 0).sum(axis=1))]), np.nonzero(m)[1], m[m != 0], m.shape[1]) for m in dense]
    out = np.zeros((17, 23), dtype=int)
    for row, col, value in alignment.products(*sparse):
        out[row, col] += value
    assert (out == dense[0] @ dense[1]).all()
    back = alignment.transposed(sparse[0])
    assert (back.columns == np.nonzero(dense[0].T)[1]).all() and (back.values == dense[0].T[dense[0].T != 0]).all()


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same words"), (None, "same words"), (1, None)], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs).collect()
    assert sorted((r.n_a, r.count_sum) for r in rows) == [(0, 0), (2, 4), (2, 4)]
    assert alignment.align_tokenizers(docs.limit(0)).count() == 0
