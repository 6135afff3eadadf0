"""Pseudonyms, toxicity, language-model scores and neighbours, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emlak.llm import lm_scoring, neighbours, pseudonyms, queries, toxicity


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    card, wrong = "4111 1111 1111 1111", "4111 1111 1111 1112"  # a well-known test number, and one digit off
    text = f"pay {card} or {wrong}, call +1 (017) 555-7713 on 2024-02-29 from 10.1.2.3 not 300.1.2.3; v1.2.3, {card}!"
    rows = [(1, text), (2, f"again {card}"), (3, None), (4, ""), (5, "mail a.b@example.com, 31/12/1999 and 2023-02-30")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.p for r in pseudonyms.with_pseudonyms(df, "key", "p").collect()}
    cards = [re.search(r"\d{4} \d{4} \d{4} \d{4}", out[i].text)[0] for i in (1, 2)]
    digits = [int(c) for c in cards[0] if c != " "][::-1]
    assert cards[0] == cards[1] != card and out[1].text.count(cards[0]) == 2
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (2 * d > 9) for i, d in enumerate(digits)) % 10 == 0
    assert wrong in out[1].text and "300.1.2.3" in out[1].text and "v1.2.3" in out[1].text
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d from [\d.]+ not", out[1].text)
    assert out[1].n_replaced == 5 and out[3].text is None and out[4].text == ""
    assert "a.b@" not in out[5].text and "@example.com" in out[5].text and "2023-02-30" in out[5].text


def test_cards_are_found_beside_other_numbers(spark):
    # Well-known test numbers, with made-up numbers beside them; the last has 19 digits.
    fours, amex, long = "4111 1111 1111 1111", "3782 822463 10005", "6304 0000 0000 0000 000"
    texts = {
        f"{fours} 123": fours, f"12 {fours}": fours, f"2024 {fours}": fours, f"12345 {fours} 99": fours, f"{amex} 1234": amex,
        "4111-1111-1111-1111-123": "4111-1111-1111-1111", "12-4111-1111-1111-1111": "4111-1111-1111-1111",
        "4111111111111111 123": "4111111111111111", "7 4111111111111111": "4111111111111111", f"{fours} 12/27": fours,
        f"{fours} {fours}": fours, "41111111 11111111": "41111111 11111111", long: long,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in pseudonyms.with_pseudonyms(df, "key", "p").collect():
        card = texts[r.text]
        around = r.text.split(card)
        assert r.p.n_replaced == len(around) - 1 and card not in r.p.text, r
        assert re.fullmatch(re.sub(r"\d", r"\\d", card).join(around), r.p.text), r


def test_addresses_in_urls_and_dates_with_times_are_replaced(spark):
    texts = {
        "http://10.1.2.3/login": r"http://[\d.]+/login", "10.1.2.3/24": r"[\d.]+/24", "ssh root@10.1.2.3": r"ssh root@[\d.]+",
        "1980-05-01T08:00": r"\d{4}-\d\d-\d\dT08:00", "born 1980-05-01T08:00:00Z": r"born \d{4}-\d\d-\d\dT08:00:00Z",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in pseudonyms.with_pseudonyms(df, "key", "p").collect():
        assert r.p.n_replaced == 1 and r.p.text != r.text and re.fullmatch(texts[r.text], r.p.text), r


def _iban_is_valid(text):
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_each_format_is_replaced_by_a_value_of_its_own(spark):
    """Well-known sample account numbers, and numbers and addresses made up for the test."""
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "TR330006100519786457841326"]
    texts = {
        "555 123 4567": r"\d{3} \d{3} \d{4}", "555.123.4567": r"\d{3}\.\d{3}\.\d{4}", "123-45-6789": r"\d{3}-\d\d-\d{4}",
        "2001:db8::8a2e:370:7334": "[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}", "1/2/1980": r"\d{1,2}/\d{1,2}/\d{4}",
        "3.12.1980": r"\d{1,2}\.\d{1,2}\.\d{4}", **{i: re.sub(r"\d", r"\\d", i) for i in ibans},
    }
    kept = ["DE88 3704 0044 0532 0130 00", "666-45-6789", "123-00-6789", "31/13/1980", "std::vector", "12:30:45"]
    df = spark.createDataFrame([(f"see {t}, twice: {t}",) for t in [*texts, *kept]], "text string")
    for r in pseudonyms.with_pseudonyms(df, "key", "p").collect():
        value = r.text.split(": ", 1)[1] if "::" not in r.text else r.text.rsplit(" ", 1)[1]
        if value in kept:
            assert r.p.text == r.text, r
            continue
        new = re.fullmatch(f"see ({texts[value]}), twice: (.*)", r.p.text)
        assert new and new[1] == new[2] != value and r.p.n_replaced == 2, r
        assert value not in ibans or _iban_is_valid(new[1]), r


def test_pseudonyms_need_a_key(spark, data_dir):
    with pytest.raises(ValueError, match="secret"):
        queries.pseudonymized_documents(spark, os.path.join(data_dir, "sf0.001"))


def test_permuted_digits_are_a_permutation(spark):
    df = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "t").alias("p"))
    assert {r.p for r in df.collect()} == {f"{i:03}" for i in range(1000)}


def test_toxicity_sees_through_disguises_and_knows_exceptions(spark):
    calm = ["the weather was fine today and we walked home"] * 30
    rows = [(i, f"{t} {i}") for i, t in enumerate(calm + ["you grobnak are a complete grobnak and an idiot"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 30).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    cases = [(1, "what a GROBNAK, an 1dіot"), (2, "we took the trash can out and then we went home again"), (3, None), (4, "")]
    scored = spark.createDataFrame(cases, "doc_id long, text string").withColumn("s", toxicity.toxicity_score(F.col("text"), model))
    score = {r.doc_id: r.s for r in scored.collect()}
    assert score[1] > 0.7 > 0.3 > score[2] == score[3] == score[4]
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, none).count() == 30


def test_digits_in_insults_are_read_as_any_letter_they_stand_for():
    model = toxicity.ToxicityModel((("loser ", 4.0), ("clown", 4.0), ("worthless ", 4.0), ("bastard ", 4.0), ("disgusting ", 4.0)))
    for word in ("1oser", "c1own", "wor7h1ess", "8astard", "d1s9ust1ng", "loser", "CLOWNS"):  # made-up disguises
        assert toxicity.features(f"you {word}", model)[0] > 0, word
    assert toxicity.features("a circus c1own and a sore loser", model) == (0.0, 0.0)


def losses_by_hand(texts, asked, least):
    """Mean losses per word of a text under both models, counted in plain dictionaries."""
    docs = [((t or "").split(), good) for t, good in texts]
    counts = []
    for only in (False, True):
        c = Counter()
        for words, good in docs:
            if words and (good or not only):
                c.update([*words, "<edge>"])
                c.update(zip(["<edge>", *words], [*words, "<edge>"]))
        counts.append(c)
    known = {g for g, n in counts[0].items() if n >= least or g == "<edge>"}
    single = [sum(n for g, n in c.items() if isinstance(g, str)) for c in counts]
    words, out = asked.split(), []
    for c, scale in zip(counts, (single[1] / single[0], 1.0)):
        count = lambda g: c[g] * scale if g in known else 0.0
        alone = lambda w: (count(w) + 0.1) / (single[1] + 0.1 * (sum(isinstance(g, str) for g in known) + 1))
        pairs = list(zip(["<edge>", *words], [*words, "<edge>"]))
        out.append(sum(-math.log((count(p) + 10 * alone(p[1])) / (count(p[0]) + 10)) for p in pairs) / len(pairs))
    return out


def test_disguised_insults_are_found():
    model = toxicity.ToxicityModel((("idiot ", 4.0), ("moron ", 4.0), ("trash ", 4.0), ("ass ", 4.0)))
    for text in ("ídiot", "morón", "i.d.i.o.t", "you i d i o t !", "mo\u200bron", "TRA\u00adSH", "a\u0301ss"):  # made-up disguises
        assert toxicity.features(text, model)[0] > 0, text
    for text in ("trash  can", "trash - can", "plan a b c", "assess"):
        assert toxicity.features(text, model) == (0.0, 0.0), text


@pytest.mark.parametrize(("common", "least"), [(0, 1), (4, 1), (1000, 1), (3, 3)])
def test_losses_match_a_model_counted_by_hand(spark, common, least):
    texts = [("a b a b", True), (" a a\ta  a", False), (None, None), ("", True), ("a b a b", True), ("c a b", False)]
    df = spark.createDataFrame([(i, *t, 1) for i, t in enumerate(texts)], "doc_id long, text string, good boolean, row int")
    models = lm_scoring.train(df, F.col("good"), common=common, least=least)
    asked = [*texts, ("b unseen", None), ("a unseen a b", None)]
    new = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(asked)], "doc_id long, text string")
    for r in lm_scoring.document_losses(new, models).collect():
        text = asked[r.doc_id][0] or ""
        assert r.n_tokens == len(text.split())
        want = losses_by_hand(texts, text, least) if text.split() else [0, 0]
        assert np.allclose([r.background_loss, r.target_loss, r.score], [*want, want[0] - want[1]], rtol=1e-5, atol=1e-6), (text, r)


def test_the_word_before_counts(spark):
    rows = [("seven little kittens", True), ("kittens little seven", False)] * 3
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, good boolean")
    models = lm_scoring.train(df, F.col("good"))
    new = spark.createDataFrame([(1, "so little kittens"), (2, "so kittens little")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm_scoring.document_losses(new, models).collect()}
    assert score[1] > score[2]


def test_held_out_good_documents_rank_above_others(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    scored = queries.target_resemblance(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    rows = scored.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1).select("quality", "score").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9
    assert lm_scoring.document_losses(spark.createDataFrame([], "doc_id long, text string"), lm_scoring.train(spark.createDataFrame([], "text string"), F.lit(True))).count() == 0


def test_neighbours_are_nearly_those_of_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    x[700:1000] = x[700]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [1.0, None] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 50):
        products = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -products)).tolist() if i != q][:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q], key=lambda f: (-f[1], f[0]))
        hits += len({i for i, _ in found[q]} & set(best))
    assert set(found) == set(range(0, 1500, 50)) and hits / 300 >= 0.9
    few = df.where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few, k=10).count() == 12
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
