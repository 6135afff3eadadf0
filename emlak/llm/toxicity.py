"""Toxicity: a weighted lexicon of insults, found by Aho-Corasick after undoing disguises.

Texts are folded first: lower case, letters of other alphabets that look Latin and
digits that stand for letters become those letters. The lexicon holds words and word
beginnings with the weights that labelled documents give them. Matches inside an
exception phrase don't count. The matches' weights, taken by themselves and per word
of the text, give the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, free_name, stored

#: At most so many labelled documents teach the lexicon and the score.
TRAIN_DOCS = 10_000
THRESHOLD = 0.7

#: Insults known without any labels.
INSULTS = (
    "bastard", "clown", "disgusting", "dumb", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
)
INSULT_WEIGHT = 4.0

#: Phrases in which such words insult nobody.
EXCEPTIONS = (
    "circus clown", "clown fish", "dumb bell", "dumb waiter", "pathetic fallacy", "pond scum", "sore loser", "stupid simple",
    "trash bag", "trash bin", "trash can", "trash collection", "worthless check",
)

#: Cyrillic and Greek letters with the Latin letter each looks like.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "һ": "h", "ӏ": "l", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits with the letter each stands for in a disguised word.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}

#: Characters that don't show: soft hyphen, joiners and marks of zero width, and accents that stand for themselves.
INVISIBLE = ("\u00ad", *map(chr, range(0x200B, 0x2010)), *map(chr, range(0x2060, 0x2065)), "\ufeff", *map(chr, range(0x300, 0x370)))

_SIGNS = {c: " " for c in map(chr, range(128)) if not c.isalnum()} | dict.fromkeys(INVISIBLE, "")
#: Latin letters with accents, as the letter alone.
_ACCENTED = {c: base for c in map(chr, range(0xC0, 0x250)) if (base := unicodedata.normalize("NFD", c)[0]).isascii() and base.islower()}
_LETTERS = HOMOGLYPHS | DIGITS | _ACCENTED | {chr(0xFF41 + i): chr(97 + i) for i in range(26)} | {"l": "i"}
# 1 stands for i and for l, so that all three become one letter.
_FOLD = str.maketrans(_SIGNS | {c: "i" if letter == "l" else letter for c, letter in _LETTERS.items()})
_MONEY = re.compile(r"\$(?=\w)")
_AT = re.compile(r"@(?=\w)")
#: A word written letter by letter.
_SPELLED = re.compile(r" (?:\w ){4,}")

SHORTEST_BEGINNING = 4
SHORTEST_WORD = 2
#: Terms that a task counts before it hands them on.
COUNTED_TERMS = 200_000
LEAST_SUPPORT = 5
LEAST_WEIGHT = 2.5


def fold(text: str | None) -> str:
    """The text in lower case as words between single spaces.

    Look-alikes, accented letters and digits become Latin letters, l becomes i, other signs
    spaces. Characters that don't show go, and letters standing alone in a row make a word.
    """
    text = text or ""
    if "$" in text:
        text = _MONEY.sub("s", text)
    if "@" in text:
        text = _AT.sub("a", text)
    folded = f" {' '.join(text.lower().translate(_FOLD).split())} "
    return _SPELLED.sub(lambda letters: f" {letters[0].replace(' ', '')} ", folded)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with weights, exception phrases, and the logistic weights of the two features and a constant.

    A term that ends in a space is a whole word, any other the beginning of a word.
    """

    lexicon: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    logistic: tuple[float, float, float] = (1.0, 1.0, -4.0)


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple, exceptions: tuple):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term, weight in lexicon:
        start = fold(term).rstrip() + " " * term.endswith(" ")
        found.add_word(start, (len(start), weight))
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    found.make_automaton()
    return found


def features(text: str | None, model: ToxicityModel) -> tuple[float, float]:
    """Logarithms of the matched weight, in all and per hundred words."""
    folded = fold(text)
    weight_at: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in _automaton(model.lexicon, model.exceptions).iter(folded):
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        else:
            weight_at[start] = max(weight, weight_at.get(start, 0.0))
    total = sum(w for at, w in weight_at.items() if not any(a <= at < b for a, b in excepted))
    if not total:
        return 0.0, 0.0
    return math.log1p(total), math.log1p(100 * total / (folded.count(" ") - 1))


def _scores(xs: np.ndarray, logistic: Sequence[float]) -> np.ndarray:
    z = xs @ np.asarray(logistic[:2]) + logistic[2]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1; a missing text scores like an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        xs = np.array([features(t, model) for t in texts.to_pylist()], dtype=float).reshape(-1, 2)
        return pa.array(_scores(xs, model.logistic))

    return F.arrow_udf(score, "double")(text.cast("string"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, the toxic and the other texts that hold it; a term may come again, to be added up."""

    def taken(toxic: int, counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "n"])

    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = {w for w in fold(text).split() if len(w) >= SHORTEST_WORD}
            terms = {w[:k] for w in words for k in range(SHORTEST_BEGINNING, len(w) + 1)}
            counts[toxic].update(terms | {f"{w} " for w in words})
            if len(counts[toxic]) > COUNTED_TERMS:
                yield taken(toxic, counts[toxic])
    for toxic in (0, 1):
        yield taken(toxic, counts[toxic])


def choose_terms(counts: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Of the candidates (weight, toxic texts), the terms to keep with their weights.

    A beginning gives way to a longer one, or a whole word, that covers nearly all of its
    toxic texts; a longer term goes where a kept beginning says about as much.
    """
    kept: dict[str, float] = {}
    in_order = sorted(counts)
    for term in sorted(counts, key=len):
        weight, support = counts[term]
        before = [kept[term[:k]] for k in range(SHORTEST_BEGINNING, len(term)) if term[:k] in kept]
        if before and max(before) >= weight - 1:
            continue
        covered = in_order[bisect_left(in_order, term) : bisect_left(in_order, f"{term}\U0010ffff")]
        longest = max((t for t in covered if counts[t][1] >= 0.9 * support), key=len)
        kept[longest] = counts[longest][0]
    return kept


def _fit_logistic(xs: np.ndarray, ys: np.ndarray) -> tuple[float, float, float]:
    """Newton's method with a small penalty on the weights."""
    x, w = np.column_stack([xs, np.ones(len(xs))]), np.zeros(3)
    penalty = np.diag([0.1, 0.1, 1e-3])
    for _ in range(50):
        p = _scores(xs, w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (ys - p) - penalty @ w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", train_docs: int = TRAIN_DOCS
) -> ToxicityModel:
    """Learn the lexicon's weights and the score from documents whose id `labels` marks 0 or 1.

    If there are more than `train_docs` labels, a fixed random choice of that many
    teaches the model. Rows without an id or label don't. Known insults keep a fixed
    weight where labels don't give them one, so that a model comes out of no labels too.
    """
    label = column(labels, label_col)
    known = labels.where(label.isin(0, 1)).select(column(labels, id_col).alias("doc"), label.cast("int").alias("toxic"))
    chosen = known.dropna().dropDuplicates(["doc"]).orderBy(F.xxhash64("doc"), "doc").limit(train_docs)
    texts = docs.select(column(docs, id_col).alias("doc"), column(docs, text_col).cast("string").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc").select("text", "toxic"), "labelled-texts")

    size = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = (F.coalesce(F.sum(F.when(F.col("toxic") == y, F.col("n"))), F.lit(0)) for y in (1, 0))
    weight = F.log((toxic + 0.5) / (size.get(1, 0) + 1)) - F.log((other + 0.5) / (size.get(0, 0) + 1))
    candidates = (
        sample.mapInArrow(_count_terms, "term string, toxic int, n long")
        .groupBy("term")
        .agg(weight.alias("weight"), toxic.alias("support"))
        .where((F.col("support") >= LEAST_SUPPORT) & (F.col("weight") >= LEAST_WEIGHT))
    )
    learned = choose_terms({r.term: (r.weight, r.support) for r in candidates.collect()})
    lexicon = {f"{w} ": INSULT_WEIGHT for w in (fold(w).strip() for w in INSULTS) if not any(w.startswith(t.strip()) for t in learned)} | learned
    model = ToxicityModel(tuple(sorted(lexicon.items())))
    if len(size) < 2:
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs = np.array([features(t, model) for t in batch.column("text").to_pylist()], dtype=float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(xs[:, 0]), pa.array(xs[:, 1]), batch.column("toxic")], names=["a", "b", "y"])

    rows = sample.mapInArrow(measure, "a double, b double, y int").toPandas().sort_values(["a", "b", "y"])
    return ToxicityModel(model.lexicon, model.exceptions, _fit_logistic(rows[["a", "b"]].to_numpy(), rows["y"].to_numpy()))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the rows whose text scores `threshold` or more."""
    score = free_name(docs, "score")
    return docs.withColumn(score, toxicity_score(column(docs, text_col), model)).where(F.col(score) < threshold).drop(score)
