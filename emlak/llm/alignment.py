"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers cut a text into tokens over the same bytes. Their incidence matrices,
tokens by bytes, are kept in compressed sparse rows. The product of one with the
transpose of the other, row by row after Gustavson, holds a link for each two tokens
that overlap. Bytes where tokens of both end cut a text into groups; the product of the
tokens-by-groups matrices holds a link for each two tokens of a group.

No token of either vocabulary crosses a single space between other characters. So the
distinct words of a block of texts are aligned once, and a text's numbers are sums over
its words. How often two ids are linked is counted over the whole corpus first. A second
pass over the texts looks these counts up: the commonest pairs of ids, a fixed number of
them, are known to every task, and the others meet theirs in a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, stored
from emlak.llm.pieces import TOKENIZER_FILE, encoder, text_blocks, token_bytes

PIECE_FILE = "piece_bpe_32k.model"
#: At most so many pairs of ids are known to every task.
COMMON = 2_000_000
#: Bytes of text aligned at a time.
BLOCK_BYTES = 3_000_000
#: Entries that a product of matrices makes at a time.
PRODUCT_ENTRIES = 1_000_000
#: Pairs that a task counts before it hands them on.
COUNTED_PAIRS = 3_000_000

#: Distinct words that go through a tokenizer as one text.
JOINED_WORDS = 5000

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Texts with a space at either end or beside other white space.
_ODD_SPACE = f"^ | $| {_WHITE}|{_WHITE} "
#: Among words between NUL characters, one that is empty or has white space at an end.
_EDGE_SPACE = re.compile(r"\0[\s\0]|\s\0")
_SPACE_SIGN = "▁"


class Rows(NamedTuple):
    """A sparse matrix: row i has the columns `columns[starts[i]:starts[i + 1]]`, each with its value."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(starts: np.ndarray, columns: np.ndarray, width: int) -> Rows:
    return Rows(starts, columns, np.ones(len(columns), dtype=np.int64), width)


def transposed(m: Rows) -> Rows:
    order = np.argsort(m.columns, kind="stable")
    row = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    starts = np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=m.width))])
    return Rows(starts, row[order], m.values[order], len(m.starts) - 1)


def products(a: Rows, b: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of a · b, in slices of whole rows.

    Row i of the product is the sum of the rows k of b that row i of a has entries for,
    each times a[i, k].
    """
    sizes = np.diff(b.starts)
    made = np.concatenate([[0], np.cumsum(sizes[a.columns])])[a.starts]  # entries made before each row
    first, rows = 0, len(a.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(made, made[first] + PRODUCT_ENTRIES, side="right")) - 1)
        part = slice(a.starts[first], a.starts[last])
        n = sizes[a.columns[part]]
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first : last + 1])), n)
        at = np.arange(n.sum()) + np.repeat(b.starts[a.columns[part]] - (np.cumsum(n) - n), n)
        value = np.repeat(a.values[part], n) * b.values[at]
        place = row * b.width + b.columns[at]
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, value = place[order], value[order]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        if len(new):
            yield place[new] // b.width, place[new] % b.width, np.add.reduceat(value, new)
        first = last


class Aligned(NamedTuple):
    """The alignment of distinct words: numbers per word, the text of its groups, and its overlap links by word."""

    good: np.ndarray  # whether both tokenizers give the word's bytes back
    counts: np.ndarray  # word by: tokens of A, tokens of B, groups, overlap links, links within groups
    groups: list[str]
    link_word: np.ndarray
    link_pair: np.ndarray


class Side(NamedTuple):
    """One of the two tokenizers: texts to ids, what each id stands for, and the space it doesn't add by itself."""

    encode: Callable[[str], Sequence[int]]
    bytes_of: list[bytes]
    sizes: np.ndarray
    lead: str

    @classmethod
    def of(cls, encode: Callable[[str], Sequence[int]], bytes_of: list[bytes], lead: str) -> Side:
        return cls(encode, bytes_of, np.array([len(x) for x in bytes_of]), lead)


class Aligner:
    """Aligns words by a `tokenizers` file (A) and a `sentencepiece` file (B), both given as their contents."""

    def __init__(self, json_text: str, piece_model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        entries = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(_SPACE_SIGN, " ").encode() for i, p in enumerate(entries)]
        self.a = Side.of(encoder(json_text, special=False), token_bytes(json_text), " ")
        self.b = Side.of(lambda text: pieces.encode(text), b_bytes, "")
        # Texts can't be cut where a piece goes on behind the cut.
        self.by_word = not any(re.search(f"[^{_SPACE_SIGN}]{_SPACE_SIGN}", p) for p in entries)
        # An id with the sign behind it: another id of its kind, the other kind, the next group, or nothing.
        self.signed = [f"{i}{sign}" for i in range(max(len(self.a.sizes), len(self.b.sizes))) for sign in (",", "|", ";", "")]

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """The texts cut at single spaces between other characters: (order of texts, words, number of each text's words).

        Each word stands for itself behind a space. Missing and empty texts have none.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, _ODD_SPACE) if self.by_word else pa.array(np.ones(len(texts), dtype=bool))
        odd = pc.or_(odd, pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        others = [(_SINGLE_SPACE.split(t) if self.by_word else [t]) if t else [] for t in texts.filter(pa.array(odd)).to_pylist()]
        words = pa.concat_arrays([plain.flatten(), pa.array(chain.from_iterable(others), pa.string())])
        n = np.concatenate([pc.list_value_length(plain).to_numpy(), np.fromiter(map(len, others), np.int64, len(others))])
        return np.argsort(odd, kind="stable"), words, n.astype(np.int64)

    def _encode(self, words: list[str], sizes: np.ndarray, side: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' tokens in a row, the number of each word's tokens, and which words they give back.

        `sizes` are the words' bytes with a space before each. Words are joined for the tokenizer.
        Where it doesn't give all their bytes back, or white space at a word's end could join its
        neighbour's, ever fewer are joined, down to one.
        """
        ids, counts, good = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.ones(len(words), dtype=bool)
        parts = [(at, min(at + JOINED_WORDS, len(words))) for at in range(0, len(words), JOINED_WORDS)][::-1]
        while parts:
            start, end = parts.pop()
            part = words[start:end]
            if end - start == 1 or not _EDGE_SPACE.search(f"\0{'\0'.join(part)}\0"):
                text = " ".join(part)
                found = np.asarray(side.encode(f"{side.lead}{text}"), dtype=np.int64)
                same = b"".join(map(side.bytes_of.__getitem__, found.tolist())) == f" {text}".encode()
                if end - start == 1:
                    ids.append(found)
                    counts.append(np.array([len(found)]))
                    good[start] = same
                    continue
                if same:
                    ends, token_ends = np.cumsum(sizes[start:end]), np.cumsum(side.sizes[found])
                    last = np.searchsorted(token_ends, ends)
                    if (token_ends[last] == ends).all():
                        ids.append(found)
                        counts.append(np.diff(last, prepend=-1))
                        continue
            step = -(-(end - start) // 8)
            parts += [(at, min(at + step, end)) for at in range(start, end, step)][::-1]
        return np.concatenate(ids), np.concatenate(counts), good

    def align(self, distinct: pa.Array, spell: bool = True) -> Aligned:
        """The alignment of these words; `groups` stays empty unless they are to be spelled out."""
        words, word_sizes = distinct.to_pylist(), pc.binary_length(distinct).to_numpy().astype(np.int64) + 1
        a_ids, n_a, a_good = self._encode(words, word_sizes, self.a)
        b_ids, n_b, b_good = self._encode(words, word_sizes, self.b)
        good = a_good & b_good
        if not good.all():
            a_ids, b_ids = a_ids[np.repeat(good, n_a)], b_ids[np.repeat(good, n_b)]
            n_a, n_b = n_a * good, n_b * good
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        size = int(a_ends[-1]) if len(a_ends) else 0
        a_word, b_word = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))

        by_byte = [incidence(np.concatenate([[0], ends]), np.arange(size), size) for ends in (a_ends, b_ends)]
        overlaps = list(products(by_byte[0], transposed(by_byte[1]))) or [(np.empty(0, np.int64),) * 3]
        link_a, link_b = (np.concatenate([part[i] for part in overlaps]) for i in (0, 1))

        cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends] if size else a_ends
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        by_group = [incidence(np.arange(len(g) + 1), g, len(cuts)) for g in (a_group, b_group)]
        together = np.zeros(len(words), dtype=np.int64)
        for row, _, _ in products(by_group[0], transposed(by_group[1])):
            together += np.bincount(a_word[row], minlength=len(words))

        per_word = [n_a, n_b, np.bincount(a_word[np.searchsorted(a_ends, cuts)], minlength=len(words)),
                    np.bincount(a_word[link_a], minlength=len(words)), together]
        groups = []
        if spell:
            halves = np.concatenate([a_group * 2, b_group * 2 + 1])
            groups = self._group_texts(np.concatenate([a_ids, b_ids]), halves, np.concatenate([a_word, b_word]), n_a + n_b)
        return Aligned(good, np.column_stack(per_word), groups, a_word[link_a], a_ids[link_a] * len(self.b.bytes_of) + b_ids[link_b])

    def _group_texts(self, ids: np.ndarray, half: np.ndarray, word: np.ndarray, n: np.ndarray) -> list[str]:
        """Each word's groups, `a1,a2|b1;a3|b2,b3`; `half` numbers the groups' halves in order."""
        order = np.argsort(half, kind="stable")
        ids, half, word = ids[order], half[order], word[order]
        sign = np.full(len(ids), 3)
        same_word = word[1:] == word[:-1]
        sign[:-1][same_word] = np.where(half[1:] == half[:-1], 0, np.where(half[1:] % 2 == 1, 1, 2))[same_word]
        signed = list(map(self.signed.__getitem__, (ids * 4 + sign).tolist()))
        ends = np.cumsum(n).tolist()
        return ["".join(signed[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


@lru_cache(maxsize=1)
def _aligner(json_text: str, piece_model: bytes) -> Aligner:
    return Aligner(json_text, piece_model)


class Block(NamedTuple):
    """Some texts as numbers of distinct words, with the alignment of these words."""

    aligned: Aligned
    codes: np.ndarray
    starts: np.ndarray  # of each text's words, and the end
    good: np.ndarray  # texts that have tokens

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """The sum of a number over the words of each text; 0 for texts without tokens."""
        total = np.concatenate([[0], np.cumsum(per_word[self.codes])])
        return (total[self.starts[1:]] - total[self.starts[:-1]]) * self.good


def aligned_blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner, spell: bool = True) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """All rows in batches of about BLOCK_BYTES of text, in an order of their own, with their alignment."""
    for batch in text_blocks(batches, BLOCK_BYTES):
        order, words, n = aligner.split(batch.column("text"))
        coded = words.dictionary_encode()
        aligned, codes = aligner.align(coded.dictionary, spell), coded.indices.to_numpy()
        starts = np.concatenate([[0], np.cumsum(n)])
        bad = np.concatenate([[0], np.cumsum(~aligned.good[codes])])
        yield batch.take(pa.array(order)), Block(aligned, codes, starts, (bad[starts[1:]] == bad[starts[:-1]]) & (n > 0))


def _summed(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(pairs, return_inverse=True)
    return found, np.bincount(at, weights=n, minlength=len(found)).astype(np.int64)


def _count_pairs(json_text: str, piece_model: bytes):
    """How often each pair of ids is linked in the texts of a task."""

    def taken(pairs: np.ndarray, n: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pairs), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[part]), pa.array(pairs[part] % width), pa.array(n[part])], names=["pair", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(json_text, piece_model)
        pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for _, block in aligned_blocks(batches, aligner, spell=False):
            times = np.bincount(block.codes[np.repeat(block.good, np.diff(block.starts))], minlength=len(block.aligned.good))
            new = _summed(block.aligned.link_pair, times[block.aligned.link_word])
            pairs, n = _summed(np.concatenate([pairs, new[0]]), np.concatenate([n, new[1]]))
            if len(pairs) > COUNTED_PAIRS:
                yield from taken(pairs, n, len(aligner.b.bytes_of))
                pairs, n = pairs[:0], n[:0]
        yield from taken(pairs[n > 0], n[n > 0], len(aligner.b.bytes_of))

    return run


def pair_counts(docs: DataFrame, json_text: str, piece_model: bytes) -> DataFrame:
    """(pair, n, best) for each linked pair of ids: how often, and whether that is the most for its id of B.

    `docs` has a column text. `pair` is the id of A times the size of vocabulary B, plus the id of B.
    """
    counts = stored(
        docs.select("text").mapInArrow(_count_pairs(json_text, piece_model), "pair long, b long, n long").groupBy("pair", "b").agg(F.sum("n").alias("n")),
        "linked-pairs",
    )
    best = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row per id of a vocabulary
    return counts.join(F.broadcast(best), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


class CommonPairs(NamedTuple):
    """The commonest pairs in order, with their counts and whether each is its B id's best."""

    pair: bytes
    n: bytes
    best: bytes


def _common_pairs(counts: DataFrame, common: int) -> tuple[CommonPairs, int]:
    """The pairs that every task knows, and the count from which a pair is one."""
    sizes = sorted(((r.n, r.pairs) for r in counts.groupBy("n").agg(F.count("*").alias("pairs")).collect()), reverse=True)
    least, total = 2**63 - 1, 0
    for n, pairs in sizes:
        total += pairs
        if total > common:
            break
        least = n
    known = counts.where(F.col("n") >= F.lit(least)).toArrow().sort_by("pair")
    pair, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))
    return CommonPairs(pair.tobytes(), n.tobytes(), best.astype(bool).tobytes()), least


NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum")
_FOUND = f"row long, doc_id long, {', '.join(f'{c} long' for c in NUMBERS)}, groups string, others array<struct<pair: long, times: long>>"


def _measure(json_text: str, piece_model: bytes, common: CommonPairs):
    """Each text's alignment; links of pairs that aren't common are left to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(json_text, piece_model)
        pair, n, best = np.frombuffer(common.pair, np.int64), np.frombuffer(common.n, np.int64), np.frombuffer(common.best, bool)
        row = TaskContext.get().partitionId() << 40
        for batch, block in aligned_blocks(batches, aligner):
            aligned, size = block.aligned, len(block.aligned.good)
            at = np.minimum(np.searchsorted(pair, aligned.link_pair), max(len(pair) - 1, 0))
            known = pair[at] == aligned.link_pair if len(pair) else np.zeros(len(aligned.link_pair), dtype=bool)
            word = aligned.link_word[known]
            sums = [np.bincount(word, weights=x[at[known]], minlength=size).astype(np.int64) for x in ((best, n) if len(pair) else ())] or [np.zeros(size, np.int64)] * 2
            numbers = [block.sums(x) for x in (*aligned.counts.T, *sums)]
            texts = []
            for start, end, good in zip(block.starts[:-1], block.starts[1:], block.good, strict=True):
                texts.append(";".join(map(aligned.groups.__getitem__, block.codes[start:end].tolist())) if good else "")
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            others = _others(block, aligned.link_word[~known], aligned.link_pair[~known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("doc_id"), *map(pa.array, numbers), pa.array(texts, pa.string()), others],
                names=["row", "doc_id", *NUMBERS, "groups", "others"],
            )

    return run


def _others(block: Block, word: np.ndarray, pair: np.ndarray) -> pa.Array:
    """For each text its links of these words, as a list of pairs with their numbers."""
    kind = pa.struct([("pair", pa.int64()), ("times", pa.int64())])
    order = np.argsort(word, kind="stable")
    word, pair = word[order], pair[order]
    first, last = (np.searchsorted(word, np.arange(len(block.aligned.good)), side=s) for s in ("left", "right"))
    out: list[list[dict] | None] = []
    for start, end, good in zip(block.starts[:-1], block.starts[1:], block.good, strict=True):
        codes = block.codes[start:end] if good and len(word) else block.codes[:0]
        links = [pair[first[c] : last[c]] for c in codes[last[codes] > first[codes]].tolist()]
        found, n = np.unique(np.concatenate(links), return_counts=True) if links else ((), ())
        out.append([{"pair": int(p), "times": int(m)} for p, m in zip(found, n, strict=True)] or None)
    return pa.array(out, pa.list_(kind))


def align_tokenizers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    piece_path: str | None = None,
    groups: Callable[[Column], Column] = lambda text: text,
    common: int = COMMON,
) -> DataFrame:
    """One row per row of `docs`: how its tokens by two tokenizers, A and B, lie over each other.

    Columns: doc_id; n_a and n_b, the tokens; n_groups, the pieces of text between bytes
    where tokens of both end; n_links, pairs of an A and a B token that overlap;
    n_group_links, pairs within a group; count_sum, over all links how often the corpus
    links these two ids; n_best, the links whose ids are linked as often as any pair with
    this B id. `groups` spells out the ids, `a1,a2|b1;a3|b2,b3`; pass an expression of it,
    such as a hash, to have that stored instead.

    A is a file for the `tokenizers` library and reads the text behind a space, B one for
    `sentencepiece`, which adds that space; by default the files TOKENIZER_FILE and
    PIECE_FILE in $TOKENIZER_DIR. Special strings in texts are plain text. A missing or empty text, and
    one that the tokens of A or B don't give back byte by byte, has no tokens: all numbers are
    0 and `groups` is made from an empty text. Repeated rows come back repeated, an empty table
    gives an empty one, and rows without an id count like others.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    # Vocabularies have a fixed size, whatever the size of the corpus, and travel with the functions.
    with open(tokenizer_path or os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        json_text = f.read()
    with open(piece_path or os.path.join(folder, PIECE_FILE), "rb") as f:
        piece_model = f.read()
    texts = docs.select(column(docs, id_col).cast("long").alias("doc_id"), column(docs, text_col).cast("string").alias("text"))
    counts = stored(pair_counts(texts, json_text, piece_model), "pair-counts")
    known, least = _common_pairs(counts, common)
    measured = stored(
        texts.mapInArrow(_measure(json_text, piece_model, known), _FOUND).withColumn("groups", groups(F.col("groups"))), "alignment"
    )
    others = (
        measured.where(F.col("others").isNotNull())
        .select("row", F.inline("others"))
        .join(counts.where(F.col("n") < F.lit(least)), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    )
    more = {new: F.col(new) + F.coalesce(F.col(c), F.lit(0)) for new, c in (("n_best", "more_best"), ("count_sum", "more_sum"))}
    return measured.join(others, "row", "left").withColumns(more).select("doc_id", *NUMBERS, "groups")
