"""Mixture-controlled packing: fill fixed windows of tokens so that each holds its share of every source.

Documents are dealt out at random over parts of bounded size. Within a part, each
source is a queue of tokens, and a deficit round-robin visits the queues: a visit
adds the source's share of a window to its credit, and a source with enough credit
fills the window with what it has earned. Only fractions of a token stay for later
windows, so every window is full and holds each source's share.

Credit also carries over from part to part. What the parts before have given to each
source is known before any text is tokenized, from text lengths, so that all parts
can be packed at the same time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emlak.llm.common import NO_ID, column, content_key, document_id, stored
from emlak.llm.pieces import encoder, tokenizer_json

WINDOW_TOKENS = 1024
#: The shortest cut made to give a source its share.
LEAST_PIECE = 1
#: Bytes of text packed together in one task.
PART_BYTES = 8_000_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _encoder(json_text: str) -> Callable[[str], np.ndarray]:
    return encoder(json_text)


def round_robin(
    lengths: list[int], shares: list[float], credit: list[float], window: int = WINDOW_TOKENS, least: int = LEAST_PIECE
) -> Iterator[tuple[int, int]]:
    """The order in which queues of these lengths give their tokens: (queue, number of tokens), until all are empty.

    A round fills one window, or what the round before has left of it. `credit` holds
    what each queue is owed at the start. A queue that has earned less than `least` waits.
    """
    left, credit, room = list(lengths), list(credit), window
    waiting = [q for q, n in enumerate(left) if n]
    while waiting:
        # Shares among the queues that still have tokens; one without a share waits for the others.
        total = sum(shares[q] for q in waiting)
        earning = [q for q in waiting if shares[q] or not total]
        for q in earning:
            credit[q] += room * shares[q] / total if total else room / len(waiting)
        taken = {q: min(left[q], int(credit[q])) for q in earning if credit[q] >= min(least, left[q])}
        # Fractions add up to a few whole tokens, which go to the largest of them.
        rest = room - sum(taken.values())
        if rest > 0:
            able = [q for q in earning if taken.get(q, 0) < left[q] and (q in taken or least <= 1)]
            for q in sorted(able, key=lambda q: taken.get(q, 0) - credit[q])[:rest]:
                taken[q] = taken.get(q, 0) + 1
        for q, n in taken.items():
            n = min(n, room)
            if n:
                yield q, n
                credit[q] -= n
                left[q] -= n
                room -= n
        room = room or window
        waiting = [q for q in waiting if left[q]]


def _powers_of_two(n: int) -> list[int]:
    return [1 << i for i in range(n.bit_length() - 1, -1, -1) if n >> i & 1]


def _streams(docs: pa.Table, names: list[str | None], json_text: str, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, queue by queue: (tokens, first token of each document, its row, length of each queue)."""
    encode, end = _encoder(json_text), np.array([end_id], dtype=np.uint32)
    queue_of = {name: q for q, name in enumerate(names)}
    queue = np.array([queue_of[s] for s in docs.column("source").to_pylist()], dtype=np.int64)
    row = np.argsort(queue, kind="stable")
    text, tokens, sizes = docs.column("text").combine_chunks(), [np.empty(0, np.uint32)], np.zeros(len(row), dtype=np.int64)
    for place, i in enumerate(row.tolist()):
        ids = encode(text[i].as_py() or "")
        tokens += [ids, end]
        sizes[place] = len(ids) + 1
    return np.concatenate(tokens), np.cumsum(sizes) - sizes, row, np.bincount(queue[row], weights=sizes, minlength=len(names)).astype(np.int64)


def _pack(json_text: str, end_id: int, window: int, least: int):
    def run(key: tuple, docs: pa.Table, sources: pa.Table) -> pa.Table:
        tokens, begins, row, lengths = _streams(docs, sources.column("source").to_pylist(), json_text, end_id)
        total = len(tokens)
        # Full windows come first; the rest is cut at powers of two, which need no padding.
        sequences = np.cumsum([0, *[window] * (total // window), *_powers_of_two(total % window)])
        # Credit is known in bytes; what a queue starts with changes its part of the first window by half at most.
        tokens_per_byte = total / sum(sources.column("size").to_pylist())
        share = sources.column("share").to_numpy()
        earned = window * share / (share.sum() or 1)
        credit = np.clip(sources.column("credit").to_numpy() * tokens_per_byte, -earned / 4, earned / 4)
        credit -= credit.sum() * earned / window
        visits = np.array(list(round_robin(lengths.tolist(), share.tolist(), credit.tolist(), window, least)), dtype=np.int64).reshape(-1, 2)

        # Where each visit's tokens come from and go to.
        goes_to, order = np.cumsum(visits[:, 1]) - visits[:, 1], np.argsort(visits[:, 0], kind="stable")
        comes_from = np.empty_like(goes_to)
        comes_from[order] = np.cumsum(visits[order, 1]) - visits[order, 1]  # queues lie one behind the other
        of_document = order[np.searchsorted(comes_from[order], begins, side="right") - 1]
        # A piece ends where a visit, a document or a sequence does.
        at = np.unique(np.concatenate([goes_to, goes_to[of_document] + begins - comes_from[of_document], sequences[:-1]]))
        length = np.diff(at, append=total)
        visit = np.searchsorted(goes_to, at, side="right") - 1
        source = comes_from[visit] + at - goes_to[visit]
        document, sequence = np.searchsorted(begins, source, side="right") - 1, np.searchsorted(sequences, at, side="right") - 1
        packed = tokens[np.arange(total) + np.repeat(source - at, length)].astype("<u4")
        ids = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((4 * np.append(at, total)).astype(np.int32)), pa.py_buffer(packed)])
        size = np.diff(begins, append=total)
        columns = [
            docs.column("doc").combine_chunks().take(pa.array(row[document])), pa.array(source - begins[document]), pa.array(length), ids,
            pa.array(size[document]), pa.array((key[0].as_py() << 32) + sequence), pa.array(at - sequences[sequence]),
        ]
        return pa.table(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame,
    shares: Mapping[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokenizer_path: str | None = None,
    end_id: int = 0,
    window: int = WINDOW_TOKENS,
    least_piece: int = LEAST_PIECE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Every token of every document, packed into sequences of at most `window` tokens: one row per piece.

    Columns: doc_id, start (tokens of the document before the piece), length, ids (the
    piece's token ids, little-endian unsigned 32-bit), doc_tokens (the document's
    length), sequence_id and offset (the piece's place in its sequence). A document is
    the token ids of its text followed by `end_id`; a missing text is empty. Pieces fill
    a sequence without gaps. All sequences hold `window` tokens but a few per part, whose
    lengths are powers of two.

    `shares` gives each source's share of a window; by default it is its share of all
    text. A source it leaves out fills windows once the others have run dry. Rows without
    a source form one of their own. Repeated rows are packed each for itself.
    """
    doc, source = document_id(docs, id_col), column(docs, source_col).cast("string")
    text = column(docs, text_col).cast("string")
    key, size = F.xxhash64(doc, content_key(docs, text_col)), F.coalesce(F.octet_length(text), F.lit(0)) + 1
    sizes = stored(docs.select(key.alias("key"), source.alias("source"), size.alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    parts = F.lit(math.ceil(total / part_bytes))
    queues = sizes.groupBy(F.pmod("key", parts).alias("part"), "source").agg(F.sum("size").alias("size"))
    if shares is None:
        share = F.sum("size").over(Window.partitionBy("source")) / total
        queues = stored(queues.withColumn("share", share), "queues")
    else:
        given = docs.sparkSession.createDataFrame([*shares.items()], "name string, share double")
        queues = queues.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        queues = stored(queues.fillna(0.0, "share"), "queues")
    texts = docs.select(
        F.pmod(key, parts).alias("part"), F.nullif(doc, F.lit(NO_ID)).alias("doc"), source.alias("source"), text.alias("text")
    )
    return (
        texts.groupBy("part")
        .cogroup(_with_credit(queues).groupBy("part"))
        .applyInArrow(_pack(tokenizer_json(tokenizer_path), end_id, window, least_piece), PIECE_SCHEMA)
    )


def _with_credit(queues: DataFrame) -> DataFrame:
    """Queues (part, source, size, share) with what all parts before still owe the source."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    packed = queues.groupBy("part").agg(F.sum("size").alias("packed"))  # one row per part
    packed = packed.select("part", F.coalesce(F.sum("packed").over(before), F.lit(0)).alias("packed"))
    given = F.coalesce(F.sum("size").over(before.partitionBy("source")), F.lit(0))
    return (
        queues.withColumn("given", given)
        .join(packed, "part")
        .select("part", "source", "size", "share", (F.col("share") * F.col("packed") - F.col("given")).alias("credit"))
    )
