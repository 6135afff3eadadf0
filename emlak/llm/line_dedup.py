"""Line dedup: drop lines that an earlier document already holds.

Every line long enough to matter becomes a small row: a 128-bit hash of its key,
its document and its position. The rows are range-partitioned and sorted by hash,
then document, then position, so that one pass over each partition sees the first
document of every hash first. The ranges cut inside a hash as well as between
hashes: a line that a third of all documents hold spreads over many partitions.
Texts take no part in that shuffle. The outcome is a compressed bitmap per document
that lost lines, which is then joined to the texts.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, content_key, document_id, free_name, stored

#: Kinds of marks that the pass over sorted hashes leaves.
REPEATED, FIRST_IN_PARTITION, END_OF_PARTITION = 0, 1, 2

LINE_SCHEMA = "doc long, content long, line int, high long, low long"
MARK_SCHEMA = f"{LINE_SCHEMA}, kind int"


def line_key(line: bytes) -> bytes:
    """The line without outer ASCII white space, A-Z in lower case."""
    return line.strip().lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, digests = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for line, raw in enumerate((text or b"").split(b"\n")):
                    key = line_key(raw)
                    if _long_enough(key, min_chars):
                        rows.append(row)
                        lines.append(line)
                        digests.append(xxhash.xxh3_128_digest(key))
            hashes = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(at),
                    batch.column("content").take(at),
                    pa.array(lines, pa.int32()),
                    pa.array(np.ascontiguousarray(hashes[:, 0])),
                    pa.array(np.ascontiguousarray(hashes[:, 1])),
                ],
                names=["doc", "content", "line", "high", "low"],
            )

    return run


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark lines whose hash an earlier document of this sorted partition holds.

    What the partition can't decide alone is left as marks too: the lines of its
    very first hash and document, which a partition before may hold as well, and
    the last hash with its first document here.
    """
    last: tuple[int, int, int] | None = None  # a hash and its first document so far
    opening = True  # still in the partition's first hash
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, high, low = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "high", "low"))
        goes_on = last is not None and (high[0], low[0]) == last[:2]
        starts = np.ones(len(doc), dtype=bool)
        starts[0] = not goes_on
        starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        run = np.cumsum(starts)  # 0: the last hash of the batch before goes on
        owner = np.concatenate([[last[2] if goes_on else 0], doc[starts]])[run]
        kind = np.where(doc != owner, REPEATED, -1)
        opening = last is None or opening and goes_on
        if opening:
            first_hash = run == run[0]
            kind[first_hash & (doc == owner)] = FIRST_IN_PARTITION
            opening = bool(first_hash[-1])
        last = (int(high[-1]), int(low[-1]), int(owner[-1]))
        marked = np.flatnonzero(kind >= 0)
        if len(marked):
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(marked)).columns, pa.array(kind[marked].astype(np.int32))],
                names=[*batch.schema.names, "kind"],
            )
    if last is not None:
        high, low, doc = last
        yield pa.RecordBatch.from_pydict(
            {
                "doc": pa.array([doc], pa.int64()), "content": pa.array([0], pa.int64()), "line": pa.array([0], pa.int32()),
                "high": pa.array([high], pa.int64()), "low": pa.array([low], pa.int64()), "kind": pa.array([END_OF_PARTITION], pa.int32()),
            }
        )


def _bitmap(dropped: pa.Array) -> pa.Array:
    out = []
    for lines in dropped.to_pylist():
        keep = np.ones(max(lines) // 8 * 8 + 8, dtype=np.uint8)
        keep[lines] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_flags(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Which of a document's lines stay; all lines beyond the bitmap's end do."""
    keep = np.ones(n_lines, dtype=bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))[:n_lines]
    keep[: len(bits)] = bits.astype(bool)
    return keep


def _apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True):
        if bitmap is None:
            kept.append(text)
            n_lines.append((text or "").count("\n") + 1)
            n_dropped.append(0)
            continue
        lines = (text or "").split("\n")
        keep = keep_flags(bitmap, len(lines))
        kept.append("\n".join(itertools.compress(lines, keep)))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - int(keep.sum()))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"],
    )


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """A compressed keep bitmap for each document that loses lines: (doc, content, keep).

    A line's key is the line without outer ASCII white space, A-Z in lower case. Of
    the documents that hold a key of at least `min_chars` characters, the one with
    the smallest id keeps all its lines with that key; the others lose theirs.

    `doc` is the id and `content` a hash of the text, which tells apart rows that
    share an id. Rows with the same id count as one document, and so do all rows
    without an id, which come after every other document. A missing or empty text
    is one empty line.
    """
    lines = stored(
        docs.select(
            document_id(docs, id_col).alias("doc"),
            content_key(docs, text_col).alias("content"),
            column(docs, text_col).cast("string").alias("text"),
        ).mapInArrow(_hash_lines(min_chars), LINE_SCHEMA),
        "lines",
    )
    marks = stored(
        lines.repartitionByRange("high", "low", "doc")
        .sortWithinPartitions("high", "low", "doc")
        .mapInArrow(_first_documents, MARK_SCHEMA),
        "line-marks",
    )
    # One row per partition at most on either side.
    seen_before = (
        marks.where(F.col("kind") == END_OF_PARTITION).groupBy("high", "low").agg(F.min("doc").alias("first_doc"))
    )
    at_borders = (
        marks.where(F.col("kind") == FIRST_IN_PARTITION)
        .join(seen_before, ["high", "low"])
        .where(F.col("first_doc") < F.col("doc"))
    )
    dropped = marks.where(F.col("kind") == REPEATED).select("doc", "content", "line")
    return (
        dropped.union(at_borders.select("doc", "content", "line"))
        .groupBy("doc", "content")
        .agg(F.collect_list("line").alias("lines"))
        .select("doc", "content", F.arrow_udf(_bitmap, "binary")("lines").alias("keep"))
    )


def apply_line_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, out: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`docs` with a column `out`: struct(text, n_lines, n_dropped), the text left and the counts behind it."""
    doc, content, keep = (free_name(docs, f"{out}_{c}") for c in ("doc", "content", "keep"))
    keyed = docs.withColumns({doc: document_id(docs, id_col), content: content_key(docs, text_col)})
    found = bitmaps.select(F.col("doc").alias(doc), F.col("content").alias(content), F.col("keep").alias(keep))
    joined = keyed.join(found.hint("shuffle_hash"), [doc, content], "left")
    apply = F.arrow_udf(_apply, "text string, n_lines long, n_dropped long")
    return joined.withColumn(out, apply(column(joined, text_col).cast("string"), F.col(keep))).drop(doc, content, keep)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """`docs` with the same columns and rows, each text without the lines that an earlier document holds.

    See `line_bitmaps` for which lines go. The other lines stay in order, joined by
    line breaks; a document that loses all of them keeps an empty text.
    """
    out = free_name(docs, "lines")
    cleaned = apply_line_bitmaps(docs, line_bitmaps(docs, id_col, text_col, min_chars), out, id_col, text_col)
    return cleaned.withColumn(text_col, F.col(out)["text"]).drop(out)
