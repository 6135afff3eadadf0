"""SimHash near-dedup: documents whose 64-bit fingerprints differ in a few bits form a group.

Fingerprints that differ in at most d bits share at least 8 - d of their 8 bytes, each
at its own position. So every distinct fingerprint is posted once for each choice of
8 - d positions, under those positional bytes: fingerprints that meet in a list have
reached the guaranteed number of shared bytes, and no pair below it is ever formed.
Members of a list differ in the d other bytes only, where the exact bit distance is
verified. A list leaves one link per member to its part of the group, never a link
per pair, so thousands of near copies stay as cheap as a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import NO_ID, column, content_key, document_id, free_name, stored
from emlak.llm.components import connected_components

SEED = 42
BLOCK = 1 << 16  # shingles looked at together


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, A-Z in lower case; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("content"), pa.array(found.view(np.int64))],
                names=["doc", "content", "fingerprint"],
            )

    return run


def _near_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of indexes whose distinct values differ in at most max_bits bits."""
    n = len(values)
    if n <= 64:
        return np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits)
    # In a long list, look each value's possible neighbours up instead of comparing all pairs.
    differing = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << i for i in range(64) if differing >> i & 1]
    order = np.argsort(values)
    ranked = values[order]
    a, b = [], []
    for flips in range(1, max_bits + 1):
        for chosen in combinations(bits, flips):
            wanted = values ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(ranked, wanted), n - 1)
            found = np.flatnonzero(ranked[at] == wanted)
            a.append(found)
            b.append(order[at[found]])
    return np.concatenate(a), np.concatenate(b)


def _smallest_linked(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value the index of the first value it can reach over links of at most max_bits bits."""
    a, b = _near_pairs(values, max_bits)
    label = np.arange(len(values))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(max_bits: int):
    """Link the members of each list of a partition sorted by list."""

    def of_whole_lists(part: np.ndarray, rest: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (rest[1:] != rest[:-1])]))
        sizes = np.diff(np.append(starts, len(part)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= max_bits]
        a, b = [node[pairs]], [node[pairs + 1]]
        for at, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            first = _smallest_linked(value[at : at + n], max_bits)
            moved = np.flatnonzero(first != np.arange(n))
            a.append(node[at + moved])
            b.append(node[at + first[moved]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, dtype=t) for t in (np.int32, np.int64, np.uint64, np.int64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "bytes", "fingerprint", "node")]
            new[2] = new[2].view(np.uint64)
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            # The last list may go on in the next batch.
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield of_whole_lists(*(x[:whole] for x in held))
                held = [x[whole:] for x in held]
        if len(held[0]):
            yield of_whole_lists(*held)

    return run


def fingerprint_links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all of `nodes` (node, fingerprint) at most max_bits apart.

    Fingerprints must be distinct. A list holds at most 256 ** max_bits of them.
    """
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must lie between 1 and 7")
    posted = [
        F.struct(
            F.lit(k).alias("part"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(positions)))).alias("bytes"),
        )
        for k, positions in enumerate(combinations(range(8), 8 - max_bits))
    ]
    return (
        nodes.select("node", "fingerprint", F.inline(F.array(*posted)))
        .repartition("part", "bytes")
        .sortWithinPartitions("part", "bytes")
        .mapInArrow(_links(max_bits), "a long, b long")
    )


def _mask(positions: tuple[int, ...]) -> int:
    return sum(0xFF << 8 * i for i in positions)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: (doc, content, fingerprint, component).

    Two documents are linked when their fingerprints differ in at most `max_bits`
    bits, and `component` is the smallest id that a document reaches over any number
    of links, itself included. Texts without words have fingerprint 0 and are linked
    like any other. `doc` is the id and `content` a hash of the text. Rows without an
    id count as one document that comes last and is given back without an id.
    """
    prints = stored(
        docs.select(
            document_id(docs, id_col).alias("doc"),
            content_key(docs, text_col).alias("content"),
            column(docs, text_col).cast("string").alias("text"),
        ).mapInArrow(_fingerprints(shingle_words), "doc long, content long, fingerprint long"),
        "fingerprints",
    )
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("node")), "fingerprint-nodes")
    # An id repeated with other texts links their fingerprints too: it is one document.
    components = connected_components(fingerprint_links(nodes, max_bits))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    doc, component = (F.nullif(F.col(c), F.lit(NO_ID)).alias(c) for c in ("doc", "component"))
    return prints.join(groups, "fingerprint").select(doc, "content", "fingerprint", component)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """`docs` with the document of the smallest id of each group of near duplicates; see `near_duplicate_groups`.

    A row that repeats another one's id and text goes as well.
    """
    doc, content = free_name(docs, "doc"), free_name(docs, "content")
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.where(~F.col("doc").eqNullSafe(F.col("component"))).select(
        F.coalesce("doc", F.lit(NO_ID)).alias(doc), F.col("content").alias(content)
    )
    return (
        docs.withColumns({doc: document_id(docs, id_col), content: content_key(docs, text_col)})
        .join(dropped.distinct(), [doc, content], "left_anti")
        .dropDuplicates([doc, content])
        .drop(doc, content)
    )
