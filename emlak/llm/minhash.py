"""MinHash near-dedup: documents that share most of their word shingles form a group.

A document's signature holds, for each of many universal hash functions, the smallest
hash of its shingles. Two documents agree in one with a chance equal to their Jaccard
similarity. The signature is cut into bands, and documents that agree in a whole band
meet in a bucket. There their signatures are compared, and what looks similar enough is
verified on the full sets of shingles. Links that hold are joined to groups by
alternating large-star and small-star steps.

Documents with equal sets count once. A bucket never becomes one task: it is split into
parts, differently in each band. In a part, each member is linked to its nearest ones and
to the hubs, which together are near all others, not to every member. Hubs of a split
bucket are compared with all of its parts. So thousands of near copies around one
original leave a few links each.

That joins most of what belongs together, and no link is lost by it: in each bucket whose
members are still in several groups, all similar pairs of different groups are then verified,
across its parts too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import NO_ID, column, content_key, document_id, free_name, stored
from emlak.llm.components import connected_components
from emlak.llm.pieces import text_blocks

#: Two documents at a similarity of 0.85 share no band with a chance of 1 in 80,000.
BANDS, BAND_HASHES = 24, 6
SEED = 42
#: Bytes of text looked at together.
BLOCK_BYTES = 4_000_000
#: Members of a part of a bucket. A task compares one part at a time, or two with each other.
PART = 512
#: How far below the wanted similarity a signature's estimate may lie: four standard deviations.
MARGIN = 0.12
#: Links of a member to its nearest ones in a bucket. In one of up to twice as many members, all similar pairs are linked.
NEAREST = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct word shingles, A-Z in lower case.

    Fewer words than a shingle has make one together; no words make none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    owner, words = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
    filled = pc.not_equal(words, "")
    owner, coded = owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], dtype=np.uint64)
    word = distinct[coded.indices.to_numpy()] if len(distinct) else np.empty(0, np.uint64)
    n = np.bincount(owner, minlength=len(texts))
    start = np.cumsum(n) - n

    factor = _MIX
    total = np.zeros(len(word), dtype=np.uint64)
    for i in range(shingle_words):
        total[: len(word) - i] += word[i:] * factor
        factor *= _MIX
    total = _mixed(total)
    sets = []
    for first, size in zip(start.tolist(), n.tolist(), strict=True):
        if size >= shingle_words:
            sets.append(np.unique(total[first : first + size - shingle_words + 1]))
        elif size:
            sets.append(np.array([xxhash.xxh3_64_intdigest(word[first : first + size].tobytes(), seed=size)], dtype=np.uint64))
        else:
            sets.append(total[:0])
    return sets


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and addends of the universal family (a x + b) div 2^32, for x below 2^32."""
    a, b = np.random.default_rng(SEED).integers(0, 2**64, (2, BANDS * BAND_HASHES, 1), dtype=np.uint64)
    return a | np.uint64(1), b


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    a, b = _hash_functions()
    smallest = np.full(len(a), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(smallest, (a * (shingles[at : at + 2048] >> np.uint64(32)) + b).min(axis=1), out=smallest)
    return smallest >> np.uint64(32)


_PRINTS = "doc long, content long, key binary, n_shingles long, buckets array<long>, sketch binary"


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            sets = shingle_sets(block.column("text"), shingle_words)
            signatures = np.array([signature(s) for s in sets], dtype=np.uint64).reshape(-1, BANDS, BAND_HASHES)
            factors = np.random.default_rng(SEED).integers(0, 2**64, (BANDS, BAND_HASHES), dtype=np.uint64) | np.uint64(1)
            buckets = _mixed((signatures * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc"),
                    block.column("content"),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([list(b) for b in buckets], pa.list_(pa.int64())),
                    pa.array([s.astype(np.uint8).tobytes() for s in signatures.reshape(len(sets), -1)], pa.binary()),
                ],
                names=["doc", "content", "key", "n_shingles", "buckets", "sketch"],
            )

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            sets = [s.astype("<u8").tobytes() for s in shingle_sets(block.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(sets, pa.binary())], names=["key", "shingles"])

    return run


def _sketches(column: pa.Array) -> np.ndarray:
    """A signature's last bytes, which are enough to compare it."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def chosen_links(agreement: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs that agree in `least` of their signature or more, those kept: (a, b).

    Each member keeps its NEAREST ones and every hub among them. Hubs are chosen greedily, the
    one that agrees most with the members left first, until each member is one or has one.
    """
    weight = np.where(agreement >= least, agreement, 0.0)
    np.fill_diagonal(weight, 0.0)
    near = weight > 0
    chosen = np.zeros_like(near)
    if len(near) <= 2 * NEAREST:
        chosen = near
    else:
        np.put_along_axis(chosen, np.argsort(-weight, axis=1, kind="stable")[:, :NEAREST], True, axis=1)
        chosen &= near
        left = near.any(axis=1)
        while left.any():
            hub = int(np.argmax(weight @ left))
            chosen[:, hub] |= near[:, hub]
            left &= ~near[:, hub]
            left[hub] = False
    return np.nonzero(np.triu(chosen | chosen.T))


def _whole_groups(of_whole: Callable[[pa.Table], pa.RecordBatch], by: tuple[str, ...]):
    """Apply a function to the rows of a partition sorted by the columns `by`, so that equal ones are always together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            # The last group may go on in the next batch.
            before = np.flatnonzero(np.any([(v := held.column(c).to_numpy()) != v[-1] for c in by], axis=0))
            whole = int(before[-1]) + 1 if len(before) else 0
            if whole:
                yield of_whole(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield of_whole(held)

    return run


def _starts(rows: pa.Table, by: tuple[str, ...]) -> np.ndarray:
    """Where rows begin that differ in `by` from the one before."""
    return np.flatnonzero(np.concatenate([[True], np.any([(v := rows.column(c).to_numpy())[1:] != v[:-1] for c in by], axis=0)]))


def _compare(least: float):
    """Compare the members of each part of a bucket.

    A row without b tells the member of a split bucket's part that is nearest to the others, and how near in all.
    """

    def of_whole_parts(rows: pa.Table) -> pa.RecordBatch:
        bucket, split = rows.column("bucket").to_numpy(), rows.column("split").to_numpy(zero_copy_only=False)
        key, sketch = rows.column("key").combine_chunks(), _sketches(rows.column("sketch").combine_chunks())
        starts = _starts(rows, ("bucket", "part"))
        sizes = np.diff(np.append(starts, len(bucket)))
        two = starts[(sizes == 2) & ~split[starts]]
        two = two[(sketch[two] == sketch[two + 1]).mean(axis=1) >= least]
        a, b, hubs, nearness = [two], [two + 1], [], []
        for at, n in zip(starts[(sizes > 2) | split[starts]].tolist(), sizes[(sizes > 2) | split[starts]].tolist(), strict=True):
            members = sketch[at : at + n]
            agreement = np.stack([(members == one).mean(axis=1, dtype=np.float32) for one in members])
            if split[at]:
                total = agreement.mean(axis=1)
                hubs.append(at + int(np.argmax(total)))
                nearness.append(float(total.max()))
                continue
            x, y = chosen_links(agreement, least)
            a.append(at + x)
            b.append(at + y)
        a, b = np.concatenate(a), np.concatenate(b)
        first = np.concatenate([a, np.array(hubs, dtype=np.int64)])
        return pa.RecordBatch.from_arrays(
            [
                key.take(pa.array(first)),
                pa.concat_arrays([key.take(pa.array(b)), pa.nulls(len(hubs), pa.binary())]),
                pa.array(bucket[first]),
                pa.array(np.concatenate([np.zeros(len(a)), np.array(nearness)])),
            ],
            names=["a", "b", "bucket", "nearness"],
        )

    return of_whole_parts


_COMPARED = "a binary, b binary, bucket long, nearness double"


def _in_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _members(classes: DataFrame) -> DataFrame:
    """The members (bucket, part, split, key, sketch) of all buckets that `classes` (key, buckets, sketch) share."""
    members = classes.select("key", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART)
    shared = members.join(sizes, "bucket").select("bucket", F.pmod(F.xxhash64("key", "bucket"), parts).alias("part"), (parts > 1).alias("split"), "key")
    return stored(shared, "shared-buckets").join(classes.select("key", "sketch"), "key")


def _first_candidates(classes: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of keys whose signatures agree in `least` or more; of split buckets those with the hub."""
    parts = members.select("bucket", "part", "split", "key", "sketch").repartition("bucket", "part").sortWithinPartitions("bucket", "part", "key")
    compared = stored(parts.mapInArrow(_whole_groups(_compare(least), ("bucket", "part")), _COMPARED), "similar-signatures")
    # A split bucket gives one hub per part; the one nearest to its part meets all members of the bucket.
    hubs = compared.where("b IS NULL").groupBy("bucket").agg(F.max_by("a", F.struct("nearness", "a")).alias("hub"))
    met = _in_order(members.where("split").select("bucket", "key").join(hubs, "bucket").where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")))
    sketch = {side: classes.select(F.col("key").alias(side), F.col("sketch").alias(f"sketch_{side}")) for side in "ab"}

    def agrees(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_sketches(a) == _sketches(b)).mean(axis=1) >= least)

    similar = met.join(sketch["a"], "a").join(sketch["b"], "b").where(F.arrow_udf(agrees, "boolean")("sketch_a", "sketch_b"))
    return _in_order(compared.where("b IS NOT NULL").select("a", "b").union(similar.select("a", "b")))


def _verified(percent: int):
    """Whether sets of sorted hashes share `percent` of their union or more."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = (np.frombuffer(s.as_buffer(), dtype="<u8") for s in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return run


_BLOCK = ("bucket", "asking_part", "part")


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, dealt out so that each meets all of other groups: (*_BLOCK, asks, rest, key, group).

    Only members outside a bucket's largest group, the `rest`, ask. Each part of them meets each
    part of the bucket. Small buckets, whose similar pairs have all been verified, are left out.
    """
    grouped = members.select("bucket", "key").join(groups.select("key", F.col("component").alias("group")), "key")
    found = grouped.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket")
    found = found.agg(F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("largest")).where((F.col("largest.n") < F.col("size")) & (F.col("size") > 2 * NEAREST))
    parts, asking_parts = F.ceil(F.col("size") / PART), F.ceil((F.col("size") - F.col("largest.n")) / PART)
    rows = grouped.join(found, "bucket").select("*", parts.alias("parts"), asking_parts.alias("asking_parts"), (F.col("group") != F.col("largest.group")).alias("rest"))
    own, every = (lambda n: F.pmod(F.xxhash64("key", "bucket"), F.col(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)))
    asked = rows.select("bucket", every("asking_parts").alias("asking_part"), own("parts").alias("part"), F.lit(False).alias("asks"), "rest", "key", "group")
    asking = rows.where("rest").select("bucket", own("asking_parts").alias("asking_part"), every("parts").alias("part"), F.lit(True).alias("asks"), "rest", "key", "group")
    return asked.union(asking)


def _join_groups(least: float, percent: int):
    """Links (a, b) between members of different groups whose sets share `percent` of their union or more, one for each two groups that meet."""

    def of_whole_blocks(rows: pa.Table) -> pa.RecordBatch:
        bucket, group = rows.column("bucket").to_numpy(), rows.column("group").to_numpy().copy()
        asks, rest = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "rest"))
        key, sketch = rows.column("key").combine_chunks(), _sketches(rows.column("sketch").combine_chunks())
        buckets = pc.list_flatten(rows.column("buckets")).to_numpy().reshape(-1, BANDS)
        sets = [np.frombuffer(s.as_buffer(), dtype="<u8") for s in rows.column("shingles")]
        size = np.array([len(s) for s in sets])
        starts = _starts(rows, _BLOCK)
        links: list[tuple[int, int]] = []
        for at, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)], strict=True):
            others, band = at + np.flatnonzero(~asks[at:end]), int(np.argmax(buckets[at] == bucket[at]))
            for x in (at + np.flatnonzero(asks[at:end])).tolist():
                near = others[group[others] != group[x]]
                near = near[(sketch[near] == sketch[x]).mean(axis=1) >= least]
                # Members that share several buckets are verified in the first one.
                near = near[(buckets[near] == buckets[x]).argmax(axis=1) == band]
                # Two of the rest both ask; the rows are in order of their keys.
                near = near[~rest[near] | (near > x)]
                if not len(near):
                    continue
                values = np.concatenate([sets[y] for y in near])
                known = sets[x][np.minimum(np.searchsorted(sets[x], values), size[x] - 1)] == values
                both = np.add.reduceat(known, np.cumsum(size[near]) - size[near], dtype=np.int64)
                for y in near[100 * both >= percent * (size[x] + size[near] - both)].tolist():
                    if group[y] != group[x]:
                        links.append((x, y))
                        block = group[at:end]
                        block[block == group[y]] = group[x]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([key.take(pa.array(ends[:, i])) for i in (0, 1)], names=["a", "b"])

    return of_whole_blocks


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of `docs`: (doc, n_shingles, component).

    A document's set holds its distinct shingles of `shingle_words` words, A-Z in lower case;
    fewer words make one shingle. Documents are linked if the shingles they share are at least
    `percent` of a hundred of all that either has. `component` is the smallest id that a document
    reaches over links, itself included. A missing text, or one without words, has an empty set
    and no links. Rows without an id count as one document that comes last and is given back
    without an id. An empty table gives an empty one.
    """
    texts = docs.select(
        document_id(docs, id_col).alias("doc"), content_key(docs, text_col).alias("content"), column(docs, text_col).cast("string").alias("text")
    )
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words), _PRINTS), "signatures")
    # Copies have equal sets, and count once from here on.
    same = prints.where(F.col("key").isNotNull()).groupBy("key")
    first = same.agg(F.min(F.struct("doc", "content")).alias("first"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"))
    classes = stored(first.select("key", F.col("first.doc").alias("node"), F.col("first.content").alias("content"), "buckets", "sketch"), "distinct-sets")
    node = {s: classes.select(F.col("key").alias(s), F.col("node").alias(f"node_{s}")) for s in "ab"}

    def sets_of(keys: DataFrame) -> DataFrame:
        """The sets of shingles with these keys; only their texts are read again."""
        asked = stored(classes.join(keys, "key", "left_semi").select("key", F.col("node").alias("doc"), "content"), "compared-documents")
        found = texts.join(asked.hint("shuffle_hash"), ["doc", "content"]).select("key", "text").mapInArrow(_sets(shingle_words), "key binary, shingles binary")
        return stored(found.dropDuplicates(["key"]), "compared-sets")

    def links(close: DataFrame) -> DataFrame:
        """Pairs of keys as links between documents."""
        return stored(close.join(node["a"], "a").join(node["b"], "b").select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "close-documents")

    def grouped(found: DataFrame) -> DataFrame:
        components = connected_components(found)
        return classes.select("key", "node").join(components, "node", "left").select("key", F.coalesce("component", "node").alias("component"))

    least, members = percent / 100 - MARGIN, _members(classes)
    pairs = stored(_first_candidates(classes, members, least), "candidates")
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    side = {s: sets.select(F.col("key").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"}
    found = links(pairs.join(side["a"], "a").join(side["b"], "b").where(F.arrow_udf(_verified(percent), "boolean")("set_a", "set_b")).select("a", "b"))
    groups = stored(grouped(found), "groups")

    # Most that belongs together is joined now. What is left is compared between groups only, and there without exception.
    apart = stored(_between_groups(members, groups), "members-between-groups")
    blocks = apart.join(classes.select("key", "buckets", "sketch"), "key").join(sets_of(apart.select("key").distinct()), "key")
    blocks = blocks.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK, "key", "asks")
    more = links(blocks.mapInArrow(_whole_groups(_join_groups(least, percent), _BLOCK), "a binary, b binary"))
    if not more.isEmpty():
        groups = grouped(found.union(more))
    doc, component = (F.nullif(F.col(c), F.lit(NO_ID)).alias(c) for c in ("doc", "component"))
    found = prints.select("doc", "key", "n_shingles").join(groups, "key", "left").withColumn("component", F.coalesce("component", "doc"))
    return found.select(doc, "n_shingles", component)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """`docs` with the document of the smallest id of each group of near duplicates; see `near_duplicate_groups`. Ids should be unique."""
    doc = free_name(docs, "doc")
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
    dropped = groups.where(~F.col("doc").eqNullSafe(F.col("component"))).select(F.coalesce("doc", F.lit(NO_ID)).alias(doc)).distinct()
    return docs.withColumn(doc, document_id(docs, id_col)).join(dropped, doc, "left_anti").drop(doc)
