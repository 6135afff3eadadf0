"""Conversation prefix trie: which conversations begin with the same turns, and what sharing them saves.

Each distinct sequence of first turns is a node, known by a digest chained over the turns.
Conversations are dealt to shards of bounded size. A shard enumerates the distinct digests
of its conversations' prefixes and gives each a slot of a minimal perfect hash, verified
against the digest stored there. Counts are scattered into flat arrays by slot and added
up from the deepest nodes to the root through an array of parents' slots.

Shards may share nodes, and their sums are then added. For that, whatever counts once for a node
(the node as a child, as a leaf, its first use of a text) is counted by the smallest
conversation that passes through it. So a first turn that a third of all conversations
share is counted in every shard and never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, stored

ROOT = bytes(16)
#: Rows of a shard that are counted together.
SHARD_ROWS = 500_000
SEED = 42

_PATHS = "conv long, depth long, node binary, parent binary, chars long, ends boolean"
_SUMS = "node binary, n_convs long, n_children long, n_leaves long, saved long"


class SlotTable:
    """A minimal perfect hash: each of n distinct digests, rows of two 64-bit numbers, has its own slot from 0 to n - 1.

    On each level the digests that share their place with no other one take the next slots,
    and the others go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # factors, taken places, slots before each place
        self.digests = np.empty_like(digests)
        rng, used = np.random.default_rng(SEED), 0
        while len(digests):
            factors = rng.integers(0, 2**64, 2, dtype=np.uint64) | np.uint64(1)
            place = self._places(digests, factors, 2 * len(digests))
            taken = np.bincount(place, minlength=2 * len(digests)) == 1
            slot = used + np.cumsum(taken) - taken
            alone = taken[place]
            self.digests[slot[place[alone]]] = digests[alone]
            self.levels.append((factors, taken, slot))
            used += int(alone.sum())
            digests = digests[~alone]

    @staticmethod
    def _places(digests: np.ndarray, factors: np.ndarray, n: int) -> np.ndarray:
        mixed = digests[:, 0] * factors[0] + digests[:, 1] * factors[1]
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(n)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for one that the table doesn't hold."""
        out = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for factors, taken, slot in self.levels:
            place = self._places(digests[open_], factors, len(taken))
            found = taken[place]
            at, slots = open_[found], slot[place[found]]
            same = (self.digests[slots] == digests[at]).all(axis=1)
            out[at[same]] = slots[same]
            open_ = open_[~found]
        return out


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's path from the root, in a partition sorted by conversation and turn."""
    conv, depth, node, held = None, 0, ROOT, None
    for batch in batches:
        rows = [held] if held else []
        for c, turn, chars in zip(*(batch.column(x).to_pylist() for x in ("conv", "turn", "chars")), strict=True):
            if c != conv:
                if rows:
                    rows[-1] = (*rows[-1][:5], True)
                conv, depth, node = c, 0, ROOT
                rows.append((c, 0, ROOT, None, 0, False))
            depth, parent, node = depth + 1, node, hashlib.blake2b(node + turn, digest_size=16).digest()
            rows.append((c, depth, node, parent, chars, False))
        if rows:
            held = rows.pop()
            yield _path_rows(rows)
    if held:
        yield _path_rows([(*held[:5], True)])


def _path_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv", "depth", "node", "parent", "chars", "ends"])


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x or ROOT for x in column.to_pylist()), np.uint64).reshape(-1, 2)


def _count_shard(rows: pa.Table) -> pa.RecordBatch:
    """Sums per node over whole conversations."""
    node, parent = _digests(rows["node"]), _digests(rows["parent"])
    depth, chars = rows["depth"].to_numpy(), rows["chars"].to_numpy()
    owned, leaf = (rows[c].to_numpy() for c in ("owned", "leaf"))
    order = np.lexsort(node.T)
    distinct = node[order[np.concatenate([[True], (node[order[1:]] != node[order[:-1]]).any(axis=1)])]]
    table = SlotTable(distinct)
    slot, above = table.slots(node), table.slots(parent)

    parent_slot, depth_of = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=np.int64)
    parent_slot[slot], depth_of[slot] = above, depth
    convs, children, leaves, saved = np.zeros((4, len(distinct)), dtype=np.int64)
    np.add.at(convs, slot, 1)
    np.add.at(children, above[owned & (depth > 0)], 1)
    np.add.at(leaves, slot[owned & leaf], 1)
    np.add.at(saved, slot[~owned], chars[~owned])
    deepest_first = np.argsort(-depth_of, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth_of[deepest_first])) + 1):
        if depth_of[level[0]]:
            np.add.at(leaves, parent_slot[level], leaves[level])
            np.add.at(saved, parent_slot[level], saved[level])
    return _sums([d.tobytes() for d in table.digests], convs, children, leaves, saved)


def _sums(nodes: list[bytes], *numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), *map(pa.array, numbers)], names=["node", "n_convs", "n_children", "n_leaves", "saved"])


class _LongConversation:
    """Running sums of one conversation that is longer than a shard, its deepest rows first."""

    def __init__(self, conv: int):
        self.conv, self.leaves, self.saved, self.child = conv, 0, 0, 0

    def count(self, rows: pa.Table) -> pa.RecordBatch:
        owned, leaf = (rows[c].to_numpy() for c in ("owned", "leaf"))
        leaves = self.leaves + np.cumsum(owned & leaf)
        saved = self.saved + np.cumsum(np.where(owned, 0, rows["chars"].to_numpy()))
        children = np.concatenate([[self.child], owned[:-1].astype(np.int64)])
        self.leaves, self.saved, self.child = int(leaves[-1]), int(saved[-1]), int(owned[-1])
        return _sums(rows["node"].to_pylist(), np.ones(len(rows), dtype=np.int64), children, leaves, saved)


def _count(shard_rows: int):
    """Count a partition sorted by conversation, deepest rows first, in shards of whole conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, long = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held is not None else []), pa.Table.from_batches([batch])])
            if long:
                own = int((held["conv"].to_numpy() == long.conv).sum())
                if own:
                    yield long.count(held.slice(0, own))
                    held = held.slice(own)
                if not len(held):
                    continue
                long = None
            if len(held) >= shard_rows:
                conv = held["conv"].to_numpy()
                whole = int(np.argmax(conv == conv[-1]))  # the last conversation may go on
                if whole:
                    yield _count_shard(held.slice(0, whole))
                    held = held.slice(whole)
                if len(held) >= shard_rows:
                    long = _LongConversation(int(conv[-1]))
                    yield long.count(held)
                    held = held.slice(len(held))
        if held is not None and len(held):
            yield _count_shard(held)

    return run


class PrefixTrie(NamedTuple):
    """The trie's nodes, and for each conversation the node that it ends at: (node, conv_id)."""

    nodes: DataFrame
    members: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> PrefixTrie:
    """The trie of all conversations' first turns.

    A node is a distinct sequence of first turns, each a role and a text; the root has none.
    Nodes have: node and parent (digests), conv_id (the smallest conversation that begins so),
    depth, parent_conv_id, n_convs (conversations that begin so), n_children, n_leaves
    (nodes without children below it or itself), and saved (characters that need no second
    pass: over the nodes from it down, those of the last text, times the conversations beyond
    the first).

    Turns go by `turn_col`, missing ones first, ties by content; repeated rows are turns of their
    own. A missing role or text is empty. Rows without an id are left out. `conversations`
    names conversations (in `id_col`) that may have no turns, which end at the root. Without any
    conversation there are no nodes.
    """
    role, text = (F.coalesce(column(turns, c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        column(turns, id_col).cast("long").alias("conv"),
        column(turns, turn_col).alias("at"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.char_length(text).cast("long").alias("chars"),
    ).where("conv IS NOT NULL")
    paths = rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("at"), "turn").select("conv", "turn", "chars").mapInArrow(_chain, _PATHS)
    if conversations is not None:
        known = conversations.select(column(conversations, id_col).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        empty = known.join(rows.select("conv").distinct(), "conv", "left_anti")
        paths = paths.unionByName(
            empty.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                         F.lit(0).cast("long").alias("chars"), F.lit(True).alias("ends"))
        )
    paths = stored(paths, "prefixes")
    nodes = stored(
        paths.groupBy("node").agg(F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.first("parent").alias("parent"), F.min("ends").alias("leaf")),
        "prefix-nodes",
    )
    owned = nodes.select("conv", "depth", "leaf", F.lit(True).alias("owned"))
    sums = (
        paths.join(owned, ["conv", "depth"], "left")
        .fillna(False, ["leaf", "owned"])
        .select("conv", "depth", "node", "parent", "chars", "leaf", "owned")
        .repartition("conv")
        .sortWithinPartitions("conv", F.desc("depth"))
        .mapInArrow(_count(shard_rows), _SUMS)
        .groupBy("node")
        .agg(*(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    found = nodes.drop("leaf").join(sums, "node").join(parents, "parent", "left").withColumnRenamed("conv", "conv_id")
    columns = ("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    return PrefixTrie(found.select(*columns), paths.where("ends").select("node", F.col("conv").alias("conv_id")))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, in a partition sorted by node and id; only its state is held."""
    node, state = None, None
    for batch in batches:
        done = []
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i, x in enumerate(nodes) if i == 0 or x != nodes[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(nodes)], strict=True):
            text = ",".join(map(str, ids[start:end])).encode()
            if state and nodes[start] == node:
                state.update(b"," + text)
                continue
            if state:
                done.append((node, state.hexdigest()))
            node, state = nodes[start], hashlib.sha256(text)
        yield _id_hashes(done)
    if state:
        yield _id_hashes([(node, state.hexdigest())])


def _id_hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], names=["node", "ids_sha256"])


def member_hashes(members: DataFrame) -> DataFrame:
    """For each node with members (node, conv_id), the SHA-256 of their ids in order, joined by commas: (node, ids_sha256)."""
    return members.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ids, "node binary, ids_sha256 string")
