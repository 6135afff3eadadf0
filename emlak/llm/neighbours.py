"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Scaling all vectors by the longest one and adding one coordinate puts them on the unit
sphere without changing the order of inner products, so the nearest vectors are also
the ones with the largest product. In each of several tables, a few random Gaussian
projections cut the space into cells. A query visits cells in the order of the chance
that one of its neighbours lies there, until the chances add up to a set success.
Visited vectors are ranked by their exact inner product, and the best of all tables merged.

Every vector is in every table. Cells with many vectors are split over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, stored

TABLES = 4
HASHES = 2
WIDTH = 1.0
#: The chance that all tables together find a neighbour, as estimated.
SUCCESS = 0.97
#: Vectors that show how near neighbours are.
SAMPLE = 2000
#: Most vectors of a cell that one task ranks.
CELL_PART = 8192
QUERY_BLOCK = 256
SEED = 42


@dataclass(frozen=True)
class Index:
    """Projections and offsets of all tables, and the cells in use with their numbers of vectors."""

    longest: float
    projections: np.ndarray  # table, dimension + 1, hash
    offsets: np.ndarray  # table, hash
    similarity: float  # between a query and the last neighbour wanted
    cells: tuple[np.ndarray, ...] = ()  # per table: cell, hash
    sizes: tuple[np.ndarray, ...] = ()

    def project(self, points: np.ndarray, table: int) -> np.ndarray:
        return points @ self.projections[table] + self.offsets[table]

    def parts(self, table: int) -> np.ndarray:
        """Over how many tasks each cell's vectors are split."""
        return -(-self.sizes[table] // CELL_PART)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def _as_queries(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))])


def _below(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about three digits."""
    return 0.5 * (1 + np.tanh(math.sqrt(2 / math.pi) * (x + 0.044715 * x**3)))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared.

    Without missing ones, zero vectors, and vectors with missing or non-finite components or
    another length than most.
    """
    vector = column(vectors, vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    good = vectors.select(column(vectors, id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    length = good.agg(F.mode(F.size("vector"), True)).first()[0]
    return good.where(F.col("vec_id").isNotNull() & (F.size("vector") == F.lit(length)))


def build_index(points: DataFrame, k: int, tables: int = TABLES, hashes: int = HASHES, width: float = WIDTH, seed: int = SEED) -> Index | None:
    """Choose projections and count the vectors of every cell; None for no vectors.

    How near neighbours are is estimated on SAMPLE vectors. Cells are in units of `width`.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n, longest = points.agg(F.count("*"), F.max(norm)).first()
    if not n:
        return None
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    seen = np.array(sample["vector"].tolist(), dtype=np.float64)
    products = _as_queries(seen[:200]) @ _on_sphere(seen, longest).T
    np.fill_diagonal(products, -1)
    rank = min(len(seen), max(1, math.ceil(k * len(seen) / n)))
    similarity = float(np.clip(np.quantile(np.sort(products, axis=1)[:, -rank], 0.1), 0.0, 0.99))

    rng = np.random.default_rng(seed)
    index = Index(longest, rng.normal(size=(tables, seen.shape[1] + 1, hashes)) / width, rng.uniform(size=(tables, hashes)), similarity)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = _on_sphere(_matrix(batch.column("vector")), index.longest)
            for table in range(tables):
                cells, sizes = np.unique(np.floor(index.project(where, table)).astype(np.int32), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([table] * len(cells), pa.int32()), pa.array(cells.tolist(), pa.list_(pa.int32())), pa.array(sizes)],
                    names=["table", "cell", "n"],
                )

    # Points on a sphere reach a fixed number of cells, however many points there are.
    counts = points.mapInArrow(count, "table int, cell array<int>, n long").groupBy("table", "cell").agg(F.sum("n").alias("n"))
    rows = sorted((r.table, tuple(r.cell), r.n) for r in counts.collect())
    by_table = [[r for r in rows if r[0] == table] for table in range(tables)]
    return Index(
        longest, index.projections, index.offsets, similarity,
        tuple(np.array([c for _, c, _ in t]) for t in by_table), tuple(np.array([m for _, _, m in t]) for t in by_table),
    )


def cells_to_visit(index: Index, queries: np.ndarray, table: int, k: int, success: float) -> Iterator[np.ndarray]:
    """For each query the numbers of the cells it visits, in the order of their chances.

    Enough cells to hold k vectors beside the query itself are visited in any case.
    """
    cells, sizes, c = index.cells[table], index.sizes[table], index.similarity
    spread = np.linalg.norm(index.projections[table], axis=0) * math.sqrt((1 - c * c) / len(index.projections[table]))
    for at in index.project(queries, table):
        middle = index.offsets[table] + c * (at - index.offsets[table])
        chance = (_below((cells + 1 - middle) / spread) - _below((cells - middle) / spread)).prod(axis=1)
        order = np.argsort(-chance, kind="stable")
        enough = (np.cumsum(chance[order]) >= success) & (np.cumsum(sizes[order]) > k)
        yield order[: int(np.argmax(enough)) + 1 if enough.any() else len(order)]


def _place(index: Index):
    """Put each vector into its cell of every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where, ids = _on_sphere(_matrix(batch.column("vector")), index.longest), batch.column("vec_id").to_numpy()
            for table, cells in enumerate(index.cells):
                number = {tuple(c): i for i, c in enumerate(cells.tolist())}
                cell = np.array([number[tuple(c)] for c in np.floor(index.project(where, table)).astype(int).tolist()], dtype=np.int64)
                part = ids % index.parts(table)[cell]
                yield _rows(table, cell, part, batch.column("vec_id"), batch.column("vector"))

    return run


def _visit(index: Index, k: int, success: float):
    """Send each query to all parts of the cells it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _as_queries(_matrix(batch.column("vector")))
            for table in range(len(index.cells)):
                parts, row, cell, part = index.parts(table), [], [], []
                for i, visited in enumerate(cells_to_visit(index, queries, table, k, success)):
                    n = parts[visited]
                    row.append(np.full(n.sum(), i))
                    cell.append(np.repeat(visited, n))
                    part.append(np.concatenate([np.arange(m) for m in n]))
                at = pa.array(np.concatenate(row))
                yield _rows(table, np.concatenate(cell), np.concatenate(part), batch.column("vec_id").take(at), batch.column("vector").take(at))

    return run


def _rows(table: int, cell: np.ndarray, part: np.ndarray, ids: pa.Array, vectors: pa.Array) -> pa.RecordBatch:
    place = [pa.array(np.full(len(cell), table, dtype=np.int32)), pa.array(cell.astype(np.int64)), pa.array(part.astype(np.int64))]
    return pa.RecordBatch.from_arrays([*place, ids, vectors], names=["table", "cell", "part", "vec_id", "vector"])


def nearest(points: np.ndarray, ids: np.ndarray, query: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and exact products of the k best points, given their rough scores; ties go to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        close = np.flatnonzero(scores >= least - 1e-9 * max(1.0, abs(least)))
    else:
        close = np.arange(len(scores))
    exact = (points[close] * query).sum(axis=1)  # the same for equal vectors, unlike a matrix product
    best = np.lexsort((ids[close], -exact))[:k]
    return ids[close][best], exact[best]


def _rank(k: int):
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "found": []}
        if points.num_rows and queries.num_rows:
            x, ids = _matrix(points.column("vector").combine_chunks()), points.column("vec_id").to_numpy()
            q, query_ids = _matrix(queries.column("vector").combine_chunks()), queries.column("vec_id").to_numpy()
            for at in range(0, len(q), QUERY_BLOCK):
                rough = q[at : at + QUERY_BLOCK] @ x.T
                for query, query_id, scores in zip(q[at : at + QUERY_BLOCK], query_ids[at : at + QUERY_BLOCK].tolist(), rough, strict=True):
                    others = ids != query_id
                    found, exact = nearest(x[others], ids[others], query, scores[others], k)
                    out["query_id"].append(query_id)
                    out["found"].append([{"order": -s, "vec_id": i} for i, s in zip(found.tolist(), exact.tolist(), strict=True)])
        found_type = pa.list_(pa.struct([("order", pa.float64()), ("vec_id", pa.int64())]))
        return pa.table([pa.array(out["query_id"], pa.int64()), pa.array(out["found"], found_type)], names=["query_id", "found"])

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", success: float = SUCCESS
) -> DataFrame:
    """The k nearest of `vectors` found for each query: (query_id, rank from 1, vec_id, score).

    `queries` has the columns of `vectors`; a vector with a query's id is never its
    neighbour. `score` is the inner product of the original vectors in double precision,
    ranks go from the largest down, ties to smaller ids. Fewer than k rows come back
    only if there are fewer vectors. See `usable` for vectors that take no part.
    """
    points = stored(usable(vectors, id_col, vector_col), "vectors")
    index = build_index(points, k)
    schema = "query_id long, rank int, vec_id long, score double"
    if index is None:
        return vectors.sparkSession.createDataFrame([], schema)
    asked = usable(queries, id_col, vector_col).where(F.size("vector") == index.projections.shape[1] - 1)
    kind = "table int, cell long, part long, vec_id long, vector " + points.schema["vector"].dataType.simpleString()
    per_table = 1 - (1 - success) ** (1 / len(index.cells))
    place = ["table", "cell", "part"]
    found = (
        points.mapInArrow(_place(index), kind)
        .groupBy(*place)
        .cogroup(asked.mapInArrow(_visit(index, k, per_table), kind).groupBy(*place))
        .applyInArrow(_rank(k), "query_id long, found array<struct<order: double, vec_id: long>>")
    )
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.order")).alias("score")
    )
