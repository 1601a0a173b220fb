"""Approximate nearest neighbours by a tree of k-means clusters, searched best bin first.

The tree is fitted on a bounded sample; every vector is then put into the
leaf it falls into.  A query keeps the branches it has passed by in a
priority queue and always opens the most promising one next, which puts the
leaves in an order.  How many leaves are visited is calibrated: for some
queries the true neighbours are found by comparing all vectors, and the visits
are widened until the wanted share of these lies in the leaves visited.

Leaves and the queries that visit them meet in parts of bounded size, so a
leaf that holds a large share of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.lineage import stored

#: Vectors that the tree is fitted on.
SAMPLE_ROWS = 20_000
#: Clusters into which a node is split.
BRANCHES = 8
#: Sampled vectors in a leaf, at most, unless they are all equal.
LEAF_ROWS = 256
#: Queries whose true neighbours calibrate the number of visits.
CALIBRATION_QUERIES = 200
RECALL = 0.97
#: Vectors of a leaf, and queries that visit it, that one task compares at a time.
PART_ROWS = 16_384
_BLOCK = 256


class ClusterTree:
    """Nodes in one table: centre, first child (0 for a leaf), number of children, leaf number."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS) -> None:
        self.centres, self.first, self.number, self.leaf = [sample.mean(axis=0)], [0], [0], [-1]
        self.leaves = 0
        random, todo = np.random.default_rng(5), [(0, sample)]
        while todo:
            node, rows = todo.pop()
            groups = self._cluster(rows, branches, random) if len(rows) > leaf_rows else [rows]
            if len(groups) < 2:
                self.leaf[node] = self.leaves
                self.leaves += 1
                continue
            self.first[node], self.number[node] = len(self.centres), len(groups)
            for group in groups:
                todo.append((len(self.centres), group))
                self.centres.append(group.mean(axis=0))
                self.first.append(0)
                self.number.append(0)
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _cluster(rows: np.ndarray, branches: int, random: np.random.Generator) -> list[np.ndarray]:
        centres = np.unique(rows[random.choice(len(rows), branches, replace=False)], axis=0)
        for _ in range(12):
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
            centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        return [rows[nearest == i] for i in np.unique(nearest)]

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node the nearest child."""
        found, todo = np.zeros(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not len(at):
                continue
            if not self.number[node]:
                found[at] = self.leaf[node]
                continue
            children = np.arange(self.first[node], self.first[node] + self.number[node])
            centres = self.centres[children]
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * rows[at] @ centres.T, axis=1)
            todo.extend((child, at[nearest == i]) for i, child in enumerate(children))
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first: always the open branch whose centre has the largest inner product."""
        worth = -(self.centres @ query)
        queue = [(worth[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.number[node]:
                for child in range(self.first[node], self.first[node] + self.number[node]):
                    heapq.heappush(queue, (worth[child], child))
            else:
                yield self.leaf[node]


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The ``k`` rows of largest inner product for each query, itself excepted, ties to smaller ids.

    Gives positions of queries, row ids and scores.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    # Of equal vectors only the first ids can be among the nearest, so many copies of one make no long tie.
    _, same = np.unique(rows, axis=0, return_inverse=True)
    same = same.ravel()
    by_vector = np.argsort(same, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(same[by_vector]) > 0)) if len(same) else np.zeros(0, int)
    place = np.arange(len(same)) - np.repeat(starts, np.diff(np.append(starts, len(same))))
    kept = np.sort(by_vector[place <= k])
    rows, row_ids = rows[kept], row_ids[kept]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries), _BLOCK):
        block, ids = queries[start : start + _BLOCK], query_ids[start : start + _BLOCK]
        rough = block @ rows.T
        rough[ids[:, None] == row_ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(block), -np.inf)
        slack = 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(least), least, 0.0)))
        q, r = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        exact = (block[q] * rows[r]).sum(axis=1)
        best = np.lexsort((row_ids[r], -exact, q))
        q, r, exact = q[best], r[best], exact[best]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < k] + start, row_ids[r[rank < k]], exact[rank < k]))
    return tuple(np.concatenate(part) for part in zip(*found))


class Dealer:
    """Deals vectors and the queries that visit them to tasks of bounded size.

    Small leaves share a task; a leaf with too many rows has its own.  A task
    with too many rows or visitors is cut into a grid, in which each part of
    its rows meets each part of its queries.
    """

    columns = "task int, row_part int, query_part int"

    def __init__(self, sizes: np.ndarray) -> None:
        large = sizes > PART_ROWS
        shared = np.cumsum(np.where(large, 0, sizes)) // PART_ROWS
        self.task_of = np.where(large, shared.max(initial=0) + np.cumsum(large), shared)
        self.row_parts = np.ones(self.task_of.max(initial=0) + 1, dtype=np.int64)
        self.row_parts[self.task_of[large]] = -(-sizes[large] // PART_ROWS)
        self.query_parts = np.ones_like(self.row_parts)

    def set_visitors(self, visitors: dict[int, int]) -> None:
        for task, number in visitors.items():
            self.query_parts[task] = -(-number // PART_ROWS)

    def _deal(self, batch: pa.RecordBatch, task: np.ndarray, own: np.ndarray, other: np.ndarray, names: tuple[str, str]):
        mixed = batch.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        copies = other[task]
        at = np.repeat(np.arange(len(task)), copies)
        part = ((mixed >> np.uint64(32)).astype(np.int64) % own[task])[at]
        met = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
        dealt = {"task": task[at], names[0]: part, names[1]: met}
        keys = ["task", "row_part", "query_part"]
        rest = batch.drop_columns("task") if "task" in batch.schema.names else batch
        columns = [pa.array(dealt[key].astype(np.int32)) for key in keys]
        return pa.RecordBatch.from_arrays([*columns, *rest.take(pa.array(at)).columns], [*keys, *rest.schema.names])

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task = self.task_of[batch.column("leaf").to_numpy()]
            yield self._deal(batch, task, self.row_parts, self.query_parts, ("row_part", "query_part"))

    def queries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task = batch.column("task").to_numpy()
            yield self._deal(batch, task, self.query_parts, self.row_parts, ("query_part", "row_part"))


def _compare_leaves(rows: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    """The best ``k`` that each query finds in the leaves of one task that it visits."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if rows.num_rows and asking.num_rows:
        queries, query_ids = _matrix(asking["vector"].combine_chunks()), asking["vec_id"].to_numpy()
        vectors, row_ids = _matrix(rows["vector"].combine_chunks()), rows["vec_id"].to_numpy()
        leaf, visited = rows["leaf"].to_numpy(), asking["leaves"].combine_chunks()
        wanted, visitor = visited.flatten().to_numpy(), visited.value_parent_indices().to_numpy()
        for each in np.unique(leaf):
            own, other = visitor[wanted == each], np.flatnonzero(leaf == each)
            at, near, scores = nearest(queries[own], query_ids[own], vectors[other], row_ids[other], k)
            found.append((query_ids[own][at], near, scores))
    query, near, score = map(np.concatenate, zip(*found))
    best = np.lexsort((near, -score, query))
    query, near, score = query[best], near[best], score[best]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table({"query_id": query[kept], "vec_id": near[kept], "score": score[kept]})


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of rows whose vector has only finite numbers, not all zero."""
    vector = F.col("embedding")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))
    return good.select("vec_id", vector.alias("vector"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _true_neighbours(placed: DataFrame, queries: np.ndarray, ids: np.ndarray, k: int) -> dict[int, list[int]]:
    """The leaves of the true neighbours of some queries, from all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch.column("vec_id").to_numpy()
            leaf_of = dict(zip(row_ids.tolist(), batch.column("leaf").to_pylist()))
            at, found, scores = nearest(queries, ids, _matrix(batch.column("vector")), row_ids, k)
            leaves = pa.array([leaf_of[i] for i in found.tolist()], pa.int32())
            columns = [pa.array(ids[at]), pa.array(found), pa.array(scores), leaves]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score", "leaf"])

    found = placed.mapInArrow(run, "query_id long, vec_id long, score double, leaf int")
    leaves: dict[int, list[int]] = {}
    for row in _best(found, k).collect():
        leaves.setdefault(row["query_id"], []).append(row["leaf"])
    return leaves


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` (a whole number) and ``embedding``.  Nearness
    is the inner product in double precision, ties go to smaller ids, and a
    query is not its own neighbour.  Null and zero vectors and those with a
    null or non-finite number take no part.  Only vectors of equal length have
    an inner product, so each length is searched by itself.  With fewer vectors than ``k``
    all are returned.  Rows that repeat an id count as one vector each.
    Without vectors or queries the result is empty.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    length = F.size("vector")
    totals = {r["n"]: r["count"] for r in rows.groupBy(length.alias("n")).count().collect()}
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for row in asked.select(length.alias("n")).distinct().collect():
        if row["n"] in totals:
            same = length == row["n"]
            found = found.unionByName(_search(rows.where(same), asked.where(same), totals[row["n"]], k, recall))
    return found


def _search(rows: DataFrame, asked: DataFrame, total: int, k: int, recall: float) -> DataFrame:
    """:func:`search` among ``total`` usable vectors of one length."""
    spark = rows.sparkSession
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = rows.where(drawn < int(min(1.0, SAMPLE_ROWS / total) * 1_000_000) + 1).select("vector").toArrow()
    if not sample.num_rows:  # a handful of rows may all miss the draw
        sample = rows.limit(SAMPLE_ROWS).select("vector").toArrow()
    tree = spark.sparkContext.broadcast(ClusterTree(_matrix(sample["vector"].combine_chunks())))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.value.place(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(place, f"vec_id long, vector {kind}, leaf int")

    chosen = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    chosen_rows, chosen_ids = _matrix(chosen["vector"].combine_chunks()), chosen["vec_id"].to_numpy().astype(np.int64)
    truth = _true_neighbours(placed, chosen_rows, chosen_ids, k)
    needed = []
    for query_id, query in zip(chosen_ids.tolist(), chosen_rows):
        order = {leaf: n for n, leaf in enumerate(tree.value.visits(query), 1)}
        needed.extend(order[leaf] for leaf in truth.get(query_id, []))
    widest = int(np.quantile(needed, recall, method="higher")) if needed else tree.value.leaves
    sizes = np.zeros(tree.value.leaves, dtype=np.int64)
    for row in placed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]

    deal = Dealer(sizes)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Visit the calibrated number of leaves, and on until ``k`` others are in sight; one row for each task."""
        for batch in batches:
            at, tasks, leaves = [], [], []
            for row, query in enumerate(_matrix(batch.column("vector"))):
                seen, visited = 0, {}
                for number, leaf in enumerate(tree.value.visits(query)):
                    if number >= widest and seen > k:
                        break
                    seen += sizes[leaf]
                    visited.setdefault(deal.task_of[leaf], []).append(leaf)
                at += [row] * len(visited)
                tasks += visited.keys()
                leaves += visited.values()
            columns = [*batch.take(pa.array(at, pa.int64())).columns, pa.array(tasks, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(leaves, pa.list_(pa.int32()))], ["vec_id", "vector", "task", "leaves"]
            )

    asking = asked.select(F.col("vec_id").cast("long"), "vector")
    visiting = stored(asking.mapInArrow(visit, f"vec_id long, vector {kind}, task int, leaves array<int>"))
    deal.set_visitors({row["task"]: row["count"] for row in visiting.groupBy("task").count().collect()})
    left = placed.mapInArrow(deal.rows, f"{deal.columns}, vec_id long, vector {kind}, leaf int")
    right = visiting.mapInArrow(deal.queries, f"{deal.columns}, vec_id long, vector {kind}, leaves array<int>")
    keys = ["task", "row_part", "query_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda rows, asking: _compare_leaves(rows, asking, k), "query_id long, vec_id long, score double"
    )
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
