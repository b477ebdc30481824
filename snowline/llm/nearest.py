"""Approximate nearest neighbours with learned partitions.

A bounded sample of vectors is linked to its nearest neighbours; that graph is split into
partitions of equal size that cut few links. A small classifier learns which partition a
vector belongs to. It assigns every row of the table, and it routes each query to its most
probable partitions, whose vectors are then ranked by exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import drawn

SAMPLE = 12_000  # vectors that the partitions are learned from, about
PARTITION_ROWS = 4_000  # aimed at; there are 4 to 64 partitions: with more, the sample teaches too little of each
NEIGHBOURS = 10
COVERED = 0.995  # a query visits partitions until their probabilities reach this, and
LEAST_VISITED = 1 / 3  # at least this share of all partitions, and three
SLICE_ROWS = 32_768  # rows of a partition that one task compares at a time
BLOCK_QUERIES = 32_768  # queries that it compares them with, about


def valid_vectors(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """(id, vector) of the rows with an id and finite components, not all of them zero."""
    rows = rows.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances up to rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def split_graph(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Partitions of near-equal size of the neighbour graph.

    Starts from halves along the direction of greatest spread, then lets vectors move to
    where most of their neighbours are, largest gain first, while there is room.
    """
    n = len(vectors)
    near = np.concatenate([np.argpartition(distances(vectors[at : at + 500], vectors), min(NEIGHBOURS, n - 1), axis=1)[:, : NEIGHBOURS + 1].copy() for at in range(0, n, 500)])
    part = np.zeros(n, np.int64)

    def halve(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[rows] = first
            return
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows = rows[np.argsort(along, kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        halve(rows[:cut], first, left)
        halve(rows[cut:], first + left, count - left)

    halve(np.arange(n), 0, parts)
    most = int(np.ceil(1.1 * n / parts))
    for _ in range(15):
        votes = np.bincount((np.arange(n)[:, None] * parts + part[near]).ravel(), minlength=n * parts).reshape(n, parts)
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: (gain > 0).sum()].tolist():
            if size[wish[row]] < most:
                size[part[row]] -= 1
                size[wish[row]] += 1
                part[row] = wish[row]
                moved += 1
        if not moved:
            break
    return part


def learn_partitions(sample: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """A softmax classifier of the graph's partitions, fitted with Adam."""
    part = split_graph(sample, parts)
    mean, scale = sample.mean(axis=0), sample.std(axis=0) + 1e-12
    x = np.append((sample - mean) / scale, np.ones((len(sample), 1)), axis=1)
    target = np.eye(parts)[part]
    weights = np.zeros((x.shape[1], parts))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 151):
        slope = x.T @ (softmax(x @ weights) - target) / len(x) + 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return {"mean": mean, "scale": scale, "weights": weights}


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def probabilities(vectors: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    return softmax((vectors - model["mean"]) / model["scale"] @ model["weights"][:-1] + model["weights"][-1])


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def compare(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of each query by exact distance, ties to the smaller id; never itself."""
    ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
    found: list[tuple[np.ndarray, ...]] = []
    if len(ids) and queries.num_rows:
        # Of equal vectors only the first k + 1 ids can be among the nearest.
        same = np.unique(vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel(), return_inverse=True)[1].ravel()
        order = np.lexsort((ids, same))
        order = order[np.append(True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0))]
        start = np.flatnonzero(np.append(True, np.diff(same[order]) != 0))
        rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
        keep = np.sort(order[rank <= k])
        ids, vectors = ids[keep], vectors[keep]
        asked, wanted = queries["id"].to_numpy(), matrix(queries["vector"])
        for at in range(0, len(asked), 128):
            rough = distances(wanted[at : at + 128], vectors)
            last = np.partition(rough, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
            slack = 1e-9 * (np.abs(rough).max(axis=1) + 1)
            query, row = np.nonzero(rough <= (last + slack)[:, None])
            exact = np.sqrt(((wanted[at + query] - vectors[row]) ** 2).sum(axis=1))
            other = asked[at + query] != ids[row]
            query, row, exact = query[other], row[other], exact[other]
            order = np.lexsort((ids[row], exact, query))
            query, row, exact = query[order], row[order], exact[order]
            begin = np.searchsorted(query, query)
            best = np.arange(len(query)) - begin < k
            found.append((asked[at + query[best]], ids[row[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 10, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` near rows of each query by Euclidean distance.

    Rows and queries that are null, zero or not finite take no part, nor do those of another
    length than most valid rows have (of equally frequent lengths the least counts). A row
    with the query's own id is no candidate. Partitions are compared in slices, so a vector
    with many copies is spread over tasks.
    """
    spark = rows.sparkSession
    rows = valid_vectors(rows, row_id, vector)
    sizes = {row.size: row["count"] for row in rows.groupBy(F.size("vector").alias("size")).count().collect()}
    size = min(sizes, key=lambda size: (-sizes[size], size), default=0)
    rows, total = rows.where(F.size("vector") == size), sizes.get(size, 0)
    sample = matrix(rows.where(drawn(SAMPLE / max(total, 1), "id")).select("vector").toArrow()["vector"])
    sample = np.unique(sample, axis=0)
    parts = min(64, max(4, total // PARTITION_ROWS), max(1, len(sample) // 20))
    model = spark.sparkContext.broadcast(learn_partitions(sample, parts) if parts > 1 else None)

    @F.pandas_udf("array<int>")
    def routes(vectors, exhaustive):
        import pandas as pd

        if model.value is None:
            return pd.Series([[0]] * len(vectors), dtype=object)
        if not len(vectors):
            return pd.Series([], dtype=object)
        share = probabilities(np.stack(vectors.to_numpy()), model.value)
        order = np.argsort(-share, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(share, order, axis=1), axis=1)
        visits = np.maximum((reached < COVERED).sum(axis=1) + 1, max(3, int(np.ceil(LEAST_VISITED * share.shape[1]))))
        return pd.Series([o[: v if many else 1].tolist() for o, v, many in zip(order, visits, exhaustive)], dtype=object)

    placed = rows.withColumn("part", routes("vector", F.lit(False))[0])
    sizes = {row.part: row["count"] for row in placed.groupBy("part").count().collect()}
    slices = F.create_map(*[F.lit(x) for part in range(parts) for x in (part, -(-sizes.get(part, 1) // SLICE_ROWS))])
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("id"), slices[F.col("part")]).cast("int"))
    asked = valid_vectors(queries, row_id, vector).where(F.size("vector") == size).dropDuplicates(["id"]).withColumn("part", F.explode(routes("vector", F.lit(True))))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), slices[F.col("part")] - 1)))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def ranked(_key, left: pa.Table, right: pa.Table) -> pa.Table:
        return compare(left, right, k)

    found = asked.groupBy("part", "slice", "block").cogroup(placed.groupBy("part", "slice", "block")).applyInArrow(ranked, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
