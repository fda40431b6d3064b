"""Nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into partitions of equal size
that separate few neighbours.  A small neural classifier learns to tell a
vector's partition.  It places every vector in its most probable one and sends a
query to several, whose vectors are then ranked by their exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from inkwell.llm.tables import stored, table

# Vectors that the partitions are learnt from, whatever the input.
SAMPLE = 8192
# There are at least 32 partitions, and so many that none need hold more than about this.
PART_VECTORS = 1 << 15
NEIGHBOURS = 10
HIDDEN = 128
# Share of true neighbours within the sample that the visited partitions must hold.
RECALL = 0.97
# Vectors and queries that meet in one task.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    k = min(k, len(vectors) - 1)
    squares = (vectors ** 2).sum(1)
    out = np.empty((len(vectors), k), np.int64)
    for low in range(0, len(vectors), 512):
        part = vectors[low:low + 512]
        distance = squares - 2 * part @ vectors.T
        distance[np.arange(len(part)), np.arange(low, low + len(part))] = np.inf
        out[low:low + 512] = np.argpartition(distance, k - 1, 1)[:, :k] if k else 0
    return out


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size by repeated halving.

    Each half is found from the second eigenvector of the neighbour averages,
    cut at its median, and then improved by swaps that keep the balance.
    """
    n, k = graph.shape
    source, target = np.repeat(np.arange(n), k), graph.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    part = np.zeros(n, np.int64)
    draw = np.random.default_rng(seed)
    for _ in range(parts.bit_length() - 1):
        inner = part[source] == part[target]
        a, b = source[inner], target[inner]
        degree = np.bincount(a, minlength=n) + 1
        size = np.bincount(part)
        value = draw.standard_normal(n)
        for _ in range(60):
            value = (value + np.bincount(a, value[b], n)) / degree
            mean = np.bincount(part, value * degree) / np.bincount(part, degree)
            value -= mean[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        first = np.cumsum(size) - size
        upper = np.empty(n, bool)
        upper[order] = np.arange(n) - first[part[order]] >= (size[part[order]] + 1) // 2
        for _ in range(10):
            across = np.bincount(a, upper[a] != upper[b], n)
            gain = 2 * across - (degree - 1)
            swap = np.zeros(n, bool)
            for p in range(len(size)):
                own = np.flatnonzero(part == p)
                sides = [own[upper[own] == side] for side in (False, True)]
                low, high = (x[np.argsort(-gain[x], kind="stable")] for x in sides)
                pairs = min(len(low), len(high))
                better = np.flatnonzero(gain[low[:pairs]] + gain[high[:pairs]] <= 0)
                # Half of the promising swaps at a time, as neighbours change together.
                count = (int(better[0]) if len(better) else pairs) // 2
                swap[low[:count]] = swap[high[:count]] = True
            if not swap.any():
                break
            trial = upper ^ swap
            if (trial[a] != trial[b]).sum() >= (upper[a] != upper[b]).sum():
                break
            upper = trial
        part = 2 * part + upper
    return part


@dataclass
class Router:
    """A network of one hidden layer that rates the partitions for a vector."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]
    visited: int = 1

    def rate(self, vectors: np.ndarray) -> np.ndarray:
        hidden, bias, out, last = self.layers
        return np.maximum((vectors - self.centre) / self.scale @ hidden + bias, 0) @ out + last


def train_router(vectors: np.ndarray, part: np.ndarray, parts: int, graph: np.ndarray, seed: int = 0) -> Router:
    """Learn each vector's partition, blended with those of its neighbours."""
    draw = np.random.default_rng(seed)
    goal = np.zeros((len(vectors), parts))
    goal[np.arange(len(vectors)), part] = 0.5 if graph.shape[1] else 1.0
    for column in graph.T:
        np.add.at(goal, (np.arange(len(vectors)), part[column]), 0.5 / graph.shape[1])
    layers = [draw.standard_normal((vectors.shape[1], HIDDEN)) / np.sqrt(vectors.shape[1]), np.zeros(HIDDEN),
              draw.standard_normal((HIDDEN, parts)) / np.sqrt(HIDDEN), np.zeros(parts)]
    router = Router(vectors.mean(0), float(vectors.std()) or 1.0, layers)
    inputs = (vectors - router.centre) / router.scale
    means, squares = ([np.zeros_like(x) for x in layers] for _ in range(2))
    step = 0
    for _ in range(30):
        for rows in np.array_split(draw.permutation(len(inputs)), -(-len(inputs) // 256)):
            hidden = np.maximum(inputs[rows] @ layers[0] + layers[1], 0)
            rate = hidden @ layers[2] + layers[3]
            rate = np.exp(rate - rate.max(1, keepdims=True))
            error = (rate / rate.sum(1, keepdims=True) - goal[rows]) / len(rows)
            back = error @ layers[2].T * (hidden > 0)
            step += 1
            for k, slope in enumerate((inputs[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                layers[k] -= 0.003 * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
    rates = router.rate(vectors)
    order = np.argsort(-rates, 1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(parts)[None, :], 1)
    # The rank at which each neighbour's own partition is visited.
    needed = np.sort(place[np.arange(len(vectors))[:, None], order[:, 0][graph]].ravel())
    router.visited = int(needed[min(len(needed) - 1, int(RECALL * len(needed)))]) + 1 if len(needed) else parts
    return router


def learn_partitions(sample: np.ndarray, parts: int) -> Router:
    """Partitions and their router from a sample of vectors, one row each."""
    graph = neighbour_graph(sample, NEIGHBOURS)
    return train_router(sample, balanced_parts(graph, parts), parts, graph)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def _assign(router: Router, visited: int, sizes: np.ndarray | None = None, least: int = 0):
    """The likeliest ``visited`` partitions of each vector, and further ones until their ``sizes`` add up to ``least``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                parts = np.argsort(-router.rate(_matrix(batch.column("vector"))), 1, kind="stable").astype(np.int32)
                needed = np.full(len(parts), visited)
                if sizes is not None:
                    needed = np.maximum(needed, (np.cumsum(sizes[parts], 1) < least).sum(1) + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"),
                     pa.array([own[:n] for own, n in zip(parts, needed)], pa.list_(pa.int32()))],
                    ["vec_id", "vector", "parts"])
    return run


def _nearest(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, vectors = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"))
            for query, vector in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector"))):
                distance = np.sqrt(((vectors - vector) ** 2).sum(1))
                distance[ids == query] = np.inf
                limit = np.partition(distance, k - 1)[k - 1] if k < len(distance) else np.inf
                near = np.flatnonzero((distance <= limit) & (distance < np.inf))
                near = near[np.argsort(distance[near], kind="stable")[:k]]
                found += [(query, int(ids[i]), float(distance[i])) for i in near]
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()),
                         "vec_id": pa.array([f[1] for f in found], pa.int64()),
                         "score": pa.array([f[2] for f in found], pa.float64())})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int | None = None) -> DataFrame:
    """Find about the ``k`` nearest rows of ``vectors`` to every row of ``queries``.

    Both have ``vec_id`` (integer) and ``embedding`` (an array of numbers); a query
    is no neighbour of rows with its own id.  Nearness is the Euclidean distance in
    double precision.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the distance; ties go to the smaller ``vec_id``.

    Rows take no part if the id or vector is null, or the vector is zero, holds a
    null or non-finite component, or has another length than most.  Rows that
    repeat an id count once, with any one of their vectors.  The partitions (``parts``, a power
    of two; more for larger tables by default) are learnt from about ``SAMPLE`` vectors.
    Queries visit as many as the sample's neighbours need, so recall is alike at every
    size, and further ones until these hold ``k`` other vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])

    everything = usable(vectors)
    count = everything.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if count is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    everything = everything.where(F.size("vector") == count["size"])
    share = min(1.0, SAMPLE / count["count"])
    sample = everything.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20))).toArrow()
    if parts is None:
        parts = 1 << max(5, (count["count"] // PART_VECTORS).bit_length())
    while parts > 1 and parts * 16 > sample.num_rows:
        parts //= 2
    if sample.num_rows > 1:
        router = learn_partitions(_matrix(sample.sort_by("vec_id").column("vector")), parts)
    else:
        router = Router(np.zeros(count["size"]), 1.0, [np.zeros((count["size"], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    placed = "vec_id long, vector array<double>, parts array<int>"
    index = stored(everything.mapInArrow(_assign(router, 1), placed)
                   .select("vec_id", "vector", F.col("parts")[0].alias("part")), "vector-index")
    sizes = np.zeros(parts, np.int64)
    for part, size in index.groupBy("part").count().collect():
        sizes[part] = size
    asked = stored(usable(queries).where(F.size("vector") == count["size"])
                   .mapInArrow(_assign(router, router.visited, sizes, k + 1), placed)
                   .select("vec_id", "vector", F.explode("parts").alias("part")), "vector-queries")
    # Large partitions and query sets meet block by block.
    split = lambda rows, most, name: rows.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = F.broadcast(split(index, BLOCK_VECTORS, "blocks").join(split(asked, BLOCK_QUERIES, "turns"), "part"))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    index = index.join(blocks, "part").select("part", own("blocks").alias("block"), every("turns").alias("turn"), "vec_id", "vector")
    asked = asked.join(blocks, "part").select("part", every("blocks").alias("block"), own("turns").alias("turn"), "vec_id", "vector")
    cell = ["part", "block", "turn"]
    found = asked.groupBy(cell).cogroup(index.groupBy(cell)).applyInArrow(
        _nearest(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings to each one whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
