"""Nearest-neighbour search on Spark.

``block_topk`` is the shared kernel.  The queries and the candidates are dealt into
blocks, and every pair of a query block and a candidate block meets in one task.
Each block is packed into one row, and a replicated nested-loop join brings the
pairs together: tasks read the blocks that they need, so a row is shuffled once and
not once for each block that it meets.  Candidates that belong to groups are dealt
within their group by a hash of their id and meet by ``cogroup``.  A
task compares rows tile by tile with numpy in single precision, which tells the
pairs that can be closer than the k nearest that a query has so far, and measures
these in double precision.  Blocks are as large as ``BLOCK_BYTES``
allows: the fewer there are, the fewer partial lists are shuffled.  A final top-k per query merges the partial lists.

Ties are broken by candidate id after rounding distances to 9 decimals,
inside each block and in the final merge alike, so the result does not
depend on the block layout.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import vectors as V
from inkwell.session import settled, ship_package

METRICS = ("cosine", "euclidean", "inner")
ROUND = 9
# Vectors that one block may hold, comparisons that are worth a task of their own, and the most tasks
# that a search is split into if larger blocks would do.
BLOCK_BYTES = 64 << 20
TASK_PAIRS = 1 << 28
MOST_TASKS = 48
# Rows and columns of the tiles in which a task computes distances.
TILE = (256, 4096)
# Hash tables for approximate search: rows and the most tables tried when choosing them, and the
# number of comparisons that take as long as copying a row into one more table.
SAMPLE_QUERIES = 128
MOST_TABLES = 128
COPY_ROWS = 1000
# Ids with the same set that are compared as one row.
SAME_SET_IDS = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    lists = pa.concat_arrays(column.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _places(rows: np.ndarray, ids: pa.Array, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``rows`` with every place that its id has in the sorted ``names``, by place."""
    known = names.dictionary_encode()
    codes = known.indices.to_numpy()
    code = pc.fill_null(pc.index_in(ids, value_set=known.dictionary), -1).to_numpy()
    first = np.searchsorted(codes, code)
    many = np.searchsorted(codes, code, "right") - first
    place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
    order = np.argsort(place, kind="stable")
    return np.repeat(rows, many)[order], place[order]


class _Side(NamedTuple):
    """Vectors, their squared lengths, and rows in single precision whose products with the other side's rise as distances fall.

    Only sums of a query's and a candidate's squared length count, so each side may have them shifted.
    """
    rows: np.ndarray
    sizes: np.ndarray
    short: np.ndarray

    def part(self, start: int, end: int) -> _Side:
        return _Side(*(x[start:end] for x in self))


def _sides(q: np.ndarray, c: np.ndarray, metric: str, form: np.ndarray | None) -> tuple[_Side, _Side]:
    """Queries and candidates ready to be measured."""
    if metric == "squares":
        (q, sizes), (c, others) = (q[:, :-1], q[:, -1]), (c[:, :-1], c[:, -1])
    elif metric == "euclidean":
        sizes, others = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", c, c)
    else:
        sizes, others = np.zeros(len(q)), np.zeros(len(c))
    q = q if form is None else q @ form
    finite = others[np.isfinite(others)]
    middle = finite.mean() if len(finite) else 0.0
    sizes, others = sizes + middle, others - middle
    with np.errstate(over="ignore", invalid="ignore"):
        return (_Side(q, sizes, np.column_stack([q, np.ones(len(q))]).astype(np.float32)),
                _Side(c, others, np.column_stack([c, others / -2.0]).astype(np.float32)))


def _distances(q: _Side, c: _Side, rows: np.ndarray, columns: np.ndarray, metric: str) -> np.ndarray:
    """The distances of some pairs in double precision."""
    if metric != "euclidean" and 8 * len(rows) > len(q.rows) * len(c.rows):
        products = (q.rows @ c.rows.T)[rows, columns]
    else:
        measured, step = [np.zeros(0)], max(1, 4_000_000 // max(1, q.rows.shape[1]))
        for s in range(0, len(rows), step):
            a, b = q.rows[rows[s:s + step]], c.rows[columns[s:s + step]]
            if metric == "euclidean":
                a = b = a - b
            measured.append(np.einsum("ij,ij->i", a, b))
        products = np.concatenate(measured)
    if metric == "euclidean":
        return np.sqrt(products)
    if metric == "squares":
        return np.sqrt(np.maximum(q.sizes[rows] + c.sizes[columns] - 2.0 * products, 0.0))
    return (1.0 if metric == "cosine" else 0.0) - products


def _closer(q: _Side, c: _Side, metric: str, limit: np.ndarray, slack: np.ndarray, left_out, room: np.ndarray) -> tuple:
    """``(row, column, distance)`` of the pairs closer than the ``limit`` of their row.

    Products in single precision, wrong by up to ``slack``, tell which pairs are worth measuring.
    """
    if metric in ("euclidean", "squares"):
        least = np.where(limit > 0, (q.sizes - limit * np.abs(limit)) / 2.0, np.inf)
    else:
        least = (1.0 if metric == "cosine" else 0.0) - limit
    least = np.nextafter((least - slack).astype(np.float32), np.float32(-np.inf))
    found = np.matmul(q.short, c.short.T, out=room[:len(q.short), :len(c.short)])
    found[left_out] = -np.inf
    # Written so that a product that is no number counts as near.
    some = np.flatnonzero(~(found.max(1) <= least))
    rows, columns = np.divmod(np.flatnonzero(~(found[some] <= least[some, None])), found.shape[1])
    rows = some[rows]
    if len(left_out[0]):
        kept = found[rows, columns] != -np.inf
        rows, columns = rows[kept], columns[kept]
    distances = _distances(q, c, rows, columns, metric)
    near = distances < limit[rows]
    return rows[near], columns[near], distances[near]


def _nearest(q: _Side, c: _Side, k: int, metric: str, given: tuple, left_out: tuple, longest: float) -> tuple:
    """``(row, column, distance)`` of the k nearest of ``c`` to each row of ``q``, ties to the smaller column.

    ``given`` are pairs whose distance is known, and ``left_out`` those not to be measured, by column.
    ``longest`` is the length of the longest candidate in single precision.
    """
    best, more, waiting = given, [], 0
    limit = np.full(len(q.rows), np.inf)
    most = max(TILE[1], 4 * k)
    room = np.empty((len(q.rows), most), np.float32)
    slack = (q.short.shape[1] + 4) * 2.0 ** -24 * 1.01 * longest * _lengths(q.short) + 1e-36
    start, width = 0, 4 * k
    while start < len(c.rows):
        end = min(len(c.rows), start + width)
        a, b = np.searchsorted(left_out[1], [start, end])
        rows, columns, distances = _closer(q, c.part(start, end), metric, limit, slack,
                                           (left_out[0][a:b], left_out[1][a:b] - start), room)
        more.append((rows, columns + start, distances))
        waiting += len(rows)
        start, width = end, min(2 * width, most)
        if start < len(c.rows) and waiting < len(q.rows) * k / 2:
            continue
        rows, columns, distances = (np.concatenate(x) for x in zip(best, *more))
        rounded = np.round(distances, ROUND)
        order = np.lexsort((columns, rounded, rows))
        first = np.searchsorted(rows[order], np.arange(len(q.rows)))
        order = order[np.arange(len(order)) - first[rows[order]] < k]
        best, more, waiting = (rows[order], columns[order], distances[order]), [], 0
        first = np.searchsorted(best[0], np.arange(len(q.rows) + 1))
        full = np.diff(first) == k
        # Later columns lose a tie, so only distances that are smaller once rounded still count.
        limit[full] = rounded[order][first[1:][full] - 1] - 10.0 ** -ROUND / 4
    return best


def _lengths(short: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", short, short, dtype=np.float64))


def _kernel(k: int, metric: str, own: float | None, seen: bool, form: np.ndarray | None):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.take(pc.sort_indices(right["rid"])) if len(right) else right
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            q, c = _sides(_matrix(left["qv"]), _matrix(right["rv"]), metric, form)
            longest = np.fmax.reduce(_lengths(c.short))
            given, left_out = found[0], found[0][:2]
            if seen or own is not None:
                names = pa.concat_arrays(right["rid"].chunks)
                lists = pa.concat_arrays(left["q_seen"].chunks) if seen else None
                rows = pc.list_parent_indices(lists).to_numpy() if seen else np.arange(len(left))
                rows, columns = _places(rows, lists.flatten() if seen else pa.concat_arrays(left["qid"].chunks), names)
                # By query tile, then by column.
                order = np.lexsort((columns, rows // TILE[0]))
                left_out = rows[order], columns[order]
            for s in range(0, len(left), TILE[0]):
                a, b = np.searchsorted(left_out[0] // TILE[0], [s // TILE[0], s // TILE[0] + 1])
                skipped = left_out[0][a:b] - s, left_out[1][a:b]
                if not seen and own is not None and np.isfinite(own):
                    given = (*skipped, np.full(b - a, own))
                rows, columns, distances = _nearest(q.part(s, s + TILE[0]), c, k, metric, given, skipped, longest)
                found.append((rows + s, columns, distances))
        rows, columns, distances = (np.concatenate(x) for x in zip(*found))
        return pa.table({"qid": left["qid"].take(pa.array(rows)), "rid": right["rid"].take(pa.array(columns)), "distance": distances})
    return run


def prepare(vectors: DataFrame, id_col: str, vec_col: str, metric: str) -> DataFrame:
    """``(id, v)`` with doubles; under cosine, unit length with zero vectors dropped."""
    v = V.to_double(F.col(vec_col))
    df = vectors.select(F.col(id_col).alias("id"), v.alias("v"))
    if metric == "cosine":
        n = V.norm(F.col("v"))
        df = df.where(n > 0).select("id", V.divided(F.col("v"), n).alias("v"))
    return df


def _named_sides(queries: DataFrame, corpus: DataFrame, group_cols: list[str], extra: list[str]) -> tuple[DataFrame, DataFrame]:
    """Queries with ``qid, qv`` and candidates with ``rid, rv``, and their further columns."""
    return (queries.select(*group_cols, F.col("id").alias("qid"), F.col("v").alias("qv"), *[F.col(x).alias(f"q_{x}") for x in extra]),
            corpus.select(*group_cols, F.col("id").alias("rid"), F.col("v").alias("rv"),
                          *[F.col(x).alias(f"r_{x}") for x in extra if x in corpus.columns]))


def _block_counts(q: DataFrame, c: DataFrame, blocks, group_cols: list[str]) -> DataFrame:
    """Each group's numbers of query blocks and of candidate blocks, ``_nq`` and ``_nc``."""
    nq = q.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nq"))
    nc = c.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nc"), F.max(F.size("rv")).alias("_w"))
    both = nq.join(nc, group_cols) if group_cols else nq.crossJoin(nc)
    counts = zip(blocks(F.col("_nq"), F.col("_nc"), F.col("_w")), ("_nq", "_nc"))
    return both.select(*group_cols, *[F.greatest(n.cast("int"), F.lit(1)).alias(x) for n, x in counts])


def _packed(rows: DataFrame, blocks: int, name: str) -> DataFrame:
    """``rows`` dealt evenly into ``blocks``, each of them one compressed Arrow table in the column ``name``."""
    def pack(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
                stream.write_table(pa.Table.from_batches(batches).combine_chunks())
            yield pa.record_batch({name: pa.array([buffer.getvalue().to_pybytes()], pa.binary())})
    return rows.repartition(blocks).mapInArrow(pack, f"{name} binary").persist()


def _meeting_blocks(queries: DataFrame, corpus: DataFrame, blocks, extra: list[str], kernel, schema: T.StructType) -> DataFrame:
    """Run ``kernel`` on every pair of a query block and a candidate block, as Arrow tables."""
    def run(batches):
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield from kernel(*(pa.ipc.open_stream(side.as_buffer()).read_all() for side in (left, right))).to_batches()

    ship_package(queries.sparkSession)
    q, c = _named_sides(queries, corpus, [], extra)
    nq, nc = _block_counts(q, c, blocks, []).first()
    # Without the hint, small tables would be broadcast and all be compared in the tasks of one side.
    return _packed(q, nq, "left").crossJoin(_packed(c, nc, "right").hint("shuffle_replicate_nl")).mapInArrow(run, schema)


def _block_pairs(queries: DataFrame, corpus: DataFrame, blocks, group_cols: list[str] | None, extra: list[str]):
    """Every pair of a query block and a candidate block of a group, cogrouped.

    ``blocks`` gives the numbers of query and of candidate blocks from columns with a
    group's numbers of queries and candidates and the length of its vectors.
    """
    g = list(group_cols or [])
    q, c = _named_sides(queries, corpus, g, extra)
    qcols, ccols = [x for x in q.columns if x not in g], [x for x in c.columns if x not in g]
    nb = _block_counts(q, c, blocks, g)
    if g:
        q, c = q.join(nb, g), c.join(nb, g)
    else:
        sizes = {x: F.lit(n) for x, n in zip(("_nq", "_nc"), nb.first())}
        q, c = q.withColumns(sizes), c.withColumns(sizes)
    q = q.select(*[F.col(x).alias(f"l_{x}") for x in g], *qcols,
                 F.pmod(F.xxhash64("qid"), F.col("_nq")).cast("int").alias("l_qb"),
                 F.explode(F.sequence(F.lit(0), F.col("_nc") - 1)).alias("l_cb"))
    c = c.select(*[F.col(x).alias(f"r_{x}") for x in g], *ccols,
                 F.pmod(F.xxhash64("rid"), F.col("_nc")).cast("int").alias("r_cb"),
                 F.explode(F.sequence(F.lit(0), F.col("_nq") - 1)).alias("r_qb"))
    ship_package(queries.sparkSession)
    return (q.groupBy(*[f"l_{x}" for x in g], "l_qb", "l_cb")
             .cogroup(c.groupBy(*[f"r_{x}" for x in g], "r_qb", "r_cb")))


def _even_blocks(block_rows: int):
    return lambda nq, nc, width: (F.ceil(nq / block_rows), F.ceil(nc / block_rows))


def _large_blocks(nq: Column, nc: Column, width: Column) -> tuple[Column, Column]:
    """As few blocks as memory allows, but enough of them to keep many cores busy."""
    most = BLOCK_BYTES / (8 * F.greatest(width, F.lit(1)))
    candidates = F.greatest(F.ceil(nc / most), F.lit(1))
    tasks = F.least(nq.cast("double") * nc / candidates / TASK_PAIRS, MOST_TASKS / candidates)
    return F.greatest(F.ceil(nq / most), F.ceil(tasks)), candidates


def block_apply(queries: DataFrame, corpus: DataFrame, kernel, schema: T.StructType,
                group_cols: list[str] | None = None, block_rows: int = 1024,
                extra: list[str] | None = None) -> DataFrame:
    """Run ``kernel(left_pdf, right_pdf)`` on every (query block, candidate
    block) pair of every group.

    ``queries`` has ``id, v`` (plus ``group_cols`` and ``extra`` columns);
    ``corpus`` the same.  Inside the kernel the left frame has ``qid, qv``
    and the right ``rid, rv`` (extra columns keep their names with ``q_`` /
    ``r_`` prefixes).  Each side of a group is cut into blocks of about
    ``block_rows`` by its own size, so hot groups spread over many tasks and
    a small side costs the other side no copies.
    """
    return _block_pairs(queries, corpus, _even_blocks(block_rows), group_cols, list(extra or [])).applyInPandas(kernel, schema)


def block_topk(queries: DataFrame, corpus: DataFrame, k: int, metric: str = "cosine",
               include_self: bool = True, group_cols: list[str] | None = None,
               block_rows: int | None = None, own: float | None = None, form: np.ndarray | None = None) -> DataFrame:
    """Local top-k lists ``(qid, rid, distance)`` for every query among the
    candidates of its own group(s).

    Blocks have about ``block_rows`` rows, or else as many as memory allows.  With
    ``own``, that is every row's distance to itself.  If queries have an array
    ``seen``, candidates named there are left out.  With a matrix ``form``, the
    product of a query and a candidate is ``q · form · c``.  The metric ``squares`` takes
    vectors that end in their squared length and gives euclidean distances from products.
    """
    if metric not in (*METRICS, "squares"):
        raise ValueError(f"metric must be one of {METRICS}")
    schema = T.StructType([T.StructField("qid", queries.schema["id"].dataType), T.StructField("rid", corpus.schema["id"].dataType),
                           T.StructField("distance", T.DoubleType())])
    seen = "seen" in queries.columns
    blocks = _large_blocks if block_rows is None else _even_blocks(block_rows)
    kernel, extra = _kernel(k, metric, own if include_self else np.inf, seen, form), ["seen"] if seen else []
    if not group_cols:
        return _meeting_blocks(queries, corpus, blocks, extra, kernel, schema)
    return _block_pairs(queries, corpus, blocks, group_cols, extra).applyInArrow(kernel, schema)


def merge_topk(partial: DataFrame, k: int) -> DataFrame:
    """Global top-k per query from partial lists: ``(qid, rank, rid, distance)``."""
    # Dealt by query first, the rows need no second shuffle.
    dedup = partial.repartition("qid").dropDuplicates(["qid", "rid"])
    w = Window.partitionBy("qid").orderBy(F.round("distance", ROUND), F.col("rid"))
    return (dedup.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= k).select("qid", "rank", "rid", "distance"))


def knn(vectors: DataFrame, k: int = 10, metric: str = "cosine", include_self: bool = True,
        id_col: str = "id", vec_col: str = "emb", corpus: DataFrame | None = None,
        block_rows: int | None = None) -> DataFrame:
    """Exact k nearest neighbours of every row of ``vectors`` among ``corpus``
    (default: the same rows).  Returns ``(qid, rank, rid, distance)``."""
    q = prepare(vectors, id_col, vec_col, metric).persist()
    c = q if corpus is None else prepare(corpus, id_col, vec_col, metric).persist()
    return merge_topk(block_topk(q, c, k, metric, include_self, block_rows=block_rows), k)


def nearest_unseen(queries: DataFrame, corpus: DataFrame, k: int, block_rows: int | None = None) -> DataFrame:
    """The ``k`` rows of ``corpus`` closest by cosine to each query, but for those it has ``seen``.

    Both sides have ``id`` and ``emb``; ``seen`` is an array of corpus ids.  Seen
    rows are left out where distances are computed, so long arrays never lengthen
    the lists.  Returns ``(qid, rank, rid, distance)``.
    """
    unit = prepare(queries, "id", "emb", "cosine").join(queries.select("id", "seen"), "id").persist()
    return merge_topk(block_topk(unit, prepare(corpus, "id", "emb", "cosine").persist(), k, block_rows=block_rows), k)


def _projection_keys(v: DataFrame, tables: int, bits: int, dim: int, seed: int) -> DataFrame:
    planes = np.random.default_rng(seed).standard_normal((tables * bits, dim))
    weights = 1 << np.arange(bits, dtype=np.int64)

    def run(frames):
        for frame in frames:
            if len(frame):
                side = np.vstack(frame["v"].to_numpy()) @ planes.T >= 0
                frame["buckets"] = list(side.reshape(len(frame), tables, bits) @ weights)
                yield frame

    schema = T.StructType([*v.schema.fields, T.StructField("buckets", T.ArrayType(T.LongType()))])
    return v.mapInPandas(run, schema).select("id", "v", F.posexplode("buckets").alias("table", "bucket"))


def _agreement(v: DataFrame, k: int, metric: str, seed: int) -> np.ndarray:
    """For the true neighbours of some sampled rows, the chance that a random hyperplane leaves both on one side."""
    queries = v.orderBy(F.xxhash64(F.lit(seed), "id")).limit(SAMPLE_QUERIES)
    near = merge_topk(block_topk(queries, v, k, metric, include_self=False), k).select("qid", "rid")
    cosine = V.dot(F.col("a.v"), F.col("b.v")) / (V.norm(F.col("a.v")) * V.norm(F.col("b.v")))
    rows = (near.join(queries.alias("a"), F.col("qid") == F.col("a.id")).join(v.alias("b"), F.col("rid") == F.col("b.id"))
            .select(F.coalesce(cosine, F.lit(0.0))).collect())
    return 1 - np.arccos(np.clip([r[0] for r in rows], -1, 1)) / np.pi


def hash_tables(agreement: np.ndarray, n: int, recall: float) -> tuple[int, int]:
    """The cheapest ``(tables, bits)`` with which neighbours share a bucket in ``recall`` of all cases.

    ``(1, 0)``, one bucket with all ``n`` rows, is an exact search; it is the
    cheapest for small tables and where neighbours are hardly closer than others.
    """
    best, cost = (1, 0), n + COPY_ROWS
    counts = np.arange(1, MOST_TABLES + 1)
    for bits in range(1, int(np.log2(max(n / 256.0, 1.0))) + 2):
        shared = 1 - ((1 - agreement ** bits) ** counts[:, None]).mean(1)
        for tables in counts[shared >= recall][:1].tolist():
            if tables * (n / 2 ** bits + COPY_ROWS) < cost:
                best, cost = (tables, bits), tables * (n / 2 ** bits + COPY_ROWS)
    return best


def knn_approx(vectors: DataFrame, k: int = 10, metric: str = "cosine", include_self: bool = True,
               id_col: str = "id", vec_col: str = "emb", seed: int = 7, recall: float = 0.98,
               rounds: int = 2, spare: int = 20, block_rows: int | None = None) -> DataFrame:
    """Approximate k nearest neighbours: random-hyperplane buckets seed the
    lists (exact search inside each bucket with the block kernel, so large
    buckets are split, not truncated), then ``rounds`` of neighbour-of-
    neighbour refinement with exact distances.  Lists hold ``spare`` more
    neighbours than asked for until the end, which gives the refinement more
    ways to reach those still missing.  ``(qid, rank, rid, distance)``.

    The buckets alone find ``recall`` of the true neighbours, whatever the
    number of rows: their number and size follow from how close the neighbours
    of a few sampled rows are in the whole table.  Where no hashing would be
    cheaper than comparing all rows, the search is exact.
    """
    v = prepare(vectors, id_col, vec_col, metric).persist()
    dim_row = v.select(F.size("v")).first()
    if dim_row is None:
        return merge_topk(block_topk(v, v, k, metric, include_self), k)
    dim = int(dim_row[0])
    n = v.count()
    tables, bits = (1, 0) if n <= COPY_ROWS else hash_tables(_agreement(v, k, metric, seed), n, recall)
    if not bits:
        return merge_topk(block_topk(v, v, k, metric, include_self, block_rows=block_rows), k)
    hv = _projection_keys(v, tables, bits, dim, seed)
    partial = block_topk(hv, hv, k, metric, include_self, ["table", "bucket"], block_rows)
    cur = merge_topk(partial, k + spare).persist()
    for _ in range(rounds):
        nn = cur.select("qid", "rid")
        two = (nn.alias("a").join(nn.alias("b"), F.col("a.rid") == F.col("b.qid"))
                 .select(F.col("a.qid").alias("qid"), F.col("b.rid").alias("rid")))
        rev = nn.select(F.col("rid").alias("qid"), F.col("qid").alias("rid"))
        cand = two.unionByName(rev).unionByName(nn).distinct()
        if not include_self:
            cand = cand.where(F.col("qid") != F.col("rid"))
        vq = v.select(F.col("id").alias("qid"), F.col("v").alias("qv"))
        vr = v.select(F.col("id").alias("rid"), F.col("v").alias("rv"))
        scored = cand.join(vq, "qid").join(vr, "rid")
        if metric == "cosine":
            dist = 1.0 - V.dot(F.col("qv"), F.col("rv"))
        elif metric == "inner":
            dist = -V.dot(F.col("qv"), F.col("rv"))
        else:
            dist = F.sqrt(F.aggregate(F.zip_with("qv", "rv", lambda a, b: (a - b) * (a - b)),
                                      F.lit(0.0), lambda s, x: s + x))
        nxt = merge_topk(scored.select("qid", "rid", dist.alias("distance")), k + spare).persist()
        cur = nxt
    return cur.where(F.col("rank") <= k)


def explode_neighbors(df: DataFrame, id_col: str = "id", recs: str = "recommendations",
                      dists: str = "distances") -> DataFrame:
    """Parallel id and distance arrays to ``(id, rank, rec_id, distance)``."""
    z = F.arrays_zip(F.col(recs).alias("r"), F.col(dists).alias("d"))
    return df.select(id_col, F.posexplode(z).alias("p", "z")).select(
        id_col, (F.col("p") + 1).cast("int").alias("rank"),
        F.col("z.r").alias("rec_id"), F.col("z.d").alias("distance"))


def collect_neighbors(nn: DataFrame) -> DataFrame:
    """``(qid, rank, rid, distance)`` to ``(id, recommendations, distances)``."""
    s = F.array_sort(F.collect_list(F.struct("rank", "rid", "distance")))
    return (nn.groupBy("qid").agg(s.alias("_l"))
              .select(F.col("qid").alias("id"),
                      F.transform("_l", lambda x: x["rid"]).alias("recommendations"),
                      F.transform("_l", lambda x: x["distance"]).alias("distances")))


def minhash_pairs(baskets: DataFrame, threshold: float = 0.5, seed: int = 11,
                  bands: int = 24, rows: int = 3, id_col: str = "manga_id",
                  items: str = "tags") -> DataFrame:
    """Pairs ``(src, dst, distance)`` of different baskets with Jaccard
    distance at most ``threshold`` (src < dst), found by banded MinHash.
    ``baskets`` has one row for each id.

    Each band's key is a hash of ``rows`` min-hashes; sets sharing a band key
    become candidates, and every candidate is scored by its exact Jaccard
    distance before the threshold is applied.

    Ids with equal sets travel together, up to about ``SAME_SET_IDS`` in a row,
    and two rows are compared only in the first band that they share.  Pairs of
    ids are thus made once, where they are found, and never shuffled.
    """
    b = baskets.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(items)).alias("s")).where(F.size("s") > 0)
    parts = b.groupBy("s").agg(F.ceil(F.count(F.lit(1)) / SAME_SET_IDS).alias("parts"))
    sets = (b.join(parts, "s").groupBy("s", F.pmod(F.xxhash64("id"), "parts").alias("part"))
             .agg(F.sort_array(F.collect_set("id")).alias("ids")))

    def min_hash(h: int):
        return F.array_min(F.transform("s", lambda t: F.xxhash64(F.lit(h), t)))

    keys = [F.xxhash64(*[min_hash(seed * 1000 + band * rows + r) for r in range(rows)]) for band in range(bands)]
    hashed = settled(sets.select("s", "ids", F.array(*keys).alias("keys")), "basket-hashes")
    # A stated number of partitions is not merged: the rows are few, the comparisons among them are not.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = hashed.select("s", "ids", "keys", F.posexplode("keys").alias("band", "key")).repartition(tasks, "band", "key")
    before = [F.slice(f"{side}.keys", F.lit(1), F.col("a.band")) for side in "ab"]
    jd = 1.0 - F.size(F.array_intersect("a.s", "b.s")) / F.size(F.array_union("a.s", "b.s"))
    # Estimates miss that the rows are many times those of the file, so a join left to them may be broadcast.
    found = (banded.alias("a").hint("merge").join(banded.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                                                  & (F.col("a.ids")[0] <= F.col("b.ids")[0]))
             .select(F.col("a.ids").alias("left"), F.col("b.ids").alias("right"), jd.alias("distance"),
                     F.exists(F.zip_with(*before, lambda x, y: x == y), lambda same: same).alias("earlier"))
             .where((F.col("distance") <= threshold + 1e-12) & ~F.col("earlier")))
    pairs = (found.select("right", "distance", (F.col("left")[0] == F.col("right")[0]).alias("own"), F.explode("left").alias("x"))
             .select("distance", "own", "x", F.explode("right").alias("y")))
    return pairs.where(F.when(F.col("own"), F.col("x") < F.col("y")).otherwise(F.col("x") != F.col("y"))).select(
        F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst"), "distance")
