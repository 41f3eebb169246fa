"""Approximate nearest neighbours by inner product, from one small-world graph per shard.

Equal vectors count once. The different ones are dealt into shards of a bounded
size by a hash, and every shard gets a graph of its own (see
:mod:`pairbook.llm.small_world`), stored as a table with a row for each node: its
vector, its smallest ids and its neighbours in a flat array. Every query is
answered by every shard, and the answers are merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairbook.llm.small_world import LINKS, SmallWorld
from pairbook.llm.storage import stored

SHARD_ROWS = 10_000  # about so many different vectors in a shard
BLOCK_ROWS = 100_000  # about so many queries that meet a shard in one task
WIDTH = 160  # nodes that a search keeps; more find more of the true neighbours
SEARCHES = 2_000  # queries that a task answers at a time
PRODUCTS = 1 << 22  # components that a task multiplies at a time
TASKS = 3  # partitions for each shard, so that few of them share one
NODES = "shard int, node int, vec_id array<long>, embedding array<double>, neighbours array<int>"
FOUND = "query_id long, vec_id long, score double"


def _usable(embedding: str = "embedding") -> Column:
    """Not null, not zero, without null or non-finite components."""
    infinite = F.lit(float("inf"))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.where(_usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten()).reshape(len(column), -1)


def _build(rows: pa.Table) -> pa.Table:
    """One shard's graph; nodes go in the order of a hash, so that a repeated task builds the same one."""
    rows = rows.sort_by("place")
    graph = SmallWorld(_matrix(rows.column("embedding")))
    neighbours: list[list[np.ndarray]] = [[] for _ in range(rows.num_rows)]
    for links in reversed(graph.layers):
        for node, own in enumerate(links):
            neighbours[node].append(own)
    flat = pa.array([np.concatenate(own) for own in neighbours], pa.list_(pa.int32()))
    node = pa.array(np.arange(rows.num_rows, dtype=np.int32))
    return pa.table([rows.column("shard"), node, rows.column("vec_id"), rows.column("embedding"), flat], ["shard", "node", "vec_id", "embedding", "neighbours"])


def build_index(rows: DataFrame, top: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs of all shards of `rows` (``vec_id``, ``embedding``), for searches of up to `top` neighbours.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those without an id or of another length than most.
    """
    vectors = _vectors(rows)
    # Of equal vectors only the smallest ids can be among the nearest; one more makes up for the query itself.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("copy", copy).where(F.col("copy") <= top + 1)
    different = stored(few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_id")), "vectors")
    count, length = different.agg(F.count(F.lit(1)), F.mode(F.size("embedding"))).first()
    place = F.xxhash64("embedding")
    shards = -(-count // shard_rows) or 1
    shard = F.pmod(F.xxhash64("embedding", F.lit(1)), F.lit(shards)).cast("int")
    dealt = different.where(F.size("embedding") == F.lit(length)).select(shard.alias("shard"), place.alias("place"), "vec_id", "embedding")
    # A given number of partitions stays: shards are small but take long, so each should have a task.
    return stored(dealt.repartition(TASKS * shards, "shard").groupBy("shard").applyInArrow(_build, NODES), "vector-index")


def load_graph(rows: pa.Table) -> tuple[SmallWorld, np.ndarray]:
    """A shard's graph, and its original vectors, from the rows of :func:`build_index`."""
    vectors = _matrix(rows.column("embedding"))
    flat = rows.column("neighbours").combine_chunks()
    lengths, values = flat.value_lengths().to_numpy(), flat.flatten().to_numpy()
    starts, width = np.cumsum(lengths) - lengths, 2 * LINKS
    layers = []
    for k in range(int(lengths.max()) // width):
        nodes = np.flatnonzero(lengths > k * width)
        layers.append(values[starts[nodes, None] + k * width + np.arange(width)])
    return SmallWorld(vectors, layers[::-1]), vectors


def _scores(wanted: np.ndarray, row: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The inner products of ``wanted[row]`` and ``vectors[nodes]``, without holding all these vectors at once."""
    step = max(1, PRODUCTS // vectors.shape[1])
    parts = [slice(start, start + step) for start in range(0, row.size, step)]
    return np.concatenate([np.einsum("ij,ij->i", wanted[row[part]], vectors[nodes[part]]) for part in parts] or [np.zeros(0)])


def _search(shard: pa.Table, queries: pa.Table, top: int, width: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not shard.num_rows or not queries.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
    shard = shard.sort_by("node")
    graph, vectors = load_graph(shard)
    ids = shard.column("vec_id").combine_chunks()
    copies, first, ids = ids.value_lengths().to_numpy(), ids.offsets.to_numpy(), ids.values.to_numpy()

    def answer(some: pa.Table) -> pa.Table:
        query_ids, wanted = some.column("query_id").to_numpy(), _matrix(some.column("embedding"))
        nodes, _ = graph.search(wanted, max(width, top + 1))
        row, column = np.nonzero(nodes >= 0)
        nodes = nodes[row, column]
        score = _scores(wanted, row, vectors, nodes)
        count = copies[nodes]
        vec_id = ids[np.repeat(first[nodes] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        row, score = np.repeat(row, count), np.repeat(score, count)
        other = vec_id != query_ids[row]
        row, score, vec_id = row[other], score[other], vec_id[other]
        order = np.lexsort((vec_id, -score, row))
        row, score, vec_id = row[order], score[order], vec_id[order]
        found = np.bincount(row, minlength=len(query_ids))
        best = np.arange(row.size) - np.repeat(np.cumsum(found) - found, found) < top
        return pa.table([query_ids[row[best]], vec_id[best], score[best]], names)

    return pa.concat_tables([answer(queries.slice(start, SEARCHES)) for start in range(0, queries.num_rows, SEARCHES)])


def search_index(index: DataFrame, queries: DataFrame, top: int = 20, width: int = WIDTH) -> DataFrame:
    """The `top` vectors of the index with the largest inner products with each query (``vec_id``, ``embedding``).

    Queries meet the shards in blocks, so a task holds one shard and one block.
    """
    queries = _vectors(queries).withColumnRenamed("vec_id", "query_id")
    length, shards = index.agg(F.max(F.size("embedding")), F.max("shard")).first()
    queries = queries.where(F.size("embedding") == F.lit(length))
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count)))
    queries = queries.select("*", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")).select("*", every(shards or 0).alias("shard"))
    nodes = index.select("*", every(blocks - 1).alias("block"))
    search = partial(_search, top=top, width=width)
    groups = (side.repartition(TASKS * blocks * ((shards or 0) + 1), "shard", "block").groupBy("shard", "block") for side in (nodes, queries))
    return next(groups).cogroup(next(groups)).applyInArrow(search, FOUND)


def nearest(queries: DataFrame, rows: DataFrame, top: int = 20, width: int = WIDTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The `top` nearest of `rows` for each of `queries`, by inner product in double precision.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties by the smaller ``vec_id``; a row is never its own
    neighbour. Which vectors take part says :func:`build_index`; a query that does
    not has no neighbours.
    """
    found = search_index(build_index(rows, top, shard_rows), queries, top, width)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= top)
