"""Approximate nearest neighbours by inner product, with a neighbour graph.

NN-descent builds the graph: every node tells the nodes around it about each
other, and each keeps the best it has heard of, until the lists settle.  A query
then walks the graph greedily: it looks at the neighbours of its best finds until
none of them is new.  All steps are joins and grouped Arrow functions over blocks of
nodes; vectors travel as one byte per component and results are rescored exactly.

Equal vectors share one node, so copies neither fill the neighbour lists nor
gather in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tidings.llm.batches import stored

_EDGE = "node long, near long, score float"
_PART = 2000  # nodes per grouped function call


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one places of runs of equal sorted keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return starts, np.append(starts[1:], len(keys))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _edges(node: np.ndarray, near: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"node": pa.array(node, pa.int64()), "near": pa.array(near, pa.int64()), "score": pa.array(score, pa.float32())})


def _best(edges: pa.Table, size: int) -> pa.Table:
    """The ``size`` best distinct neighbours of each node."""
    node, near, score = (edges[c].to_numpy() for c in ("node", "near", "score"))
    order = np.lexsort((near, -score, node))
    node, near, score = node[order], near[order], score[order]
    fresh = np.ones(len(node), bool)
    # Equal pairs have equal scores, so they stand side by side.
    fresh[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
    node, near, score = node[fresh], near[fresh], score[fresh]
    starts, ends = _groups(node)
    rank = np.arange(len(node)) - np.repeat(starts, ends - starts)
    return _edges(node[rank < size], near[rank < size], score[rank < size])


def _keep_best(edges: DataFrame, parts: int, size: int) -> DataFrame:
    part = F.pmod(F.xxhash64("node"), F.lit(parts))
    grouped = edges.groupBy(part.alias("part"))
    return stored(grouped.applyInArrow(lambda t: _best(t, size), _EDGE), "graph")


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, v, node``: distinct usable rows; equal vectors share a node, the
    smallest of their ids.

    Null, empty and zero vectors, those with a null or non-finite component and
    rows without an id take no part.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v")).dropna()
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(rows.where(finite & F.exists("v", lambda x: x != 0)).distinct(), "vectors")
    return stored(rows.join(rows.groupBy("v").agg(F.min("id").alias("node")), "v").select("id", "v", "node"), "vectors")


@F.pandas_udf(BinaryType())
def _codes(vectors: pd.Series, longest: pd.Series) -> pd.Series:
    """One signed byte per component, scaled for each vector on its own, and that
    scale as a float; so a long vector costs the others no precision."""
    x = np.stack(vectors.to_numpy()) / longest.to_numpy()[:, None]
    largest = np.maximum(np.abs(x).max(1), 1e-30)
    # Codes no longer than 4000 have inner products that are exact in single precision.
    factor = np.minimum(127, 4000 / np.sqrt(((x / largest[:, None]) ** 2).sum(1) + 1e-30)) / largest
    codes, scales = np.rint(x * factor[:, None]).astype(np.int8), (1 / factor).astype(np.float32)
    return pd.Series([row.tobytes() + scale.tobytes() for row, scale in zip(codes, scales, strict=True)])


def _decoded(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes and scales."""
    x = _matrix(column, np.uint8)
    return x[:, :-4].view(np.int8), np.ascontiguousarray(x[:, -4:]).view(np.float32)[:, 0]


def _closeness(codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Negative squared distances between all vectors, lowest for each with itself."""
    x = codes.astype(np.float32)
    squares = (x * x).sum(1) * scales * scales
    scores = 2 * (x @ x.T) * (scales[:, None] * scales) - (squares[:, None] + squares)
    np.fill_diagonal(scores, -np.inf)
    return scores


@F.pandas_udf(DoubleType())
def _projected(codes: pd.Series, seed: pd.Series) -> pd.Series:
    """Place of each vector along a random direction."""
    x, scales = _decoded(pa.array(codes))
    return pd.Series(x @ np.random.default_rng(int(seed.iloc[0])).normal(size=x.shape[1]) * scales)


def _total(graph: DataFrame) -> float:
    return graph.agg(F.sum(F.col("score").cast("double"))).first()[0] or 0.0


def neighbour_graph(nodes: DataFrame, parts: int, size: int, settled: float, seed: int = 5) -> DataFrame:
    """``node, near, score``: the ``size`` nearest found for each of ``nodes``
    (``node``, ``code``) by distance.  Rounds end when the summed distance of all
    lists changes by less than the share ``settled``."""

    def within(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            codes, lengths = _decoded(batch.column(1))
            for start in range(0, len(ids), 512):
                own = ids[start : start + 512]
                scores = _closeness(codes[start : start + 512], lengths[start : start + 512])
                top = np.argsort(-scores, 1, kind="stable")[:, : min(size, len(own) - 1)]
                found = np.take_along_axis(scores, top, 1)
                yield from _edges(np.repeat(own, top.shape[1]), own[top].ravel(), found.ravel()).to_batches()

    # First lists: runs of nodes sorted by two random directions.
    first = None
    for turn in range(2):
        placed = nodes.withColumn("place", _projected("code", F.lit(seed + turn)))
        run = placed.repartitionByRange(parts, "place").sortWithinPartitions("place").mapInArrow(within, _EDGE)
        first = run if first is None else first.union(run)
    graph = _keep_best(first, parts, size)

    def introduce(hood: pa.Table) -> pa.Table:
        """Pairs of nodes around one centre that are better than what a node has."""
        hood = hood.sort_by("centre")
        ids, least = hood["node"].to_numpy(), hood["least"].to_numpy()
        codes, scales = _decoded(hood["code"])
        out = []
        for start, end in zip(*_groups(hood["centre"].to_numpy()), strict=True):
            near = _closeness(codes[start:end], scales[start:end])
            a, b = np.nonzero(near > least[start:end, None])
            out.append((ids[start + a], ids[start + b], near[a, b]))
        node, near, score = (np.concatenate(c) for c in zip(*out, strict=True))
        return _best(_edges(node, near, score), size)

    before, total = 0.0, _total(graph)
    while abs(total - before) > settled * abs(total):
        # Nodes around a centre: its list, and as many of those that list it.
        back = graph.select(F.col("near").alias("centre"), "node", "score")
        rank = F.row_number().over(Window.partitionBy("centre").orderBy(F.desc("score"), "node"))
        back = back.withColumn("rank", rank).where(F.col("rank") <= size).select("centre", "node")
        around = graph.select(F.col("node").alias("centre"), F.col("near").alias("node")).union(back).distinct()
        least = graph.groupBy("node").agg(F.when(F.count("*") >= size, F.min("score")).otherwise(float("-inf")).alias("least"))
        known = stored(nodes.join(least, "node"), "known")
        hoods = around.join(known, "node").groupBy(F.pmod(F.xxhash64("centre"), F.lit(parts)).alias("part"))
        graph = _keep_best(graph.union(hoods.applyInArrow(introduce, _EDGE)), parts, size)
        before, total = total, _total(graph)
    return graph


def _search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, longest: DataFrame, parts: int, width: int) -> DataFrame:
    """``node, near, score``: greedy walks that start at the queries' own nodes
    and at the ``longest`` ones, which are near no other but may have large products.

    A query keeps its ``width`` best finds.  It sends the worst of them along, so that
    parts return only what gets among them.  At first that bar is low, so a query
    expands its best 4 new finds, then 16, and so on.  The walk ends when all kept
    finds of all queries have been expanded."""
    part = F.pmod(F.xxhash64("near"), F.lit(parts)).alias("part")
    places = nodes.select(F.col("node").alias("near"), "code").groupBy(part)

    def score(inside: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(inside) or not len(asked):
            return _edges(*[np.empty(0)] * 3)
        known = inside["near"].to_numpy()
        order = np.argsort(known)
        codes, scales = _decoded(inside["code"])
        lists = asked["wanted"].combine_chunks()
        wanted = lists.flatten().to_numpy()
        at = order[np.searchsorted(known[order], wanted)]
        query = np.repeat(np.arange(len(asked)), pa.compute.list_value_length(lists).to_numpy())
        own = _decoded(asked["code"])[0].astype(np.float32)
        scores = np.concatenate(
            [np.einsum("ij,ij->i", codes[at[i : i + 100_000]].astype(np.float32), own[query[i : i + 100_000]]) for i in range(0, len(at), 100_000)]
        )
        # A query's own scale changes no order.
        scores = (scores * scales[at]).astype(np.float32)
        better = scores >= asked["least"].to_numpy()[query]
        return _best(_edges(asked["node"].to_numpy()[query[better]], wanted[better], scores[better]), width)

    found = queries.select("node", F.col("node").alias("near"), F.lit(float("inf")).cast("float").alias("score"))
    fresh = seen = found.select("node", "near")
    starts = queries.select("node").crossJoin(F.broadcast(longest))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "near"))
    step = 1
    while not fresh.isEmpty():
        beyond = fresh.join(graph.select(F.col("node").alias("near"), F.col("near").alias("next")), "near")
        beyond = beyond.select("node", F.col("next").alias("near"))
        if starts is not None:
            beyond, starts = beyond.union(starts), None
        beyond = beyond.distinct().join(found, ["node", "near"], "left_anti")
        least = found.groupBy("node").agg(F.when(F.count("*") >= width, F.min("score")).otherwise(float("-inf")).cast("float").alias("least"))
        lists = beyond.groupBy("node", part).agg(F.collect_list("near").alias("wanted")).join(queries, "node").join(least, "node")
        scored = places.cogroup(lists.groupBy("part")).applyInArrow(score, _EDGE)
        found = _keep_best(found.union(scored), parts, width)
        step *= 4
        new = found.join(seen, ["node", "near"], "left_anti").withColumn("rank", rank)
        fresh = stored(new.where(F.col("rank") <= step).select("node", "near"), "frontier")
        seen = seen.union(fresh)
    return found


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    size: int = 64,
    settled: float = 0.001,
    width: int = 128,
    id_col: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors of largest inner product
    found for each row that satisfies ``is_query`` (an expression on ``id``).

    A query's own id is left out, equal scores order by id, and scores are those
    of the original vectors in double precision.  ``size`` neighbours are kept
    per node, in rounds of NN-descent that end when the lists change by less than the
    share ``settled``; a query starts at its own node and expands its ``width`` best
    finds until none is new.  Fewer than ``k`` rows come back where there are
    fewer other vectors.
    """
    rows = usable_vectors(vectors, id_col, vector)
    heads = rows.where("id = node").select("node", "v")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = heads.agg(F.count("*"), F.max(length)).first()
    parts = max(1, count // _PART)
    nodes = stored(heads.select("node", _codes("v", F.lit(longest or 1.0)).alias("code")), "nodes")
    graph = neighbour_graph(nodes, parts, size, settled)

    queries = rows.where(is_query)
    asking = nodes.join(queries.select("node").distinct(), "node")
    far = stored(heads.orderBy(length.desc(), "node").limit(width).select(F.col("node").alias("near")), "longest")
    found = _search(stored(asking, "queries"), nodes, graph, far, parts, max(width, 3 * k + 1))
    found = _keep_best(found, parts, 3 * k + 1)

    # No answer holds more than k + 1 copies of one vector.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select(F.col("node").alias("near"), "id", F.col("v").alias("w"))
    exact = F.aggregate(F.zip_with("v", "w", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    asked = queries.select(F.col("id").alias("query_id"), "node", "v")
    answers = found.select("node", "near").join(copies, "near").join(asked, "node").where("id != query_id")
    answers = answers.select("query_id", "id", exact.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
