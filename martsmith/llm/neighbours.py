"""Nearest neighbours by a hierarchical small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's graph is one row of flat
arrays: vectors, and for every level its nodes and their neighbours. Blocks of queries
walk the graph of every shard together, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.store import stored

#: Nodes of a level that also stand on the next one: one in so many.
THINNING = 8
#: A level of so few nodes is the top one and is compared whole.
TOP = 64
#: So many of a query's nearest open nodes are followed at once.
STEPS = 4
#: A graph meets the queries of so many blocks in one group of rows.
BLOCKS_AT_ONCE = 32


def link(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Neighbours of each vector, ``2 * degree`` columns, -1 where there is none.

    Of the nearest vectors, those come first that are nearer to the node than to any chosen
    before, so that links lead in all directions. Links back fill the other half.
    """
    count, near = len(vectors), min(2 * degree, len(vectors) - 1)
    links = np.full((count, 2 * degree), -1, np.int32)
    if not near:
        return links
    norms = (vectors * vectors).sum(1)
    for at in range(0, count, 256):
        block = vectors[at : at + 256]
        gaps = norms[None, :] - 2 * block @ vectors.T + norms[at : at + 256, None]
        gaps[np.arange(len(block)), np.arange(at, at + len(block))] = np.inf
        found = np.argpartition(gaps, near - 1, axis=1)[:, :near]
        gap = np.take_along_axis(gaps, found, 1)
        order = np.argsort(gap, axis=1, kind="stable")
        found, gap = np.take_along_axis(found, order, 1), np.take_along_axis(gap, order, 1)
        between = norms[found][:, :, None] + norms[found][:, None, :] - 2 * vectors[found] @ vectors[found].transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for column in range(near):
            chosen[:, column] = ~((between[:, column, :] < gap[:, column, None]) & chosen).any(1)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :degree]
        links[at : at + 256, : first.shape[1]] = np.take_along_axis(found, first, 1)
    sources, columns = np.nonzero(links[:, :degree] >= 0)
    targets = links[sources, columns]
    known = {*zip(sources.tolist(), targets.tolist(), strict=True)}
    free = np.full(count, degree)
    for source, target in zip(sources.tolist(), targets.tolist(), strict=True):
        if free[target] < 2 * degree and (target, source) not in known:
            links[target, free[target]] = source
            free[target] += 1
    return links


def build_levels(vectors: np.ndarray, degree: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Nodes and links of each level, all vectors first, the few of the top level last."""
    nodes, levels = np.random.default_rng(0).permutation(len(vectors)).astype(np.int32), []
    while True:
        links = link(vectors[nodes], degree)
        levels.append((nodes, np.where(links >= 0, nodes[links], -1).astype(np.int32)))
        if len(nodes) <= TOP:
            return levels
        nodes = nodes[: -(-len(nodes) // THINNING)]


def walk(vectors: np.ndarray, levels: list, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes met by each query and their squared distances, ``beam`` columns."""

    everyone = np.arange(len(queries))
    best = np.broadcast_to(levels[-1][0], (len(queries), len(levels[-1][0])))
    apart = vectors[levels[-1][0]] - queries[:, None, :]
    gap = np.einsum("qnd,qnd->qn", apart, apart)
    for nodes, links in reversed(levels):
        place = np.zeros(len(vectors), np.int64)
        place[nodes] = np.arange(len(nodes))
        met = np.zeros((len(queries), len(vectors) + 1), bool)
        met[:, -1] = True  # where -1, no neighbour, points to
        met[everyone[:, None], np.where(np.isfinite(gap), best, -1)] = True
        done = np.zeros(best.shape, bool)
        while True:
            if gap.shape[1] > beam:
                order = np.argpartition(gap, beam - 1, axis=1)[:, :beam]
                best, gap, done = (np.take_along_axis(x, order, 1) for x in (best, gap, done))
            open_gap = np.where(done, np.inf, gap)
            rows = np.nonzero(np.isfinite(open_gap).any(1))[0]
            if not len(rows):
                break
            steps = min(STEPS, gap.shape[1])
            column = np.argpartition(open_gap[rows], steps - 1, axis=1)[:, :steps]
            from_open = np.isfinite(np.take_along_axis(open_gap[rows], column, 1))
            done[rows[:, None], column] = True
            ahead = np.where(from_open[:, :, None], links[place[best[rows[:, None], column]]], -1).reshape(len(rows), -1)
            ahead.sort(axis=1)
            new = ~met[rows[:, None], ahead]
            new[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]  # two nodes may lead to the same one
            met[rows[:, None], ahead] = True
            more = np.full((len(queries), ahead.shape[1]), np.inf, gap.dtype)
            row, column = np.nonzero(new)
            apart = vectors[ahead[row, column]] - queries[rows[row]]
            more[rows[row], column] = np.einsum("nd,nd->n", apart, apart)
            step = np.zeros(more.shape, best.dtype)
            step[rows] = np.maximum(ahead, 0)
            best, gap, done = np.hstack([best, step]), np.hstack([gap, more]), np.hstack([done, np.zeros(more.shape, bool)])
    return best, gap


def build_index(vectors: DataFrame, degree: int) -> DataFrame:
    """One row per shard: its ids, row numbers, distinct vectors and graph as flat arrays."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "row"])
        distinct, node = np.unique(np.stack(rows["vector"]).astype(np.float64), axis=0, return_inverse=True)
        levels = build_levels(distinct.astype(np.float32), degree)
        return pd.DataFrame(
            {
                "dims": [distinct.shape[1]],
                "shard": [rows["shard"].iloc[0]],
                "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                "places": [rows["row"].to_numpy(np.int64).tobytes()],
                "node": [node.reshape(-1).astype(np.int32).tobytes()],
                "vectors": [distinct.tobytes()],
                "nodes": [[nodes.tobytes() for nodes, _ in levels]],
                "links": [[links.tobytes() for _, links in levels]],
            }
        )

    schema = "dims int, shard int, ids binary, places binary, node binary, vectors binary, nodes array<binary>, links array<binary>"
    return vectors.groupBy("dims", "shard").applyInPandas(build, schema)


def usable(column: str) -> Column:
    """Whether a vector has a length, no null or non-finite component, and is not zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 5000,
    block_rows: int = 1000,
    degree: int = 16,
    beam: int = 96,
) -> DataFrame:
    """The ``nearest`` other vectors of every row that fulfils ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance
    in double precision; ties go to the smaller id. Vectors that are null, zero, empty or
    hold null or non-finite components take no part, nor do rows without an id. Vectors
    meet only those of the same length. Equal vectors share a node of the graph and all
    count. Rows that repeat an id are rows of their own: each gets its own neighbours, among
    them the others of its id. Other columns are ignored.
    """
    rows = stored(
        vectors.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.size(vector_col).alias("dims"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "vectors",
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-total // shard_rows) or 1, -(-asked // block_rows) or 1
    index = stored(
        build_index(rows.withColumn("shard", F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")), degree), "graphs"
    )

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(block["vector"]).astype(np.float64)
        ids = block["id"].to_numpy(np.int64)
        own = block["row"].to_numpy(np.int64)
        return pd.DataFrame(
            {
                "dims": [values.shape[1]],
                "block": [block["block"].iloc[0]],
                "query_ids": [ids.tobytes()],
                "query_rows": [own.tobytes()],
                "queries": [values.tobytes()],
            }
        )

    packed = (
        rows.where("is_query")
        .withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)))
        .groupBy("dims", "block")
        .applyInPandas(pack, "dims int, block long, query_ids binary, query_rows binary, queries binary")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("part", F.expr(f"block div {BLOCKS_AT_ONCE}"))
    )
    parts = F.sequence(F.lit(0).cast("long"), F.lit((blocks - 1) // BLOCKS_AT_ONCE).cast("long"))
    graphs = index.withColumn("part", F.explode(parts))

    def visit(asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        met = [_meet(block, shard, nearest, degree, beam) for shard in graph.itertuples() for block in asked.itertuples()]
        return pd.concat(met) if met else pd.DataFrame(columns=["query_row", "query_id", "vec_id", "score"])

    # Each group holds one graph and a bounded number of queries, whatever the number of vectors.
    meeting = ["dims", "shard", "part"]
    found = (
        packed.groupBy(*meeting)
        .cogroup(graphs.groupBy(*meeting))
        .applyInPandas(visit, "query_row long, query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_row").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def _meet(block, graph, nearest: int, degree: int, beam: int) -> pd.DataFrame:
    """The nearest rows of one shard for one block of queries."""
    query_ids, query_rows, ids, places = (np.frombuffer(x, np.int64) for x in (block.query_ids, block.query_rows, graph.ids, graph.places))
    node = np.frombuffer(graph.node, np.int32)
    queries, vectors = (np.frombuffer(x, np.float64).reshape(-1, graph.dims) for x in (block.queries, graph.vectors))
    levels = [
        (np.frombuffer(nodes, np.int32), np.frombuffer(links, np.int32).reshape(-1, 2 * degree))
        for nodes, links in zip(graph.nodes, graph.links, strict=True)
    ]
    best, gap = walk(vectors.astype(np.float32), levels, queries.astype(np.float32), max(beam, nearest + 1))
    query, column = np.nonzero(np.isfinite(gap))
    met = best[query, column]
    score = np.sqrt(((vectors[met] - queries[query]) ** 2).sum(1))
    # Of equal vectors only the smallest ids can be among the nearest; one may be the query's own.
    members = np.argsort(node, kind="stable")
    first = np.searchsorted(node[members], np.arange(len(vectors) + 1))
    count = np.minimum(np.diff(first), nearest + 1)[met]
    repeat = np.repeat(np.arange(len(met)), count)
    offset = np.arange(len(repeat)) - np.repeat(np.cumsum(count) - count, count)
    found, asked = members[first[met[repeat]] + offset], query[repeat]
    out = pd.DataFrame({"query_row": query_rows[asked], "query_id": query_ids[asked], "vec_id": ids[found], "score": score[repeat]})
    out = out[query_rows[asked] != places[found]].sort_values(["query_row", "score", "vec_id"])
    return out.groupby("query_row").head(nearest)
