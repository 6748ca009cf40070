"""Approximate nearest neighbours by inner product: an NN-descent graph, searched greedily.

Building: vectors that lie close on a few random lines are compared first, which gives each vector some neighbours. They
are compared within windows of a line that follow from the vectors' order on it alone, not from how rows are dealt out.
Then, round by round, the neighbours of a vector (both directions) are compared with each other, as a neighbour of a
neighbour is likely to be one too; each vector keeps its best. Only pairs with a neighbour found in the round before are
compared, as the others were compared earlier. Rounds end when few neighbours change. Every round is a join of the graph with
the vectors, and writes the new graph to the shared folder.

Searching: a query starts at the best of a common set of entry points and at its own node, if it has one, and looks at
the neighbours of the best vectors found so far, until no query finds a better one.

Both compare vectors in packed form, a byte for each component: they only choose candidates. What a search holds at its
end is scored again on the vectors themselves.

Equal vectors are one node, so that a vector stored many times neither crowds its neighbours' lists nor becomes a hot
group; results name the copies by smallest id.

Defined results: vectors that are NULL, all zero, or hold NULL, NaN or infinite components take no part, nor do rows
without an id. Vectors are compared with those of the same length only. Equal scores go to the smaller id. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, stored
from lakeshore.llm.topk import usable

#: Neighbours kept per node, neighbours compared with each other per node and round, and first random lines.
NEIGHBOURS, COMPARED, LINES = 32, 64, 4
#: The graph is settled when a round changes no more than this share of all neighbours.
SETTLED = 0.01
#: Best vectors that a query holds on to, neighbours that it follows from each, and entry points.
HELD, FOLLOWED, ENTRIES = 192, 64, 256
#: Vectors of a line's window, compared with each other.
WINDOW = 512
#: Nodes whose neighbourhoods one Python call compares.
GROUP = 512

#: An edge is fresh if the last round found it.
EDGES = "id long, other long, score double, fresh boolean"


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _pack(vectors: pd.Series) -> pd.Series:
    """A vector's scale (a double), then its components in steps of that scale, one signed byte each."""
    found = []
    for vector in vectors:
        scale = max(np.abs(vector).max(initial=0) / 127, np.finfo(float).tiny)
        found.append(np.float64(scale).tobytes() + np.rint(vector / scale).astype(np.int8).tobytes())
    return pd.Series(found, dtype=object)


def _unpacked(vectors: pd.Series) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    raw = np.frombuffer(b"".join(vectors), np.uint8).reshape(len(vectors), -1)
    return raw[:, 8:].view(np.int8) * np.ascontiguousarray(raw[:, :8]).view(np.float64)


def _by_length(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows whose packed vectors have the same length, together."""
    return (same for _, same in rows.groupby(rows["packed"].map(len)))


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The k best edges of each node. An edge that was also known before isn't fresh."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    distinct = edges.groupBy("id", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def _compare(ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, fresh: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's k best among the others, if better than what it has. One of the two must be fresh."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    scores[np.ix_(~fresh, ~fresh)] = -np.inf
    k = min(k, len(ids) - 1)
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.empty((len(ids), 0), int)
    found = np.take_along_axis(scores, near, 1)
    row, column = np.nonzero((found > least[:, None]) & np.isfinite(found))
    return ids[row], ids[near[row, column]], found[row, column]


def _edges(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(x) for name, x in zip(("id", "other", "score"), zip(*found))}).assign(fresh=True)


def _within_window(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _edges([
            _compare(same["id"].to_numpy(), _unpacked(same["packed"]), np.full(len(same), -np.inf), np.ones(len(same), bool), k)
            for same in _by_length(rows.sort_values("id"))
        ])

    return compare


def _neighbourhoods(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for same in _by_length(rows.sort_values(["node", "id"])):
            ids, least, fresh, vectors = same["id"].to_numpy(), same["least"].to_numpy(), same["fresh"].to_numpy(bool), _unpacked(same["packed"])
            cuts = np.flatnonzero(np.diff(same["node"].to_numpy())) + 1
            found += [_compare(ids[a:b], vectors[a:b], least[a:b], fresh[a:b], k) for a, b in zip([0, *cuts], [*cuts, len(ids)])]
        return _edges(found).drop_duplicates(["id", "other"])

    return compare


def _score_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for same in _by_length(batch):
            scores = np.einsum("ij,ij->i", _unpacked(same["packed"]), _unpacked(same["asked"]))
            yield same[["query", "id"]].assign(score=scores)


def both_ways(graph: DataFrame, k: int) -> DataFrame:
    """The graph with its edges in both directions, the best k of each node."""
    return _best(graph.unionByName(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "score", "fresh")), k)


def windows(nodes: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each node once for each random line, with the number of its window there: ``line``, ``window``, ``id``, ``packed``."""
    n, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    count = max(1, round(n / size))
    lines = np.random.default_rng(1).normal(size=(LINES, max(width, 1))).tolist()
    places = F.array(*(dot(F.col("vector"), F.slice(F.array(*map(F.lit, line)), F.lit(1), F.size("vector"))) for line in lines))
    placed = stored(
        nodes.select("id", "packed", F.posexplode(places).alias("line", "place"))
        .repartitionByRange(LINES * count, "line", "place", "id").withColumn("part", F.spark_partition_id()), "line-places"
    )
    # A node's position on its line: its position in its part, after all nodes of the line's earlier parts.
    parts = placed.groupBy("line", "part").agg(F.count("*").alias("n"))
    earlier = parts.select("line", "part", (F.sum("n").over(Window.partitionBy("line").orderBy("part")) - F.col("n")).alias("earlier"))
    position = F.col("earlier") + F.row_number().over(Window.partitionBy("line", "part").orderBy("place", "id")) - 1
    return placed.join(F.broadcast(earlier), ["line", "part"]).select("line", F.floor(position * count / n).alias("window"), "id", "packed")


def build_graph(nodes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Near neighbours of each node. ``nodes`` has ``id``, ``vector`` (doubles) and ``packed``, all vectors different."""
    edges = windows(nodes).groupBy("line", "window").applyInPandas(_within_window(k), EDGES)
    graph = stored(_best(edges, k), "neighbour-graph")
    groups = max(1, nodes.count() // GROUP)
    settled = False
    while not settled:
        least = graph.groupBy("id").agg(F.when(F.count("*") < k, float("-inf")).otherwise(F.min("score")).alias("least"))
        changed = F.max("fresh").over(Window.partitionBy("id"))
        near = (
            both_ways(graph, COMPARED).withColumn("changed", changed).where("changed").select(F.col("id").alias("node"), F.col("other").alias("id"), "fresh")
            .join(nodes.select("id", "packed").join(least, "id", "left").na.fill(float("-inf"), ["least"]), "id")
        )
        found = near.groupBy(F.pmod(F.xxhash64("node"), F.lit(groups))).applyInPandas(_neighbourhoods(k // 2), EDGES)
        graph = stored(_best(graph.withColumn("fresh", F.lit(False)).unionByName(found), k), "neighbour-graph")
        settled = graph.where("fresh").count() <= SETTLED * graph.count()
    return graph


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, held: int = HELD) -> DataFrame:
    """The best nodes found for each query (``query``, ``node`` or NULL, ``vector``, ``packed``): ``query``, ``id``, ``score``."""
    links = stored(both_ways(graph, FOLLOWED).select("id", "other"), "search-graph")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def joined(pairs: DataFrame, form: str) -> DataFrame:
        return pairs.join(nodes.select("id", form), "id").join(queries.select("query", F.col(form).alias("asked")), "query")

    def scored(pairs: DataFrame) -> DataFrame:
        same = joined(pairs, "packed").where(F.length("packed") == F.length("asked"))
        return same.mapInPandas(_score_pairs, "query long, id long, score double")

    entries = nodes.orderBy(F.xxhash64("id")).limit(ENTRIES).select("id")
    starts = queries.select("query", F.explode(F.array(*map(F.lit, range(4)))).alias("turn")).select(
        "query", F.pmod(F.xxhash64("query", "turn"), F.lit(ENTRIES)).cast("int").alias("place")
    )
    numbered = entries.select("id", (F.row_number().over(Window.orderBy("id")) - 1).alias("place"))
    own = queries.where("node IS NOT NULL").select("query", F.col("node").alias("id"))
    first = starts.join(F.broadcast(numbered), "place").select("query", "id").unionByName(own).distinct()
    pool = stored(scored(first).withColumn("fresh", F.lit(True)), "search-pool")
    while not pool.where("fresh").isEmpty():
        reached = pool.where("fresh").join(links, "id").select("query", F.col("other").alias("id")).distinct()
        new = scored(reached.join(pool.select("query", "id"), ["query", "id"], "left_anti")).withColumn("fresh", F.lit(True))
        merged = pool.withColumn("fresh", F.lit(False)).unionByName(new)
        pool = stored(merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= held).drop("rank"), "search-pool")
    return joined(pool.select("query", "id"), "vector").select("query", "id", dot(F.col("vector"), F.col("asked")).alias("score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest found for the rows of ``vectors`` (``id``, ``vector``) that ``is_query`` picks, among all others:
    ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    distinct = vectors.groupBy("vector").agg(F.min("id").alias("node"))
    nodes = stored(distinct.withColumn("packed", pandas_udf(_pack, "binary")("vector")), "distinct-vectors")
    rows = stored(vectors.join(nodes.select("vector", "node"), "vector").select("id", "node"), "vector-nodes")
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("copy") <= k + 1)
    unique = nodes.select(F.col("node").alias("id"), "vector", "packed")
    asked = rows.where(is_query).select("node").distinct()
    queries = stored(asked.join(nodes, "node").select(F.col("node").alias("query"), "node", "vector", "packed"), "queries")
    found = search(queries, unique, build_graph(unique), max(HELD, 2 * k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nearest = _best(found.select(F.col("query").alias("id"), F.col("id").alias("other"), "score", F.lit(True).alias("fresh")), k + 1)
    return (
        rows.where(is_query).select(F.col("id").alias("query_id"), "node")
        .join(nearest.select(F.col("id").alias("node"), F.col("other").alias("near"), "score"), "node")
        .join(copies.select(F.col("node").alias("near"), F.col("id").alias("vec_id")), "near").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    table = read_corpus(spark, folder, "embeddings").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    return nearest_neighbours(vectors.where(F.exists("vector", lambda x: x != 0)), F.col("id") % 20 == 0)
