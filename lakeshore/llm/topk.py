"""Exact top-k search by inner product over integer vectors, with MaxScore pruning.

A component is a term. A query's term adds to a score by no more than the dimension's largest value of the same sign
allows: the term's bound. Terms are sorted by bound. Those whose bounds together can't reach the score to beat are
non-essential. A shard is searched by adding up the essential terms of all its vectors in one dense product, as nearly
every component of an embedding has a value and posting lists would leave no vector out; then by probing the others,
largest bound first, for vectors that can still compete.

Queries travel in blocks to every shard of vectors; each shard's best are merged to the overall best.

Defined results: vectors that are NULL or hold NULL, NaN or infinite components take no part, and vectors of another
length than a query's aren't its candidates. Equal scores go to the smaller id. Repeated ids are separate candidates,
but a query never finds its own id. Rows without an id take no part. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import read_corpus, stored

#: Vectors of a shard and queries of a block.
SHARD, BLOCK = 16_384, 1_024
#: Queries that a task answers together, vectors that give the first score to beat, and a score below all others.
TOGETHER, SEEDS, LEAST = 64, 1_024, -(2**62)
#: Components become floor(SCALE * x).
SCALE = 64


def usable(vector: Column) -> Column:
    """Whether all components are finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _packed(rows: DataFrame, size: int, label: str) -> DataFrame:
    """Rows (``id``, ``terms``) in packs of one length of vector: ``pack``, ``ids``, ``matrix``."""
    packs = -(-rows.count() // size)
    return (
        rows.withColumn("width", F.size("terms"))
        .groupBy("width", F.pmod(F.xxhash64("id", "terms"), F.lit(max(packs, 1))).alias("pack"))
        .agg(F.collect_list(F.struct("id", "terms")).alias("rows"))
        .select("width", "pack", F.col("rows.id").alias(f"{label}_ids"), F.flatten("rows.terms").alias(f"{label}_terms"))
    )


def search_shard(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the k best vectors of a shard for each query. ``matrix`` has a row for each dimension."""
    bounds = np.maximum(np.maximum(queries * matrix.max(axis=1), queries * matrix.min(axis=1)), 0)
    order = np.argsort(bounds, axis=1, kind="stable")
    reach = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)  # what the terms so far can add at most
    # The score to beat: the k-th best among a first few vectors, which are candidates themselves.
    first = queries @ matrix[:, :SEEDS]
    first[query_ids[:, None] == ids[:SEEDS]] = LEAST
    beat = -np.partition(-first, k - 1, axis=1)[:, k - 1] if first.shape[1] >= k else np.full(len(queries), LEAST, first.dtype)
    optional = (reach < beat[:, None]).sum(axis=1)  # terms that together stay below the score to beat
    essential = np.ones(queries.shape, bool)
    np.put_along_axis(essential, order, np.arange(order.shape[1]) >= optional[:, None], 1)
    walked = (queries * essential) @ matrix
    for i, query in enumerate(queries):
        left = reach[i, optional[i] - 1] if optional[i] else 0
        alive = np.flatnonzero((walked[i] + left >= beat[i]) & (ids != query_ids[i]))
        scores = walked[i, alive]
        for at in range(optional[i] - 1, -1, -1):
            scores = scores + query[order[i, at]] * matrix[order[i, at], alive]
            keep = scores + (reach[i, at - 1] if at else 0) >= beat[i]
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))[:k]
        yield ids[alive][best], scores[best]


def _search(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.asarray(row.shard_ids, np.int64), np.asarray(row.query_ids, np.int64)
                matrix = np.asarray(row.shard_terms, np.int64).reshape(len(ids), -1)
                queries = np.asarray(row.query_terms, np.int64).reshape(len(query_ids), -1)
                # Products in double precision are faster, and exact as long as no sum passes 2 to the 53rd.
                most = float(np.abs(matrix).max(initial=1)) * float(np.abs(queries).max(initial=1)) * max(matrix.shape[1], 1)
                kind = np.float64 if most < 2**53 else np.int64
                matrix, queries = np.ascontiguousarray(matrix.T.astype(kind)), queries.astype(kind)
                for at in range(0, len(queries), TOGETHER):
                    some = slice(at, at + TOGETHER)
                    found = list(search_shard(ids, matrix, query_ids[some], queries[some], k))
                    yield pd.DataFrame({
                        "query_id": np.repeat(query_ids[some], [len(x) for x, _ in found]),
                        "vec_id": np.concatenate([x for x, _ in found]),
                        "score": np.concatenate([x for _, x in found]).astype(np.int64),
                    })

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The k vectors with the largest inner product for each query. Both tables have ``id`` and ``terms``, an array of
    integers. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    shards = stored(_packed(vectors, shard, "shard").withColumnRenamed("pack", "shard"), "vector-shards")
    blocks = _packed(queries, block, "query").withColumnRenamed("pack", "block")
    pairs = shards.select("width", "shard").join(stored(blocks, "query-blocks"), "width").join(shards, ["width", "shard"])
    found = (
        pairs.repartition("shard", "block").select("shard_ids", "shard_terms", "query_ids", "query_terms")
        .mapInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, over components in steps of 1/64."""
    table = read_corpus(spark, folder, "embeddings").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    vectors = stored(
        table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("terms")), "integer-vectors"
    )
    return top_k(vectors, vectors.where("id % 20 = 0"))
