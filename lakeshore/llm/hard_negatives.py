"""Mine hard negatives: rows of another label that score close to an anchor's positives, but safely below them.

Anchors are clustered by direction. No member of a cluster can score a candidate higher than the lengths of both vectors
times the cosine of the angle between the candidate and the cluster's centre, less the widest angle of a member. So each
cluster sorts the candidates by that bound once, and all its members walk the same list, best bound first. A search ends
for certain when the bound falls below the worst score it holds.

A search looks for the best candidates within a band of scores. The positives of an anchor are one search without a band
among rows of its own label; each positive then sets the band of a search among rows of other labels. Candidates are kept
in shards: a list is sorted for each cluster and shard, and the best of all shards are merged.

Defined results: rows without an id or label, and vectors that are NULL or hold NULL, NaN or infinite components, take no
part. Vectors of another length than the anchor's aren't candidates. Equal scores go to the smaller id. An id that repeats
is one anchor, by its smallest label and vector, but separate candidates; an anchor never finds its own id. An empty table
gives no rows.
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

#: Candidates of a shard, anchors of a cluster, and candidates that a walk takes at a time.
SHARD, CLUSTER, STEP = 16_384, 512, 2_048
#: Anchors of a length that its clusters' centres are fitted on, at most; all anchors are then assigned.
SAMPLE = 4_096
#: Below and above all scores.
LEAST, MOST = -(2**62), 2**62
#: Components become floor(SCALE * x).
SCALE = 256


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1; zero vectors stay zero."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros(vectors.shape), where=lengths > 0)


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Directions that the vectors cluster around (spherical k-means from evenly spaced rows)."""
    points = directions(vectors)
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(rounds):
        sums = np.zeros(centres.shape)
        np.add.at(sums, (points @ centres.T).argmax(axis=1), points)
        centres = np.where(sums.any(axis=1, keepdims=True), directions(sums), centres)
    return centres


def clustered(anchors: DataFrame, size: int = CLUSTER) -> DataFrame:
    """Anchors with the ``cluster`` of their direction. Clusters well above ``size`` are split by hash."""
    centres = {}
    for width, count in anchors.groupBy(F.size("terms")).count().collect():
        sample = anchors.where(F.size("terms") == width).orderBy(F.xxhash64("id")).limit(SAMPLE).select("terms").collect()
        centres[width] = fit_centres(np.array([r["terms"] for r in sample], float), min(len(sample), -(-count // size)))

    @pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series([int((centres[len(v)] @ v).argmax()) if len(v) else 0 for v in vectors], dtype="int32")

    placed = stored(anchors.withColumn("centre", nearest("terms")).withColumn("width", F.size("terms")), "anchor-centres")
    parts = placed.groupBy("width", "centre").agg(F.ceil(F.count("*") / size).alias("parts"))
    return placed.join(parts, ["width", "centre"]).withColumn("cluster", F.struct("centre", F.pmod(F.xxhash64("id"), "parts").alias("part"))).drop("centre", "parts")


def search_list(
    vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray,
    search: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each search's k best candidates with scores from ``low`` to ``high``: number of the search, candidate, score.
    ``search`` holds the anchor's place for each search; ``vectors`` and ``anchors`` are rows of one length."""
    points = directions(anchors)
    centre = directions(points.sum(axis=0, keepdims=True))[0]
    widest = np.arccos(np.clip(points @ centre, -1, 1)).max()
    lengths = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(directions(vectors) @ centre, -1, 1))
    bounds = lengths * np.cos(np.maximum(angles - widest, 0))
    order = np.argsort(-bounds, kind="stable")
    bounds = bounds[order] + 1e-6 * (1 + lengths.max(initial=0))  # more than rounding can take away
    reach = np.linalg.norm(anchors, axis=1)[search]
    worst = low.copy()  # the least score that still matters to a search
    held = (np.empty(0, np.int64),) * 3
    open_ = np.arange(len(search))
    for at in range(0, len(order), STEP):
        open_ = open_[(reach[open_] * bounds[at] >= worst[open_]) & (low[open_] <= high[open_])]
        if not len(open_):
            break
        some = order[at : at + STEP]
        used, place = np.unique(search[open_], return_inverse=True)
        scores = (anchors[used] @ vectors[some].T)[place]
        fits = (scores >= worst[open_, None]) & (scores <= high[open_, None])
        row, column = np.nonzero(fits)
        anchor = search[open_[row]]
        right = ((labels[some[column]] == anchor_labels[anchor]) == same) & (ids[some[column]] != anchor_ids[anchor])
        row, column = row[right], column[right]
        found = (open_[row], some[column], scores[row, column].astype(np.int64))
        number, candidate, score = (np.concatenate(x) for x in zip(held, found))
        ranked = np.lexsort((ids[candidate], -score, number))
        number, candidate, score = number[ranked], candidate[ranked], score[ranked]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        held = tuple(x[rank < k] for x in (number, candidate, score))
        full = rank == k - 1
        worst[number[full]] = np.maximum(low[number[full]], score[full])
    return held


def _search_shards(k: int, same: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, anchor_ids = np.asarray(row.ids, np.int64), np.asarray(row.anchor_ids, np.int64)
                vectors = np.asarray(row.terms, np.int64).reshape(len(ids), -1)
                anchors = np.asarray(row.anchor_terms, np.int64).reshape(len(anchor_ids), -1)
                # Products in double precision are faster, and exact as long as no sum passes 2 to the 53rd.
                most = float(np.abs(vectors).max(initial=1)) * float(np.abs(anchors).max(initial=1)) * max(vectors.shape[1], 1)
                kind = np.float64 if most < 2**53 else np.int64
                search = np.repeat(np.arange(len(anchor_ids)), [len(x) for x in row.low])
                low, high, aims = (np.concatenate(list(x)).astype(np.int64) for x in (row.low, row.high, row.aim))
                number, candidate, score = search_list(
                    vectors.astype(kind), ids, np.asarray(row.labels), anchors.astype(kind), anchor_ids, np.asarray(row.anchor_labels), search, low, high, k, same
                )
                yield pd.DataFrame({"anchor_id": anchor_ids[search[number]], "aim": aims[number], "id": ids[candidate], "score": score})

    return run


def _shards(rows: DataFrame, size: int = SHARD) -> DataFrame:
    packs = max(1, -(-rows.count() // size))
    return (
        rows.groupBy(F.size("terms").alias("width"), F.pmod(F.xxhash64("id", "terms"), F.lit(packs)).alias("shard"))
        .agg(F.collect_list(F.struct("id", "label", "terms")).alias("rows"))
        .select("width", "shard", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"), F.flatten("rows.terms").alias("terms"))
    )


def best_in_bands(shards: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The k best candidates of each search, with or without the anchor's label: ``anchor_id``, ``aim``, ``rank``, ``id``
    and ``score``. ``anchors`` has ``cluster``, ``width``, ``id``, ``label``, ``terms``, and ``searches``: an array of
    ``aim`` (a number that names the search), ``low`` and ``high``."""
    own = anchors.groupBy("width", "cluster").agg(F.collect_list(F.struct("id", "label", "terms", "searches")).alias("rows"))
    blocks = own.select(
        "width", "cluster", F.col("rows.id").alias("anchor_ids"), F.col("rows.label").alias("anchor_labels"), F.flatten("rows.terms").alias("anchor_terms"),
        *[F.expr(f"transform(rows.searches, own -> own.{name})").alias(name) for name in ("aim", "low", "high")],
    )
    pairs = shards.select("width", "shard").join(stored(blocks, "anchor-blocks"), "width").repartition("shard", "cluster").join(shards, ["width", "shard"])
    found = pairs.drop("width", "shard", "cluster").mapInPandas(_search_shards(k, same), "anchor_id long, aim long, id long, score long")
    order = Window.partitionBy("anchor_id", "aim").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels whose
    score is between ``low`` and ``high`` percent of the positive's. ``vectors`` has ``id``, ``label`` and ``terms``, an
    array of integers."""
    shards = stored(_shards(vectors), "candidate-shards")
    unique = vectors.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "terms")).alias("row")).select("id", "row.label", "row.terms")
    anchors = stored(clustered(stored(unique, "anchor-rows")), "anchors")
    anything = F.array(F.struct(F.lit(0).cast("long").alias("aim"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")))
    near = stored(best_in_bands(shards, anchors.withColumn("searches", anything), positives, True), "positives")
    # A positive is named by its rank, as its id may repeat.
    band = F.struct(
        F.col("rank").cast("long").alias("aim"), F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high")
    )
    bands = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(band).alias("searches"))
    found = best_in_bands(shards, anchors.join(bands, "id"), negatives, False)
    aims = near.select("anchor_id", F.col("rank").alias("aim"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(aims, ["anchor_id", "aim"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, over components in steps of 1/256. The label of every seventh one is
    moved to the next class first, so that some neighbours disagree."""
    table = read_corpus(spark, folder, "embeddings").where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    terms = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    vectors = stored(table.select(F.col("vec_id").alias("id"), label.alias("label"), terms.alias("terms")), "labelled-vectors")
    return hard_negatives(vectors, F.col("id") % 50 == 0)
