"""Hard negatives against a comparison of all pairs, with ties, repeated vectors and unusable rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakeshore.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows(count: int = 700) -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, 6)) * 0.4
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 1)  # coarse, so that scores tie
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "own") for i, v in enumerate(vectors)]
    odd = [[0.0] * 6, None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [0.5] * 5, []]
    rows += [(1_000 + 50 * i, v, 1, "own") for i, v in enumerate(odd)]
    return [*rows, (None, [0.5] * 6, 1, "own"), (2_000, [0.5] * 6, None, "own")]


def _expected(rows: list[tuple]) -> list[tuple]:
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], (label + 1) % 10 if i % 7 == 0 else label)
              for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in usable:
        if anchor % 50:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, own == label) for i, other, own in usable if i != anchor and len(other) == len(vector))
        for positive, positive_id, _ in [x for x in scores if x[2]][:5]:
            negatives = [x for x in scores if not x[2] and 50 * -positive <= 100 * -x[0] <= 95 * -positive][:3]
            found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(negatives, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard, cluster, step", [(16_384, 512, 2_048), (100, 4, 16)])
def test_job_matches_a_comparison_of_all_pairs(spark, tmp_path, monkeypatch, shard, cluster, step):
    monkeypatch.setattr(hard_negatives, "STEP", step)
    monkeypatch.setattr(hard_negatives._shards, "__defaults__", (shard,))
    monkeypatch.setattr(hard_negatives.clustered, "__defaults__", (cluster,))
    rows = _rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = hard_negatives.mine_embeddings(spark, str(tmp_path))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_walk_keeps_the_best_and_empty_table(spark, tmp_path):
    vectors, labels = np.array([[90.0, -2.0], [100.0, 1.0], [-100.0, 0.0], [80.0, 0.0]]), np.zeros(4, int)
    number, candidate, score = hard_negatives.search_list(
        vectors, np.arange(10, 14), labels, np.array([[10.0, 0.0]]), np.array([1]), np.array([0]), np.array([0]), np.array([-(2**62)]), np.array([2**62]), 2, True
    )
    assert number.tolist() == [0, 0] and candidate.tolist() == [1, 0] and score.tolist() == [1000, 900]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert hard_negatives.mine_embeddings(spark, str(tmp_path)).count() == 0
