"""Scores of texts that the counted corpus doesn't hold, against plain counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lakeshore.llm import ngram_lm

CORPUS = ["the old bridge", "the old Town", "a bridge", None, "", "the"]
TEXTS = ["the old bridge", "the town bridge", "unknown words here", "old", None, " ", "the old bridge"]


def _score(text: str | None, singles: Counter, pairs: Counter) -> float | None:
    words, total = (text or "").lower().split(), sum(singles.values())
    if not words:
        return None
    scores = [max(singles[words[0]], 1) / total]
    for pair in zip(words, words[1:]):
        scores.append(pairs[pair] / singles[pair[0]] if pairs[pair] else ngram_lm.BACKOFF * max(singles[pair[1]], 1) / total)
    return sum(map(math.log, scores)) / len(scores)


def test_unseen_pairs_back_off(spark):
    counted = [(text or "").lower().split() for text in CORPUS]
    singles, pairs = Counter(w for words in counted for w in words), Counter(p for words in counted for p in zip(words, words[1:]))
    corpus = spark.createDataFrame([(text, 1) for text in CORPUS], "text string, pair int")
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in ngram_lm.language_scores(documents, corpus=corpus).collect()}
    assert found == {i: pytest.approx(_score(text, singles, pairs)) for i, text in enumerate(TEXTS)}
