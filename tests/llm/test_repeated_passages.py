"""Repeated passages against a count of all windows, on texts of few different words (so that much repeats)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakeshore.llm import repeated_passages


def _left(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    words = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    found = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        found.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return found


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab c défg", k=1)[0] + rng.choice("xy") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    passage = " ".join(f"w{i}" for i in range(50))
    texts += [None, "", " \n", "one", "a " * 200, passage, f"start {passage} end", f"other\t{passage}\x0bend {passage}", passage, " ".join(map(str, range(300)))]
    return texts + texts[:3]


@pytest.mark.parametrize("length, group", [(3, 1_000), (3, 4), (35, 1_000), (35, 2), (90, 50)])
def test_removes_what_a_count_of_all_windows_finds(spark, length, group):
    texts = _texts()
    rows = [(i % 7 if i else None, text, "kept column", i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, name string, content int")
    found = repeated_passages.without_repeats(documents, length=length, group=group).orderBy("document.content").collect()
    assert [(r["n_words"], r["n_removed"], r["kept"]) for r in found] == _left(texts, length)
    assert [r["document"]["doc_id"] for r in found] == [row[0] for row in rows]


def test_job_and_empty_table(spark, tmp_path):
    rows = [(1, "x " * 40), (2, None), (3, " ".join(map(str, range(40))))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeated_passages.deduplicated_corpus(spark, str(tmp_path)).collect()}
    assert found == {1: (40, 40), 2: (0, 0), 3: (40, 0)}
    assert repeated_passages.without_repeats(documents.limit(0)).count() == 0
