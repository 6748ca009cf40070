"""Token alignment against common ends and overlaps computed pair by pair."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

from tokenizers import Tokenizer

from lakeshore.llm import token_alignment

TEXTS = [
    None, "", " ", "one", "Hello hello world, it's 12 o'clock\n\n", "Hello hello world, it's 12 o'clock\n\n", "<|endoftext|> </s> tokenization",
    "in the text a ▁ that reads as a space", "漢字 ☃ é naïve übergrößen" * 30, "a" * 5_000, "word " * 2_000, "\x00 tab\t\t  end ",
]


def _groups(a: list[int], b: list[int]) -> list[tuple[list[int], list[int]]]:
    """The tokens between common ends."""
    found, common = [], sorted(set(a) & set(b))
    for before, end in zip([0, *common], common):
        found.append(tuple([i for i, x in enumerate(ends) if before < x <= end] for ends in (a, b)))
    return found


def test_walk_finds_common_ends():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randint(1, 40)
        a, b = (sorted({*rng.sample(range(1, size), rng.randint(0, size - 1)), size}) for _ in range(2))
        count, text, links = token_alignment.align(list(range(len(a))), list(range(len(b))), a, b)
        expected = _groups(a, b)
        assert count == len(expected) and text == ";".join("|".join(",".join(map(str, side)) for side in group) for group in expected)
        starts_a, starts_b = [0, *a], [0, *b]
        overlaps = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
        assert sorted(divmod(link, 2**32) for link in links.tolist()) == overlaps


def test_job_counts_links_over_the_corpus(spark, tmp_path):
    rows = [(i if i != 4 else None, text, "own", 1) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, links string, n int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_LEVEL))
    first.encode_special_tokens = True
    second, spelled = token_alignment.pieces(token_alignment.read_pieces())
    tokens = token_alignment.codec(token_alignment.read_byte_level(), token_alignment.PATTERN).tokens
    links, groups, sizes = {}, {}, {}
    for number, text in enumerate(TEXTS):
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        ends = [list(accumulate(len(names[i]) for i in ids)) for names, ids in ((tokens, a), (spelled, b))]
        if not text or b"".join(spelled[i] for i in b) != f" {text}".encode():
            links[number], groups[number], sizes[number] = [], [], (0, 0)
            continue
        groups[number] = [tuple([ids[i] for i in side] for ids, side in zip((a, b), group)) for group in _groups(*ends)]
        links[number] = []
        for side_a, side_b in _groups(*ends):
            links[number] += [
                (a[i], b[j]) for i in side_a for j in side_b
                if max(ends[0][i - 1] if i else 0, ends[1][j - 1] if j else 0) < min(ends[0][i], ends[1][j])
            ]
        sizes[number] = len(a), len(b)
    assert sum(not links[i] for i in links) == 3  # NULL, empty, and the text with a mark that reads as a space
    counts = Counter(link for found in links.values() for link in found)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = []
    for number, (doc_id, *_) in enumerate(rows):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[number])
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        own = links[number]
        expected.append((doc_id, *sizes[number], len(groups[number]), len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), digest))
    assert sorted(map(tuple, token_alignment.align_corpus(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)


def test_counts_beyond_the_broadcast_limit_and_empty_table(spark, monkeypatch):
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    aligned = token_alignment.aligned_texts(documents, token_alignment.read_byte_level(), token_alignment.read_pieces())
    small = sorted(map(tuple, token_alignment.with_corpus_counts(aligned).collect()))
    monkeypatch.setattr(token_alignment, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, token_alignment.with_corpus_counts(aligned).collect())) == small
    assert token_alignment.with_corpus_counts(aligned.limit(0)).count() == 0
