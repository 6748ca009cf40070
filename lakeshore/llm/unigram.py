"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

A segmentation's score is the sum of its pieces' scores; the tokenizer takes the best one. An Aho-Corasick automaton
lists every piece that ends at each character, and dynamic programming carries the best score up to there, with its
number of pieces. Ties go to the segmentation whose last piece starts first, as in the tokenizer, which only replaces a
path by a strictly better one. A character that no piece covers costs more than any piece, and counts as its bytes.

No piece crosses from a word into the space before the next one, so words are solved on their own and remembered.

Defined results: NULL and empty texts have 0 tokens and score 0. Rows with the same id are counted separately.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Callable

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, small_batches

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a space in pieces.
SPACE = "▁"
#: An uncovered character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words that a worker remembers; longer ones are not kept.
MEMORY, REMEMBERED = 200_000, 64

Pieces = tuple[tuple[str, float], ...]


def rank_score(rank: int) -> float:
    """Log probability of the piece of that rank by Zipf's law, in steps of 1/64: their sums are then exact in single
    precision too, for texts of up to about 25,000 tokens, so that ties are the same ties everywhere."""
    return -round(64 * math.log(rank + 2)) / 64


def read_pieces(path: str | None = None) -> Pieces:
    """The pieces of a SentencePiece model, scored by rank (a merge-based model has no probabilities of its own).
    Defaults to the vocabulary in the folder TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return tuple((piece, rank_score(rank)) for rank, piece in enumerate(pieces))


class Counter(dict):
    """(pieces, score) of words, remembered while memory lasts."""

    def __init__(self, pieces: Pieces) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)

    def solve(self, word: str) -> tuple[int, float]:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):  # longest first
            ending[end].append(piece)
        counts, scores = [0], [0.0]
        for end, found in enumerate(ending):
            best = None
            for length, score in found:
                score += scores[end + 1 - length]
                if best is None or score > best:
                    best, count = score, counts[end + 1 - length] + 1
            if not found or found[-1][0] > 1:
                score = scores[end] + self.unknown
                if best is None or score > best:
                    best, count = score, counts[end] + len(word[end].encode())
            counts.append(count)
            scores.append(best)
        return counts[-1], scores[-1]

    def __missing__(self, word: str) -> tuple[int, float]:
        solved = self.solve(word)
        if len(word) <= REMEMBERED:
            if len(self) >= MEMORY:
                self.clear()
            self[word] = solved
        return solved

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        solved = [self[word] for word in self.words.findall(SPACE + text.replace(" ", SPACE))]
        return sum(n for n, _ in solved), sum(score for _, score in solved)


@functools.lru_cache(maxsize=2)
def counter(pieces: Pieces) -> Counter:
    """One counter per worker and vocabulary."""
    return Counter(pieces)


def token_counter(pieces: Pieces) -> Callable[[Column], Column]:
    """A function from a text column to the struct of ``n_tokens`` and ``score``."""

    @pandas_udf("n_tokens long, score double")
    def count(texts: pd.Series) -> pd.DataFrame:
        own = counter(pieces)
        return pd.DataFrame([own.count(text or "") for text in texts], columns=["n_tokens", "score"])

    return count


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, and the score of its best segmentation."""
    small_batches(spark)
    documents = read_corpus(spark, folder, "documents")
    return documents.select("doc_id", token_counter(read_pieces())("text").alias("counted")).select("doc_id", "counted.*")
