"""Score texts by a word-pair language model with stupid backoff, counted over a corpus.

A word's score after its predecessor is the pair's count over the predecessor's count. A pair that the corpus lacks backs
off to ``BACKOFF`` times the second word's share of all words; a word that the corpus lacks counts as if it were there
once. The first word of a text has no predecessor, and scores its share. The score of a text is the mean logarithm over its
words. A corpus that scores its own texts has all their pairs, so nothing backs off there.

All words and all pairs are counted, however rare. Their tables grow with the corpus: they are partitioned by hash, joined
to the words and pairs of each document, and summed by document.

A corpus that scores its own texts does so without joining words to pairs, as the sum of a text's scores is that of the
logarithms of its pairs' counts, less those of its words' counts. What occurs once adds nothing to it, so only repeated words
and pairs are kept. Most places in texts are taken by a few frequent ones; their counts go to every task, and just the
rest is shuffled. There, words and pairs are told apart by 64-bit hashes: among a billion different ones, the chance that any
two are taken for one is about 3%.

Defined results: texts without words (NULL, empty, blank) have no score. Rows of the same id and text get the same
score. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tables import read_corpus, stored, word_count

#: What separates words.
SPACE = r"[\x20\x09-\x0D]+"
#: What a word keeps of its share when the pair was never counted.
BACKOFF = 0.4
#: Words and pairs are frequent that make up this share of all words or more, so there are at most 1,000,000 of them.
FREQUENT = 1 / 500_000
#: Texts that a task splits into words at a time.
TEXTS_AT_ONCE = 512
#: The rare words and pairs of texts are looked up in so many rounds, each with its share of the keys, as their places take more
#: room than the texts.
ROUNDS = 2
#: The key that counts all words, and the factor that makes a pair's key differ from that of its words the other way round.
ALL_WORDS, FIRST_WORD = 0, np.uint64(0x9E3779B97F4A7C15)
LAST_KEY = np.iinfo(np.int64).max


def word_pairs(documents: DataFrame, text: str, *keep: Column) -> DataFrame:
    """Each word of each text after its predecessor: ``pair``, two words with a space between, the first one empty at a
    text's start; with the columns to ``keep``."""
    words = documents.select(*keep, F.array_remove(F.split(F.lower(documents[text]), SPACE), "").alias("words"))
    # The list of predecessors is one longer: what follows a text's last word is NULL, and so is that pair.
    pair = F.zip_with(F.concat(F.array(F.lit("")), "words"), "words", lambda first, second: F.concat(first, F.lit(" "), second))
    return words.select(*[c for c in words.columns if c != "words"], F.explode(pair).alias("pair")).where("pair IS NOT NULL")


def pair_scores(pairs: DataFrame, asked: DataFrame) -> DataFrame:
    """The log score of each different ``pair`` that is ``asked`` for, by the counts of ``pairs``."""
    counts = stored(pairs.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first, second = F.substring_index("pair", " ", 1), F.substring_index("pair", " ", -1)
    # Each word of the corpus is the second one of exactly one pair.
    words = stored(counts.groupBy(second.alias("word")).agg(F.sum("n").alias("word_n")), "word-counts")
    total = F.lit(words.agg(F.coalesce(F.sum("word_n"), F.lit(0))).first()[0])
    known = asked.select("pair").distinct().join(counts, "pair", "left").withColumns({"word": second, "before": first})
    known = known.join(words, "word", "left").join(words.select(F.col("word").alias("before"), F.col("word_n").alias("before_n")), "before", "left")
    single = F.coalesce("word_n", F.lit(1)) / F.greatest(total, F.lit(1))
    share = F.when(first == "", single).when(F.col("n").isNull(), BACKOFF * single).otherwise(F.col("n") / F.col("before_n"))
    return known.select("pair", F.log(share).alias("score"))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For some texts at a time: their documents, the key of each word, the place of its text among them, and whether the word
    before it is of the same text."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            document, text = batch.slice(start, TEXTS_AT_ONCE).columns
            lists = pc.split_pattern_regex(text, SPACE)
            words = pc.list_flatten(lists)
            given = pc.not_equal(words, "")
            words = words.filter(given).dictionary_encode()
            place = pc.list_parent_indices(lists).filter(given).to_numpy()
            keys = pd.util.hash_array(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False)
            follows = np.append(False, place[1:] == place[:-1])[: len(place)]
            yield document.to_numpy(), keys[words.indices.to_numpy()], place, follows


def _pair_keys(word: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The keys of the pairs that end in the words that follow another one."""
    return (word[:-1] * FIRST_WORD + word[1:])[follows[1:]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, word, _, follows in _split(batches):
        keys, n = np.unique(np.concatenate([word, _pair_keys(word, follows)]).view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(keys, ALL_WORDS)), pa.array(np.append(n, len(word)))], ["key", "n"])


def own_scores(texts: DataFrame) -> DataFrame:
    """Per ``document`` with words: its ``n_words`` and ``score`` by the counts of all ``texts``, rows of a document's key and its
    text in lower case. Rows of the same key have to hold the same text."""
    spark = texts.sparkSession
    counts = texts.mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    counts = stored(counts, "word-and-pair-counts", tidy=True)
    total = counts.where(F.col("key") == ALL_WORDS).agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    often = counts.where(F.col("n") >= total * FREQUENT).toArrow().sort_by("key")
    frequent = spark.sparkContext.broadcast((np.append(often["key"].to_numpy(), LAST_KEY), np.log(np.append(often["n"].to_numpy(), 1))))

    def look_up(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        """A row for each document, in the first round with the sum over its frequent words and pairs, and one for each place of
        another whose key is of this round."""
        known, logs = frequent.value
        for document, word, place, follows in _split(batches):
            last = np.append(~follows[1:], True)[: len(word)]
            # A text's first word counts by its share and is taken off again by the second one, so both only remain if it is alone.
            inner, alone = follows & ~last, ~follows & last
            keys = np.concatenate([_pair_keys(word, follows), word[inner], word[alone]]).view(np.int64)
            at = np.concatenate([place[follows], place[inner], place[alone]])
            sign = np.ones(len(keys), np.int32)
            sign[follows.sum() : follows.sum() + inner.sum()] = -1
            index = np.searchsorted(known, keys)
            found = known[index] == keys
            sums = np.bincount(at[found], sign[found] * logs[index[found]], len(document)) * (part == 0)
            n_words = np.bincount(place, minlength=len(document))
            rare = np.flatnonzero(~found & (keys % ROUNDS == part))
            rare = rare[np.argsort(at[rare], kind="stable")]  # rows of one document together take less room
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([document, document[at[rare]]])),
                    pa.array(np.concatenate([document, keys[rare]])),
                    pa.array(np.concatenate([np.zeros(len(document), np.int32), sign[rare]])),
                    pa.array(np.concatenate([sums, np.zeros(len(rare))])),
                    pa.array(np.concatenate([n_words, np.zeros(len(rare), int)])),
                ],
                ["document", "key", "sign", "known", "n_words"],
            )

    # No rare key has many rows, so hash tables of their counts stay even, and the places needn't be sorted.
    rare = counts.where(F.col("n") < total * FREQUENT).hint("shuffle_hash")
    log = F.col("known") + F.col("sign") * F.coalesce(F.log("n"), F.lit(0.0))
    rounds = []
    for part in range(ROUNDS):
        places = texts.mapInArrow(partial(look_up, part=part), "document long, key long, sign int, known double, n_words long")
        found = places.join(rare, "key", "left").groupBy("document")
        rounds.append(stored(found.agg(F.sum(log).alias("logs"), F.sum("n_words").alias("words"), F.max("n_words").alias("n_words")), "text-scores", tidy=True))
    sums = reduce(DataFrame.unionByName, rounds).groupBy("document").agg(F.sum("logs").alias("logs"), F.max("words").alias("words"), F.max("n_words").alias("n_words"))
    # Copies of a row add up in both sums; each has the total once.
    score = (F.col("logs") - F.col("words") / F.col("n_words") * F.log(F.lit(total))) / F.col("words")
    return sums.where("words > 0").select("document", "n_words", score.alias("score"))


def language_scores(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", corpus: DataFrame | None = None) -> DataFrame:
    """Per row of ``documents``: its id, ``n_words`` and ``score``, the mean log score of its words by the counts of the
    ``corpus``, a table with the same text column (default: the documents themselves)."""
    key = F.xxhash64(documents[doc_id], documents[text]).alias("document")
    if corpus is None:
        scores = own_scores(documents.select(key, F.coalesce(F.lower(documents[text]), F.lit("")).alias("text")))
        rows = documents.select(F.col(doc_id).alias("doc_id"), key).join(scores, "document", "left")
        return rows.select("doc_id", F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"), "score")
    pairs = word_pairs(documents, text, key)
    known = pair_scores(word_pairs(corpus, text), pairs)
    scores = pairs.join(known, "pair").groupBy("document").agg(F.avg("score").alias("score"))
    rows = documents.select(F.col(doc_id).alias("doc_id"), key, word_count(documents[text]).alias("n_words"))
    return rows.join(scores, "document", "left").select("doc_id", "n_words", "score")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits the language of the whole corpus."""
    return language_scores(read_corpus(spark, folder, "documents").select("doc_id", "text"))
