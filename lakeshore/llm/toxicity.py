"""Score texts for toxicity with gradient-boosted trees over a few dense features.

Labelled documents fit three things, each on its own part, so that none judges what it has learnt from:

* a lexicon: words, and beginnings of words, found far more often in toxic documents. Beginnings (``abus*``) also
  catch inflected forms that no label has shown. A short list of common insults is always part of it;
* the trees, over lexicon densities, nearness to second-person words, capitals, punctuation and obfuscation;
* an isotonic calibration of the trees' margins to the share of toxic documents.

The fit uses at most about ``FIT_ROWS`` labelled documents, chosen by hash. Every document is scored, from its whole
text and nothing else.

Defined results: a NULL text counts as empty and is scored as such. Repeated labels count once. Where the labels of a
part are all alike or missing, a document scores 1 if the lexicon finds something and else 0. Rows keep their columns
inside the ``document`` struct, so names can't clash.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, small_batches, stored

#: Labelled documents used for the fit, about.
FIT_ROWS = 20_000
#: Beginnings of so many letters may be terms of the lexicon.
STEMS = range(4, 8)
#: A term is kept if it is so much likelier in toxic documents (log-likelihood ratio), up to so many terms.
EVIDENCE, MOST_TERMS = 20.0, 5_000
#: Parts of the documents by CRC-32 of the id: 0 is held out, the others fit the lexicon, trees and calibration.
PARTS, LEXICON, TREES, CALIBRATION = 5, (1, 2), (3,), (4,)

#: Common insults.
INSULTS = (
    "idiot idiots moron morons stupid dumb dumbass loser losers scum trash worthless pathetic disgusting clown imbecile "
    "retard retarded bastard bitch whore slut asshole fuck fucking fucker shit bullshit cunt dick faggot "
    "connard connasse salope putain merde arschloch scheisse wichser idioten pendejo gilipollas puta mierda cabron"
).split()
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split())
#: Characters written in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

WORDS = re.compile(r"[^\W_]+")
#: Letters broken up or replaced inside a word.
OBFUSCATED = re.compile(r"(?<![^\W_])(?:[^\W\d_]+[013457@$!*#]+[^\W\d_]+[^\s,.;:?]*|(?:[^\W\d_][ .*_-]){3,}[^\W\d_])(?![^\W_])")

FEATURES = ("hits", "density", "distinct", "heaviest", "weight", "near_you", "second_person", "capitals", "shouted", "exclamations", "punctuation", "obfuscated", "obfuscated_hits", "log_words")


def terms(text: str) -> set[str]:
    """The words of a text, and the beginnings of its longer words, marked by a star."""
    words = set(WORDS.findall(text.lower()))
    return words | {word[:n] + "*" for word in words for n in STEMS if len(word) > n}


class Weights(dict):
    """Weight of each word by the lexicon, remembered while memory lasts."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        get = self.lexicon.get
        weight = max(get(word, 0.0), *(get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n), 0.0)
        if len(self) > 200_000:
            self.clear()
        self[word] = weight
        return weight


def _distance(place: int, places: list[int]) -> int:
    """From a place to the nearest of the (sorted) places."""
    after = bisect_left(places, place)
    return min(abs(place - other) for other in places[max(0, after - 1) : after + 1])


def features(text: str, weights: Weights) -> list[float]:
    """The values named by ``FEATURES``."""
    words = WORDS.findall(text.lower())
    found = [weights[word] for word in words]
    hits = [i for i, weight in enumerate(found) if weight]
    n, size = max(len(words), 1), max(len(text), 1)
    you = [i for i, word in enumerate(words) if word in SECOND_PERSON]
    near = min((_distance(i, you) for i in hits), default=n) if you else n
    odd = OBFUSCATED.findall(text)
    plain = [re.sub(r"[\W_]", "", word.lower().translate(LOOKALIKES)) for word in odd]
    return [
        float(len(hits)), len(hits) / n, float(len({words[i] for i in hits})), max(found, default=0.0), sum(found) / n,
        1 / (1 + near) if hits and you else 0.0, len(you) / n,
        sum(map(str.isupper, text)) / size, sum(map(str.isupper, text.split())) / n, text.count("!") / n,
        sum(map(text.count, "?*#$%&@")) / size, len(odd) / n, float(sum(weights[word] > 0 for word in plain)), math.log1p(len(words)),
    ]


def featurizer(lexicon: dict[str, float]) -> Callable[[Column], Column]:
    @pandas_udf("array<double>")
    def extract(texts: pd.Series) -> pd.Series:
        weights = Weights(lexicon)
        return pd.Series([features(text or "", weights) for text in texts], dtype=object)

    return extract.asNondeterministic()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and toxic documents by term, added up within a task as far as memory allows."""
    every, toxic = Counter(), Counter()

    def counts() -> pd.DataFrame:
        return pd.DataFrame([(term, n, toxic[term]) for term, n in every.items()], columns=["term", "n", "toxic"])

    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            found = terms(text)
            every.update(found)
            if label:
                toxic.update(found)
            if len(every) > 300_000:
                yield counts()
                every.clear()
                toxic.clear()
    yield counts()


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights (log odds) of the terms that mark toxic documents; ``labelled`` has ``text`` and ``toxic``."""
    n, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    lexicon = dict.fromkeys(INSULTS, 1.0)
    if not 0 < toxic < n:
        return lexicon
    rate = toxic / n
    share = F.col("toxic") / F.col("n")
    rest = F.col("n") - F.col("toxic")
    evidence = 2 * (F.col("toxic") * F.log(share / rate) + F.when(rest > 0, rest * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    found = (
        labelled.select("text", "toxic").mapInPandas(_count_terms, "term string, n long, toxic long")
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") > 0) & (share > (1 + rate) / 2)).withColumn("evidence", evidence).where(F.col("evidence") > EVIDENCE)
        .orderBy(F.desc("evidence"), "term").limit(MOST_TERMS)
    )
    odds = math.log(toxic / (n - toxic))
    return lexicon | {r["term"]: math.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5)) - odds for r in found.collect()}


@dataclass(frozen=True)
class Model:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` to rows that have a ``text``, which goes, as do the steps between."""
        measured = rows.withColumn("values", featurizer(self.lexicon)("text")).drop("text")
        if self.trees is None:
            return measured.withColumn("score", F.when(F.col("values")[0] + F.col("values")[12] > 0, 1.0).otherwise(0.0)).drop("values")
        judged = self.trees.transform(measured.withColumn("features", array_to_vector("values")))
        margin = judged.withColumn("margin", vector_to_array("rawPrediction")[1]).select(*[c for c in rows.columns if c != "text"], "margin")
        scored = self.calibration.transform(margin)
        return scored.withColumn("score", F.greatest(F.least("calibrated", F.lit(1.0)), F.lit(0.0))).drop("margin", "calibrated")


def part(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % PARTS


def fit(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit the model on labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``) that aren't held out."""
    small_batches(documents.sparkSession)
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic", part(F.col("doc_id")).alias("part")).where("part > 0")
    share = rows / max(usable.count(), rows)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("doc_id", "part").agg(F.max("toxic").alias("toxic"))
    sample = stored(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "part", "toxic").agg(F.min("text").alias("text")),
        "toxicity-sample",
    )
    lexicon = learn_lexicon(sample.where(F.col("part").isin(*LEXICON)))
    measured = stored(
        sample.where(~F.col("part").isin(*LEXICON))
        .select("part", F.col("toxic").cast("double").alias("label"), featurizer(lexicon)("text").alias("values")),
        "toxicity-features",
    ).withColumn("features", array_to_vector("values"))
    trees, calibration = (measured.where(F.col("part").isin(*parts)) for parts in (TREES, CALIBRATION))
    if any(x.select("label").distinct().count() < 2 for x in (trees, calibration)):
        return Model(lexicon)
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=2, seed=1).fit(trees.select("label", "features").coalesce(4))
    margins = model.transform(calibration).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(margins.coalesce(1))
    return Model(lexicon, model, isotonic)


def scored(documents: DataFrame, model: Model, carry: Sequence[str]) -> DataFrame:
    """The carried columns of every row as the struct ``document``, and the ``score`` of its text."""
    return model.score(documents.select(F.struct(*[documents[c] for c in carry]).alias("document"), F.coalesce("text", F.lit("")).alias("text")))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic, and whether its label was kept from the fit."""
    documents = read_corpus(spark, folder, "documents")
    result = scored(documents, fit(documents, read_corpus(spark, folder, "labels")), ["doc_id"]).select("document.doc_id", "score")
    held_out = F.coalesce(part(F.col("doc_id")) == 0, F.lit(False))
    return result.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, by a model fitted on ``labelled`` documents."""
    rows = scored(documents, fit(labelled, labels), documents.columns)
    return rows.where(F.col("score") < threshold).select("document.*")
