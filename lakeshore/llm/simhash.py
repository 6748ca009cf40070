"""Group near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint's bit is set if it is set in over half the hashes of the text's word shingles. To find fingerprints at
most two bits apart without comparing all pairs:

1. Embedding: each fingerprint becomes the bit counts of its 4-bit segments. The Manhattan distance of two such
   vectors is at most the number of differing bits, so it is a lower bound.
2. Grid range join: each vector enters its own grid cell and every cell one step away. Two vectors within distance
   two always meet in a cell. Fingerprints that meet no other one are done.
3. Exact check: in a shared cell, each fingerprint goes on to the values that lie in the cell and differ from it in at
   most one bit. Fingerprints differ in at most two bits exactly if they share such a value. All that share one are
   linked to the smallest, so a group of near copies gives links in proportion to its size, not to its square.

Defined results: texts without words (NULL, empty, blank) have the fingerprint zero and form one group. Copies share a
fingerprint, and only distinct fingerprints are joined. Rows without an id belong to a component but can't name it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.components import connected_components
from lakeshore.llm.tables import WORD, read_corpus, small_batches, stored

SEED = 42
#: Bits of a fingerprint, of a segment, and words of a shingle.
BITS, SEGMENT, SHINGLE = 64, 4, 3
#: Shingles whose bits are added up at a time.
BLOCK = 1 << 15

_WORDS = re.compile(WORD.encode())


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's shingles of lower-case (ASCII) words, repeats included; 0 without words."""
    words = _WORDS.findall(text.encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(ends), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprinter(shingle: int = SHINGLE) -> Callable[[Column], Column]:
    """A function from a text column to fingerprints, as signed 64-bit integers."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text or "", shingle) for text in texts], np.uint64).view(np.int64))

    return fingerprints


def segment_counts(x: Column) -> Column:
    """The bit count of each 4-bit segment, in that segment's place."""
    ones = [F.shiftrightunsigned(x, i).bitwiseAND(0x1111111111111111) for i in range(SEGMENT)]
    return ones[0] + ones[1] + ones[2] + ones[3]


def _cells(vector: Column) -> Column:
    """The vector's own grid cell and those one step away, as (cell, segment, step)."""
    def step(i: int, by: int) -> Column:
        count = F.shiftrightunsigned(vector, SEGMENT * i).bitwiseAND(15)
        moved = F.struct((vector + F.lit(by * (1 << SEGMENT * i))).alias("cell"), F.lit(i).alias("segment"), F.lit(by).alias("step"))
        return F.when(count > 0 if by < 0 else count < SEGMENT, moved)

    own = F.struct(vector.alias("cell"), F.lit(0).alias("segment"), F.lit(0).alias("step"))
    return F.array_compact(F.array(own, *[step(i, by) for i in range(BITS // SEGMENT) for by in (-1, 1)]))


def _values() -> Column:
    """Values in the cell that differ from the fingerprint in one bit at most: itself in its own cell; elsewhere, it
    with one bit of the segment set or cleared."""
    bits = F.array(*[F.lit(1).cast("long") * (1 << i) for i in range(SEGMENT)])
    masks = F.transform(bits, lambda bit: F.call_function("shiftleft", bit, F.col("segment") * SEGMENT))
    changed = F.filter(masks, lambda mask: (F.col("fingerprint").bitwiseAND(mask) == 0) == (F.col("step") > 0))
    return F.when(F.col("step") == 0, F.array("fingerprint")).otherwise(F.transform(changed, lambda mask: F.col("fingerprint").bitwiseXOR(mask)))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most two bits apart, directly or through others."""
    own = Window.partitionBy("cell")
    met = (
        distinct.select("fingerprint", F.inline(_cells(segment_counts(F.col("fingerprint")))))
        .withColumn("shared", F.min("fingerprint").over(own) != F.max("fingerprint").over(own)).where("shared")
    )
    return (
        met.select("fingerprint", F.explode(_values()).alias("value"))
        .select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("value")).alias("b"))
        .where("a != b")
    )


def group_fingerprints(rows: DataFrame, key: Column) -> DataFrame:
    """For each distinct ``fingerprint`` of the rows, the smallest key found in its component, as ``least``."""
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("least")), "fingerprints")
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return classes.drop("least").join(classes.groupBy("root").agg(F.min("least").alias("least")), "root").select("fingerprint", "least")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to, named by its smallest id."""
    small_batches(spark)
    documents = read_corpus(spark, folder, "documents")
    rows = stored(documents.select("doc_id", fingerprinter()("text").alias("fingerprint")), "document-fingerprints")
    groups = group_fingerprints(rows, F.col("doc_id"))
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest id stays. Rows without an id
    come last; among rows of one id, a hash of the row decides, and of identical rows one stays."""
    small_batches(documents.sparkSession)
    columns = documents.columns
    digests = [F.xxhash64(F.lit(i), *[documents[c] for c in columns]).alias(f"digest{i}") for i in (1, 2)]
    rank = F.struct(documents[doc_id].isNull().alias("unnamed"), documents[doc_id].alias("id"), *digests)
    rows = stored(documents.select(rank.alias("rank"), fingerprinter()(text).alias("fingerprint")), "document-fingerprints")
    kept = group_fingerprints(rows, F.col("rank")).select("least.digest1", "least.digest2").distinct()
    same = Window.partitionBy("digest1", "digest2").orderBy("digest1", "digest2")
    return (
        documents.select(F.struct("*").alias("document"), *digests).join(kept, ["digest1", "digest2"])
        .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("document.*")
    )
