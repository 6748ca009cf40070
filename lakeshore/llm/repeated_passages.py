"""Remove passages that occur more than once in a corpus, with suffix trees split by prefix.

A window is ``length`` consecutive words of one text. Windows that are equal share a node of the corpus's suffix tree at
depth ``length`` or below, so the leaves under such nodes are where repeats start. The tree is never built whole:

1. Starts that can't repeat are left out. Each window has an anchor, the group of words in it with the least hash. Equal
   windows have equal anchors, so a window whose anchor occurs once in the corpus is unique. Consecutive windows with one
   anchor form a stretch. A stretch that occurs several times repeats as a whole, and is looked at only once below.
2. Stretches that share an anchor but differ give the suffixes: one for each window, cut after ``length`` words.
3. Suffixes are dealt to groups that fit in memory by a prefix. A prefix with too many suffixes is made longer until its
   groups fit. One that reaches the whole ``length`` is itself a node of that depth, and needs no group.
4. Each group's subtree is read off its sorted suffixes: neighbours that share ``length`` words hang under one deep node.

Words are compared by 64-bit hashes. Texts are named by their digests, so equal texts are worked on once.

Defined results: NULL and empty texts have no words. Texts shorter than ``length`` words stay whole. Repeated rows repeat
each other's windows. An empty table gives no rows. Other columns travel inside the ``document`` struct, so their names
can't clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, stored

#: Words of a window.
LENGTH = 35
#: Words of an anchor, at least, and starts that one anchor can serve, at most (they are kept as bits of a long).
ANCHOR, SERVED = 6, 60
#: Words that one symbol of a suffix stands for, and bytes of a symbol.
SYMBOL, SYMBOL_BYTES = 7, 8
#: Suffixes of a group.
GROUP = 200_000
#: Odd factor of the rolling hash, its inverse modulo 2 to the 64th, and a factor that mixes its bits.
FACTOR = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
MIX = np.uint64(0xFF51AFD7ED558CCD)

LEFT = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("kept", T.StringType())


@pandas_udf(T.BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts in compressed form, for the way between tasks."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pd.Series([pack((text or "").encode()) for text in texts], dtype=object)


def words_of(pack: bytes) -> list[bytes]:
    """The words of a packed text. Splitting bytes parts them at the six ASCII white-space characters only."""
    return zstandard.decompress(pack).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    total = np.zeros(max(len(values) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * FACTOR + values[i : i + len(total)]
    return total


def stretches(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of a text, given its words' hashes: first window, number of windows, anchor and content."""
    if len(values) < length:
        return (np.empty(0, np.int64),) * 4
    size = max(min(ANCHOR, length), length - SERVED + 1)
    grams = rolling(values, size) * MIX
    grams ^= grams >> np.uint64(32)
    windows = np.lib.stride_tricks.sliding_window_view(grams, length - size + 1)
    anchor = windows.argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=len(anchor))
    powers = np.cumprod(np.full(len(values), FACTOR))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    content = (before[first + count + length - 1] - before[first]) * np.cumprod(np.full(len(values), INVERSE))[first]
    return first, count, grams[anchor[first]].view(np.int64), content.view(np.int64)


def _find_stretches(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(hashes((text or "").encode().split()), length) for text in batch["text"]]
            columns = dict(zip(("first", "windows", "anchor", "content"), map(np.concatenate, zip(*found))))
            yield pd.DataFrame({"name": np.repeat(batch["name"].to_numpy(), [len(x[0]) for x in found]), **columns})

    return find


def _symbol_starts(length: int) -> np.ndarray:
    """Where the symbols of a suffix start; the last one may overlap the one before."""
    size = min(SYMBOL, length)
    return np.array([*range(0, length - size, size), length - size])


def _cut_suffixes(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One suffix for each window of the stretches asked for, as a string of symbols."""
    parts = _symbol_starts(length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                symbols = rolling(hashes(words_of(row.pack)), min(SYMBOL, length))
                count = np.asarray(row.windows)
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                suffixes = symbols[(np.repeat(row.first, count) + at)[:, None] + parts]
                yield pd.DataFrame({
                    "content": np.repeat(row.content, count), "at": at.astype(np.int32),
                    "symbols": suffixes.view(f"V{SYMBOL_BYTES * len(parts)}").ravel().tolist(),
                })

    return cut


def deep_leaves(suffixes: np.ndarray) -> np.ndarray:
    """Which suffixes hang under a node as deep as they are long, with another one. ``suffixes`` has a row of symbols for
    each. Sorted suffixes are the tree's leaves from left to right."""
    order = np.lexsort(suffixes.T[::-1])
    shared = np.concatenate([[False], (suffixes[order][1:] == suffixes[order][:-1]).all(axis=1), [False]])
    deep = np.empty(len(order), bool)
    deep[order] = shared[1:] | shared[:-1]
    return deep


def _search_subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    symbols = np.frombuffer(b"".join(rows["symbols"]), np.uint64).reshape(len(rows), -1)
    return rows.loc[deep_leaves(symbols), ["content", "at"]]


def repeated_starts(suffixes: DataFrame, depth: int, group: int = GROUP) -> DataFrame:
    """The ``content`` and ``at`` of the suffixes (``symbols``, ``depth`` of them) that occur more than once."""
    groups = max(1, -(-suffixes.count() // group))
    parts, rest = [], suffixes
    for size in range(1, depth + 1):
        rest = rest.withColumn("prefix", F.xxhash64(F.substring("symbols", 1, SYMBOL_BYTES * size)))
        crowded = stored(rest.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > group).select("prefix"), "crowded-prefixes")
        if crowded.isEmpty():
            parts.append(rest)
            rest = None
            break
        parts.append(rest.join(crowded, "prefix", "left_anti"))
        rest = rest.join(crowded, "prefix", "left_semi")
    dealt = parts[0]
    for part in parts[1:]:
        dealt = dealt.unionByName(part)
    found = (
        dealt.select("content", "at", "symbols", F.pmod("prefix", F.lit(groups)).alias("group"))
        .groupBy("group").applyInPandas(_search_subtrees, "content long, at int")
    )
    return found if rest is None else found.unionByName(rest.select("content", "at"))


@pandas_udf(LEFT)
def _without(packs: pd.Series, firsts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    """What stays of a text without its repeated windows: stretches by first window, and bits of the repeated ones."""
    rows = []
    for pack, first, bits, length in zip(packs, firsts, starts, lengths):
        words = words_of(pack)
        covered = np.zeros(len(words) + 1, np.int64)
        if first is not None and len(first):
            row, at = np.nonzero((np.asarray(bits)[:, None] >> np.arange(SERVED)) & 1)
            begins = np.unique(np.asarray(first)[row] + at)
            np.add.at(covered, begins, 1)
            np.add.at(covered, begins + length, -1)
        gone = np.cumsum(covered[:-1]) > 0
        kept = b" ".join([word for word, out in zip(words, gone.tolist()) if not out]) if gone.any() else b" ".join(words)
        rows.append((len(words), int(gone.sum()), kept.decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Each row of ``documents`` without its text, as the struct ``document``, with ``n_words``, ``n_removed`` and
    ``kept``: the words that no repeated window covers, with single spaces."""
    whole = F.coalesce(documents[text], F.lit(""))
    name = F.unhex(F.md5(whole)).alias("name")
    others = [documents[c] for c in documents.columns if c != text]
    found = stored(
        documents.select(name, whole.alias("text")).mapInPandas(_find_stretches(length), "name binary, first int, windows int, anchor long, content long"),
        "text-stretches",
    )
    # What is joined by a key that may hold a third of all rows is stored first: a join of its own, Spark can split it.
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ"))
    anchors = stored(anchors.where("n > 1").select("anchor", "differ"), "shared-anchors")
    shared = stored(found.join(anchors, "anchor"), "shared-stretches")
    contents = stored(
        shared.groupBy("content", "windows").agg(F.count("*").alias("n"), F.min(F.struct("name", "first")).alias("place"), F.max("differ").alias("differ")),
        "stretch-contents",
    )
    asked = (
        contents.where("differ").groupBy("place.name")
        .agg(F.collect_list(F.struct("place.first", "windows", "content")).alias("asked"))
        .select("name", "asked.first", "asked.windows", "asked.content")
    )
    texts = documents.select(name, packed(whole).alias("pack"))
    suffixes = stored(
        texts.dropDuplicates(["name"]).join(asked, "name").select("pack", "first", "windows", "content")
        .mapInPandas(_cut_suffixes(length), "content long, at int, symbols binary"), "text-suffixes",
    )
    starts = repeated_starts(suffixes, len(_symbol_starts(length)), group).select("content", F.expr("shiftleft(1L, at)").alias("bits"))
    every = F.expr("shiftleft(1L, windows) - 1")
    repeated = stored(
        contents.where("n > 1").select("content", every.alias("bits")).unionByName(starts).groupBy("content").agg(F.bit_or("bits").alias("bits")), "repeated-stretches"
    )
    cuts = stored(
        shared.join(repeated, "content").groupBy("name").agg(F.collect_set(F.struct("first", "bits")).alias("cuts")).select("name", "cuts.first", "cuts.bits"),
        "repeated-windows",
    )
    rows = documents.select(F.struct(*others).alias("document"), name, packed(whole).alias("pack")).join(cuts, "name", "left")
    return rows.select("document", _without("pack", "first", "bits", F.lit(length)).alias("left")).select("document", "left.*")


def deduplicated_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 35 words that occur elsewhere too."""
    left = without_repeats(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return left.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
