"""Align the tokens of two tokenizers over the same texts, by diagonal run skipping.

Both tokenizers cut the same bytes, each token ending at some byte. Mostly the two agree for long: then the i-th end of
one equals the (i + shift)-th end of the other. The walk compares slices of both lists at the current shift, twice as many
ends after each match, and from the first miss on half as many each time: it jumps over whole one-to-one runs. Where the
next ends differ, the two lists are followed end by end up to the next common one, which closes a group and sets the new
shift.

Tokens whose bytes overlap are linked. How often the whole corpus links two ids is counted relationally, and the counts go
back to every link. The table of linked ids grows with the vocabularies rather than with the corpus; it is broadcast only
after a count of its rows, and joined by shuffle beyond ``BROADCAST_ROWS``.

Defined results: texts that are NULL, empty, or not spelled by the tokens' bytes have no tokens: zeros and an empty
string. Repeated rows are aligned and counted separately. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.byte_bpe import PATTERN, codec
from lakeshore.llm.tables import read_corpus
from lakeshore.session import fresh_folder

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of ids up to which their counts are broadcast (about 60 bytes each in memory).
BROADCAST_ROWS = 3_000_000
#: Ends that a run's first comparison takes.
PROBE = 4
#: Texts whose results are handed over together.
TOGETHER = 256

RESULT = "doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>"


def read_byte_level(path: str | None = None) -> bytes:
    """The vocabulary of a byte-level tokenizer file as ranks: base64 token and id on each line. Such files write every
    byte as a visible character: itself, or one from U+0100 on in order. Defaults to the file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    table = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return b"\n".join(base64.b64encode(bytes([table[c] for c in token])) + b" %d" % i for token, i in vocabulary.items())


def read_pieces(path: str | None = None) -> bytes:
    """A SentencePiece model. Defaults to the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def token_sizes(ranks: bytes, pattern: str) -> np.ndarray:
    """How many bytes each id of a rank file stands for."""
    return np.array(list(map(len, codec(ranks, pattern).tokens)))


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """One processor per worker and model, and the bytes of its pieces."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return processor, [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def walk(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The groups between common ends of two lists of ends, as ranges (from, to) of both. A one-to-one run comes as one
    item with ranges of equal size; its tokens pair up in order. Both lists must end alike."""
    i = j = 0
    while i < len(a):
        size, start = PROBE, i
        while a[i : i + size] == b[j : j + size] and i + size <= len(a):
            i, j, size = i + size, j + size, 2 * size
        while size > 1:
            size //= 2
            if a[i : i + size] == b[j : j + size] and i + size <= len(a):
                i, j = i + size, j + size
        if i > start:
            yield start, i, j - (i - start), j
        if i == len(a):
            return
        start, other = i, j
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        yield start, i, other, j


def linked(a: list[int], b: list[int], i: int, j: int) -> Iterator[tuple[int, int]]:
    """The overlapping tokens of one irregular group, in order."""
    while True:
        yield i, j
        if a[i] == b[j]:
            return
        if a[i] < b[j]:
            i += 1
        else:
            j += 1


def align(ids_a: list[int], ids_b: list[int], ends_a: list[int], ends_b: list[int]) -> tuple[int, str, np.ndarray]:
    """Number of groups, the groups as text (``a1,a2|b1;a3|b2``), and each link as one number: id a, then id b in 32 bits."""
    names_a, names_b = list(map(str, ids_a)), list(map(str, ids_b))
    count, groups, from_a, from_b = 0, [], [], []
    for i, i_end, j, j_end in walk(ends_a, ends_b):
        if i_end - i == j_end - j and ends_a[i] == ends_b[j]:
            count += i_end - i
            groups += map("|".join, zip(names_a[i:i_end], names_b[j:j_end]))
            from_a += ids_a[i:i_end]
            from_b += ids_b[j:j_end]
        else:
            count += 1
            groups.append(",".join(names_a[i:i_end]) + "|" + ",".join(names_b[j:j_end]))
            if i_end - i == 1 or j_end - j == 1:  # one token overlaps all others
                from_a += ids_a[i:i_end] * (j_end - j)
                from_b += ids_b[j:j_end] * (i_end - i)
                continue
            for x, y in linked(ends_a, ends_b, i, j):
                from_a.append(ids_a[x])
                from_b.append(ids_b[y])
    return count, ";".join(groups), (np.array(from_a, np.int64) << 32) | np.array(from_b, np.int64)


def _align_texts(ranks: bytes, model: bytes, pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    nothing = (0, 0, 0, "", np.empty(0, np.int64))

    def aligned(text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        if not text:
            return nothing
        second, spelled = pieces(model)
        ids_b = second.encode(text)
        bytes_b = [spelled[i] for i in ids_b]
        if b"".join(bytes_b) != b" " + text.encode():
            return nothing
        ids_a = np.frombuffer(codec(ranks, pattern).encode(" " + text), "<u4")  # byte-level ids always spell their text
        ends_a = np.cumsum(token_sizes(ranks, pattern)[ids_a]).tolist()
        return len(ids_a), len(ids_b), *align(ids_a.tolist(), ids_b, ends_a, list(accumulate(map(len, bytes_b))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                n_a, n_b, n_groups, groups, links = zip(*[aligned(text) for text in some["text"].to_pylist()])
                sizes = [len(x) for x in links]
                lists = pa.LargeListArray.from_arrays(pa.array([0, *accumulate(sizes)], pa.int64()), pa.array(np.concatenate(links)))
                columns = [some["doc_id"], *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, sizes)), pa.array(groups, pa.string()), lists.cast(pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return run


def aligned_texts(documents: DataFrame, ranks: bytes, model: bytes, doc_id: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Each text's numbers of tokens, groups and links, its ``groups`` as text and its ``links``."""
    rows = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    return rows.mapInArrow(_align_texts(ranks, model, pattern), RESULT.format(kind=rows.schema["doc_id"].dataType.simpleString()))


def link_counts(links: DataFrame) -> DataFrame:
    """How often each ``link`` occurs: ``link``, ``n``, and whether no other link of the same second id occurs more."""
    counts = links.groupBy("link").agg(F.count("*").alias("n"))
    second = F.col("link").bitwiseAND(F.lit(2**32 - 1))
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.withColumn("second", second).join(most, "second").select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` (with ``links``) with ``n_best``, the links that are their second id's most frequent ones, and
    ``count_sum``, the corpus-wide counts of all links added up."""
    spark = aligned.sparkSession
    path = fresh_folder(spark, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    path = fresh_folder(spark, "link-counts")
    link_counts(rows.select(F.explode("links").alias("link"))).write.parquet(path)
    counts = spark.read.parquet(path)
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    totals = (
        rows.select("row", F.explode("links").alias("link")).join(counts, "link")
        .groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    )
    return rows.drop("links").join(totals, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])


def align_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    aligned = aligned_texts(read_corpus(spark, folder, "documents"), read_byte_level(), read_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_corpus_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
