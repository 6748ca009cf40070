"""Byte-level BPE encoding and decoding of texts of any length.

A text is split into pre-tokens by a pattern, and each pre-token is encoded on its own. Texts up to ``CHUNK``
characters take one pass. Longer ones are cut into chunks that overlap, and pre-tokenised in parallel. A scan depends
only on the text ahead of it, so two scans that share one boundary agree from there on: the first boundary that a
chunk shares with its predecessor joins the two. The pieces between the joints are then encoded in parallel, and
their ids put in order. A text whose chunks share no boundary somewhere (one endless word) is encoded whole.

Decoding concatenates the bytes of the ids.

Defined results: a NULL text is encoded as the empty text, which has no ids. Copies of a long text are encoded once.
Rows keep all their columns inside the ``document`` struct, so names can't clash. Ids are kept as bytes, each id a
little-endian unsigned 32-bit integer.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, small_batches, stored

#: The pattern that splits a text into pre-tokens for the ``.tiktoken`` rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"

#: Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 65_536, 4_096
#: The pattern looks at most so many characters ahead of a boundary.
LOOK_AHEAD = 3


class Codec:
    """Ids of texts and bytes of ids."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(pattern)

    def encode(self, text: str) -> bytes:
        """The splitter of the library that encodes runs out of stack on endless white space, so longer texts are
        split here."""
        if len(text) <= CHUNK + OVERLAP:
            ids = self.bpe.encode_ordinary(text)
        else:
            ids = [i for m in self.pattern.finditer(text) for i in self.bpe._encode_single_piece(m[0])]
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str) -> Codec:
    """One codec per worker and rank file."""
    return Codec(ranks, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file: base64 token and rank on each line. Defaults to the file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def encoder(ranks: bytes, pattern: str = PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to the ids as bytes. Marked as nondeterministic, as else the optimiser encodes
    a text again for each use of its ids."""

    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = codec(ranks, pattern)
        return pd.Series([own.encode(text or "") for text in texts], dtype=object)

    return encode.asNondeterministic()


def decoder(ranks: bytes, pattern: str = PATTERN) -> Callable[[Column], Column]:
    """A function from ids as bytes to the text's UTF-8 bytes."""

    @pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(ranks, pattern)
        return pd.Series([own.decode(x) for x in ids], dtype=object)

    return decode


def _chunks(size: int, overlap: int) -> Callable[[Column], Column]:
    @pandas_udf("array<string>")
    def chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([[t[i : i + size + overlap] for i in range(0, len(t), size)] for t in texts], dtype=object)

    return chunks


def _boundaries(ranks: bytes, pattern: str, size: int, overlap: int) -> Callable[[Column], Column]:
    """Where pre-tokens start in a chunk's first characters, and in those that the next chunk repeats."""

    @pandas_udf("head array<int>, tail array<int>")
    def boundaries(chunks: pd.Series) -> pd.DataFrame:
        own, found = codec(ranks, pattern), []
        for chunk in chunks:
            starts = [m.start() for m in own.pattern.finditer(chunk)]
            known = len(chunk) - LOOK_AHEAD
            found.append(([s for s in starts if s < overlap], [s - size for s in starts if size <= s <= known]))
        return pd.DataFrame(found, columns=["head", "tail"])

    return boundaries


@pandas_udf(T.BinaryType())
def _joined(parts: pd.Series) -> pd.Series:
    return pd.Series([b"".join(x) for x in parts], dtype=object)


def encode_long(texts: DataFrame, ranks: bytes, pattern: str = PATTERN, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode distinct texts (``blob``, ``text``) chunk by chunk. Returns ``blob`` and ``ids``."""
    encode = encoder(ranks, pattern)
    chunks = stored(
        texts.select("blob", F.posexplode(_chunks(size, overlap)("text")).alias("n", "chunk"))
        .repartition("blob", "n")
        .withColumn("starts", _boundaries(ranks, pattern, size, overlap)("chunk")),
        "text-chunks",
    )
    order = Window.partitionBy("blob").orderBy("n")
    joints = (
        chunks.select("blob", "n", "starts")
        .withColumn("cut", F.when(F.col("n") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect("starts.head", F.lag("starts.tail").over(order)))))
        .withColumn("next", F.lead("cut").over(order))
        .withColumn("whole", F.max(F.col("cut").isNull()).over(Window.partitionBy("blob")))
        .select("blob", "n", "cut", "next", "whole")
    )
    end = F.when(F.col("next").isNotNull(), F.col("next") + size).otherwise(F.length("chunk"))
    pieces = (
        chunks.select("blob", "n", "chunk").join(joints.where("NOT whole"), ["blob", "n"])
        .select("blob", "n", encode(F.substring("chunk", F.col("cut") + 1, end - F.col("cut"))).alias("ids"))
        .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts"))
        .select("blob", _joined("parts.ids").alias("ids"))
    )
    endless = texts.join(joints.where("whole").select("blob").distinct(), "blob")
    return pieces.unionByName(endless.select("blob", encode("text").alias("ids")))


def encode_texts(documents: DataFrame, ranks: bytes, text: str = "text", pattern: str = PATTERN, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Every row of ``documents`` as the struct ``document``, with the ids of its text as bytes."""
    small_batches(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(documents[text], F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= size).select("document", encoder(ranks, pattern)("text").alias("ids"))
    long = rows.where(F.length("text") > size).withColumn("blob", F.sha2("text", 256))
    ids = encode_long(long.select("blob", "text").dropDuplicates(["blob"]), ranks, pattern, size, overlap)
    return short.unionByName(long.join(ids, "blob").select("document", "ids"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    encoded = encode_texts(read_corpus(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "document.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoder(ranks)("ids"), 256).alias("decoded_sha256"),
    )
