"""Scan versioned texts for secrets, each distinct text once.

Every version of a document is addressed by the SHA-256 of its text (its blob). A ledger remembers which blobs were
scanned under which version of the rules, and what was found. A run scans only pairs of blob and rule version that
the ledger lacks, adds them to it, and joins the findings back to every document that holds the blob.

Rows without any marker of a secret have no findings; their blobs enter the ledger without their text being moved.

Defined results: a NULL text counts as empty. Copies share their findings. An empty table gives no rows. Rows keep
their columns inside the ``document`` struct, so names can't clash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, small_batches, stored
from lakeshore.session import fresh_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``marker`` is a pattern that every text with such a secret matches, for quick rejection;
    ``group`` must have ``at_least`` characters."""

    kind: str
    pattern: str
    marker: str
    at_least: int
    group: int = 0
    any_case: bool = False


#: Assigned passwords and tokens, cloud access keys, and long hexadecimal values.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""[dtnyDTNY]["']?\x20*[:=]""",
        at_least=12, group=2, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA", at_least=18),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{16}", at_least=16),
)

LEDGER = "blob binary, rules string, findings array<struct<kind: string, start: int, end: int>>"
FINDINGS = "array<struct<kind: string, start: int, end: int>>"


def rules_version(rules: Sequence[Rule]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: Sequence[Rule]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in code points, by start and then in the order of the rules."""
    found = []
    for i, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if m.end(rule.group) - m.start(rule.group) >= rule.at_least:
                found.append((m.start(), i, m.end()))
    return [(rules[i].kind, start, end) for start, i, end in sorted(found)]


def _scanner(rules: Sequence[Rule]) -> Callable[[Column], Column]:
    @pandas_udf(FINDINGS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(text, rules) for text in texts], dtype=object)

    return scan


def versions(documents: DataFrame, carry: Sequence[str], text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Each row's carried columns, the address of its text, and the text itself if it holds the marker of a secret.
    Kept in the shared folder, as every later step starts here."""
    content = F.coalesce(documents[text], F.lit(""))
    return stored(
        documents.select(
            F.struct(*[documents[c] for c in carry]).alias("document"),
            F.unhex(F.sha2(content, 256)).alias("blob"),
            F.when(content.rlike("|".join(r.marker for r in rules)), content).alias("suspect"),
        ),
        "text-versions",
    )


def read_ledger(spark: SparkSession, ledger: str, rules: Sequence[Rule]) -> DataFrame:
    """Blobs scanned under this version of the rules. Runs append to the ledger's folder; a ledger without runs is
    a new one."""
    version = rules_version(rules)
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER).drop("rules")
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version).drop("rules").dropDuplicates(["blob"])


def scan_new_blobs(seen: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the blobs of ``seen`` (see :func:`versions`) that the ledger lacks under these rules, and add them."""
    known = read_ledger(seen.sparkSession, ledger, rules).select("blob")
    new = (
        seen.groupBy("blob").agg(F.first("suspect").alias("suspect"))
        .join(known, "blob", "left_anti")
    )
    scanned = new.where("suspect IS NOT NULL").select("blob", _scanner(rules)("suspect").alias("findings"))
    clean = new.where("suspect IS NULL").select("blob", F.array().cast(FINDINGS).alias("findings"))
    (
        scanned.unionByName(clean)
        .select("blob", F.lit(rules_version(rules)).alias("rules"), "findings")
        .write.mode("append").parquet(ledger)
    )


def findings(documents: DataFrame, carry: Sequence[str], ledger: str | None = None, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """For every row of ``documents``, the carried columns as the struct ``document`` and the ``findings`` of its
    blob. Without a ledger a new one is begun in the shared folder."""
    small_batches(documents.sparkSession)
    rules = tuple(rules)
    ledger = ledger or fresh_folder(documents.sparkSession, "secret-ledger")
    seen = versions(documents, carry, text, rules)
    scan_new_blobs(seen, ledger, rules)
    hits = read_ledger(documents.sparkSession, ledger, rules).where(F.size("findings") > 0)
    none = F.array().cast(FINDINGS)
    return (
        seen.where("suspect IS NOT NULL").select("document", "blob").join(hits, "blob", "left")
        .select("document", F.coalesce("findings", none).alias("findings"))
        .unionByName(seen.where("suspect IS NULL").select("document", none.alias("findings")))
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: their number by kind, and their places as ``kind:start:end``."""
    found = findings(read_corpus(spark, folder, "documents"), ["doc_id"])

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    places = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("document.doc_id", *[number(r.kind) for r in RULES], F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def _redactor(mark: str) -> Callable[[Column, Column], Column]:
    @pandas_udf("string")
    def redact(texts: pd.Series, places: pd.Series) -> pd.Series:
        cleaned = []
        for text, spans in zip(texts, places):
            kept, at = [], 0
            for span in spans:
                kept += [text[at : max(at, span["start"])], mark] if span["start"] >= at else []
                at = max(at, span["end"])
            cleaned.append("".join(kept) + text[at:])
        return pd.Series(cleaned, dtype=object)

    return redact


def redacted(documents: DataFrame, text: str = "text", mark: str = "[SECRET]", length: str = "n_chars") -> DataFrame:
    """The documents with every secret in the text replaced by a mark; ``length``, if there is such a column, is
    counted anew. Other rows and columns stay as they are."""
    columns = documents.columns
    found = findings(documents, columns, text=text)
    clean = found.where(F.size("findings") == 0).select("document.*")
    cleaned = found.where(F.size("findings") > 0).select("document.*", _redactor(mark)(F.col("document")[text], "findings").alias("redacted text"))
    new = {text: F.col("redacted text"), length: F.length("redacted text").cast(documents.schema[length].dataType) if length in columns else None}
    return clean.unionByName(cleaned.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns]))
