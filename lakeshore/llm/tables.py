"""Reading the corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import fresh_folder

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: The setting for the rows that a Python worker gets at a time, and its default.
BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")

#: The setting for dropping shuffled rows as soon as a query ends.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers few texts at a time, as some are very long; a setting made by the user stays."""
    if spark.conf.get(BATCH_ROWS[0]) == BATCH_ROWS[1]:
        spark.conf.set(BATCH_ROWS[0], "256")


def stored(df: DataFrame, label: str, tidy: bool = False) -> DataFrame:
    """Write a result as Parquet to a new shared folder and read it back: later steps neither compute it again nor
    lose it with an executor. If ``tidy``, Spark drops the shuffled rows behind it at once, not when they are next collected."""
    path = fresh_folder(df.sparkSession, label)
    before = df.sparkSession.conf.get(DROP_SHUFFLED, None)
    if tidy:
        df.sparkSession.conf.set(DROP_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        if tidy and before is None:
            df.sparkSession.conf.unset(DROP_SHUFFLED)
        elif tidy:
            df.sparkSession.conf.set(DROP_SHUFFLED, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
