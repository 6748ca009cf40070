"""Lake tables on any Hadoop file-system URI: scans, overwrites, partitioned upsert writes and catalog names.

Tables are Parquet directories. A plain overwrite replaces rows and schema; a checked overwrite first refuses a
table whose stored schema differs. The gold fact is partitioned by ``Year`` and ``Month`` and is rewritten one
partition at a time with dynamic partition overwrite, so partitions a load does not touch are never written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.schemas import LAYER_TABLES


class SchemaMismatchError(ValueError):
    """The stored table has another schema than the rows meant to replace it."""


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a lake table's current rows. Pass the schema for partitioned tables: partition values are then read as
    declared (``Month='01'`` stays the string ``'01'``) and columns come back in the declared order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The schema of the table stored at ``path``, or None when there is none yet: no such folder, or an empty one.
    Any other error is raised, so that a table that can't be read is never taken for a new one."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def overwrite(df: DataFrame, path: str, replace_schema: bool = True, fmt: str = "parquet") -> None:
    """Replace a table's rows. With ``replace_schema`` the schema is replaced too; without it a stored table of
    another schema is refused before anything is written."""
    if not replace_schema:
        existing = stored_schema(df.sparkSession, path, fmt)
        if existing is not None and _shape(existing) != _shape(df.schema):
            raise SchemaMismatchError(
                f"table at {path} has schema {existing.simpleString()}, refusing rows of {df.schema.simpleString()}"
            )
    df.write.format(fmt).mode("overwrite").save(path)


def ensure_partitioned_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], fmt: str = "parquet"
) -> bool:
    """Create an empty partitioned table from a schema when none is stored; returns True when it was created."""
    if stored_schema(spark, path, fmt) is not None:
        return False
    spark.createDataFrame([], schema).write.format(fmt).mode("overwrite").partitionBy(*partition_by).save(path)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Rewrite exactly the partitions that ``df`` has rows for; all other stored partitions stay as they are.

    Rows are rebalanced by the partition columns first: adaptive execution then gives each partition directory
    few tasks (not one small file per task per partition), splits a very large partition over several tasks, and
    merges small ones.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def in_partitions(partition_by: list[str], partitions: list[tuple]) -> Column:
    """Whether a row lies in one of the given partitions, NULL being a value like any other.

    The partitions form one flat list. Conditions joined one by one would nest as deep as there are partitions, and Spark
    has no room on its stack for some hundreds of them."""
    if not partitions:
        return F.lit(False)
    places = [F.struct(*[F.lit(v).cast("string").alias(p) for p, v in zip(partition_by, values)]) for values in partitions]
    return F.struct(*[F.col(p).cast("string").alias(p) for p in partition_by]).isin(places)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write a whole table laid out by the partition columns, replacing what was stored (rebalanced as above)."""
    writer = df.hint("rebalance", *partition_by).write.format(fmt).mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by).save(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


class NameTakenError(ValueError):
    """A catalog name already belongs to a table stored elsewhere."""


def _check_place(spark: SparkSession, name: str, path: str) -> None:
    """Fail when an existing name reads another folder than ``path``."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
    place = details.where("col_name = 'Location'").select("data_type").first()[0]
    if not place.rstrip("/").endswith(path.removeprefix("file:").replace("///", "/").rstrip("/")):
        raise NameTakenError(f"{name} already names the table at {place}, not {path}")


def register(spark: SparkSession, name: str, path: str, fmt: str = "parquet", follow_schema: bool = False) -> None:
    """Give a stored table a catalog name if it has none. With ``follow_schema`` an entry whose schema no longer
    matches the stored table is recreated (the files stay; only the catalog entry changes)."""
    if table_exists(spark, name):
        _check_place(spark, name, path)
        spark.catalog.refreshTable(name)
        if not follow_schema:
            return
        stored = stored_schema(spark, path, fmt)
        if stored is not None and _shape(spark.table(name).schema) == _shape(stored):
            return
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING {fmt} LOCATION '{path}'")


def register_partitioned(
    spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: list[str], fmt: str = "parquet"
) -> None:
    """Name a partitioned table if unnamed, then make every stored partition visible through the name."""
    if table_exists(spark, name):
        _check_place(spark, name, path)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{p}`" for p in partition_by)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING {fmt} PARTITIONED BY ({parts}) "
            f"LOCATION '{path}'"
        )
    spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def layer_names(prefix: str) -> dict[str, str]:
    """Catalog names of the layer tables under a prefix, e.g. ``P_gold.tb_fact_sales``."""
    return {key: f"{prefix}_{layer}.{table}" for key, (layer, table) in LAYER_TABLES.items()}


def create_layers(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Create the bronze, silver and gold namespaces at their own locations if absent; list the namespaces."""
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}_{layer}` LOCATION '{root}/{layer}'")
    return spark.sql("SHOW SCHEMAS")


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames exposed as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def empty_partitions(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], partitions: list[tuple], fmt: str = "parquet"
) -> None:
    """Overwrite the given partitions with no rows, so that they no longer exist in the stored table.

    This is a static-partition ``INSERT OVERWRITE`` of an empty result through a temporary catalog name, so Spark's
    own overwrite commit replaces the partitions' files; the temporary name is dropped afterwards (the table's
    files stay, as its location is external).
    """
    if not partitions:
        return
    name = f"lakeshore_partition_clear_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{path}'")
    try:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for values in partitions:
            spec = ", ".join(
                f"`{p}` = {'NULL' if v is None else repr(str(v))}" for p, v in zip(partition_by, values)
            )
            spark.sql(f"INSERT OVERWRITE TABLE `{name}` PARTITION ({spec}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
