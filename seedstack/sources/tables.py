"""Readers and writers of the raw sources.

Sources come in three shapes: operational database tables (JDBC), CSV drops
with headers and quoted commas, and Parquet copies of either.  Each reader
applies the declared schema from :mod:`seedstack.sources.schemas`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedstack.sources import schemas


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw source ``name`` from ``source_dir`` with its declared schema.

    ``source_dir`` holds one ``<name>.parquet`` file or folder per source.
    Columns are selected by name, so a file with extra or reordered columns
    still loads.
    """
    schema = schemas.RAW_SOURCES[name]
    df = spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*schemas.columns(schema))


def read_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several raw sources at once, keyed by name."""
    wanted = list(names) if names is not None else list(schemas.RAW_SOURCES)
    return {name: read_source(spark, source_dir, name) for name in wanted}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV whose fields may hold quoted commas, newlines and long text.

    An unquoted empty field is null and a quoted empty field (``""``) an
    empty string, as :func:`write_csv` writes them.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as header CSV; commas inside fields are quoted.

    The output is a folder of part files written in parallel, one per task.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    key_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full scan of an operational table, split into ranges of its numeric key.

    The key bounds are read first with one small query, then each of
    ``num_partitions`` tasks reads its own key range in parallel.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, **props)
        .option("query", f"SELECT MIN({key_column}) AS lo, MAX({key_column}) AS hi FROM {table}")
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is not None and bounds[0] is not None and bounds[1] is not None:
        reader = (
            reader.option("partitionColumn", key_column)
            .option("lowerBound", int(bounds[0]))
            .option("upperBound", int(bounds[1]) + 1)
            .option("numPartitions", max(1, num_partitions))
        )
    df = reader.load()
    # Databases return upper-case names and wider types; conform by name.
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_jdbc_query(
    spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read the result of one query from a database (for example the warehouse)."""
    return spark.read.format("jdbc").options(url=url, **(properties or {})).option("query", sql).load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Append to, or truncate and reload, a database table by column name."""
    writer = (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, **(properties or {}))
        .option("batchsize", batch_size)
    )
    if mode == "overwrite":
        writer = writer.option("truncate", True)
    writer.mode(mode).save()
