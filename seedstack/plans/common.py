"""Shared helpers of the jobs: where outputs go and how sources are opened."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from seedstack import settings
from seedstack.operators.warehouse import Warehouse
from seedstack.sources.store import TableStore


def source_tag(source_dir: str) -> str:
    """A short stable name for a source folder, to keep outputs apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def source_state(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> str:
    """A short name for the present files of some source tables: names, sizes and times."""
    hadoop, seen = spark.sparkContext._jvm.org.apache.hadoop.fs, []
    for table in tables:
        path = hadoop.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        seen += [(table, f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files]
    return hashlib.sha1(repr(sorted(seen)).encode("utf-8")).hexdigest()[:12]


def warehouse_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The versioned warehouse built from ``source_dir``."""
    return TableStore(spark, f"{settings.job_dir(spark, 'warehouse')}/{source_tag(source_dir)}")


def output_store(spark: SparkSession, source_dir: str, job: str) -> TableStore:
    """The versioned output tables of ``job`` for ``source_dir``."""
    return TableStore(spark, f"{settings.job_dir(spark, job)}/{source_tag(source_dir)}")


def open_warehouse(spark: SparkSession, source_dir: str, **kwargs) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir, **kwargs)


def write_and_read(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Replace ``table`` in ``store`` with ``df`` and return the written rows."""
    return store.replace(table, df)
