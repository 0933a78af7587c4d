"""What the text operators share: opening tables, staging, and typed batches."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import seedstack
from seedstack.settings import checkpoint_root

WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_spec(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Text of a tokenizer's JSON file; the folder defaults to TOKENIZER_DIR.

    It is read where the job is planned and travels with the tasks, so
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def staged(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Later steps and retries after a lost executor read the files.  A run's
    folder has a new name; the cluster's retention for checkpoints removes it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/seedstack-llm/{what}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 of every text of an Arrow column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the session's Python workers, once."""
    context = spark.sparkContext
    if any(name.startswith("seedstack-code") for name in context._python_includes):
        return
    top = os.path.dirname(seedstack.__file__)
    with tempfile.NamedTemporaryFile(prefix="seedstack-code-", suffix=".zip", delete=False) as file:
        with zipfile.ZipFile(file, "w") as archive:
            for folder, _, names in os.walk(top):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        archive.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(file.name)


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], dict | None], schema: str, rows: int = 500) -> DataFrame:
    """``mapInArrow`` for a function that returns the columns of a batch's result.

    The function gets at most ``rows`` rows at a time, which bounds its memory.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                if (columns := make(batch.slice(begin, rows))) is not None:
                    yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, make: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``applyInPandas`` for groups of bounded size."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInPandas(make, schema)
