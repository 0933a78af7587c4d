"""Shared pieces of the streaming jobs: file-stream sources, checkpointed runs
and idempotent upserts into versioned tables.

Every job reads its source as a file stream, keeps its running state in
Spark's state store (checkpointed under the job's folder) and writes each
micro-batch's changed keys into a versioned table with
:func:`upsert`.  A replayed micro-batch re-emits the same rows, and upserting
them again leaves the table as it was, so a stop at any point followed by a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seedstack import settings
from seedstack.plans.common import source_tag
from seedstack.sources import schemas
from seedstack.sources.store import TableStore, _FS


def stream_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder of a streaming job's checkpoint and output tables for a source."""
    return f"{settings.job_dir(spark, 'streams')}/{source_tag(source_dir)}/{job}"


def read_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read raw source ``name`` as a file stream with its declared schema.

    The source is ``<source_dir>/<name>.parquet``: a folder whose files
    arrive over time, or a single file in the source folder.
    """
    schema = schemas.RAW_SOURCES[name]
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = _FS(spark, path)
    if fs.fs.getFileStatus(fs._p(path)).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def run_available(
    df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def upsert(store: TableStore, table: str, changed: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``table`` whose keys occur in ``changed``, add the rest."""
    if store.exists(table):
        kept = store.read(table).join(changed.select(*keys), keys, "left_anti")
        merged = kept.unionByName(changed.select(*kept.columns))
    else:
        merged = changed
    store.replace(table, merged)
