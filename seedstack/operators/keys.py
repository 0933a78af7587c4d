"""Dense surrogate keys 1..n in a given order, without a single-task sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task, and ``monotonically_increasing_id`` is neither dense nor stable
across runs.  Both methods here number the rows in parallel:

* a single numeric order column: fix range boundaries once from approximate
  quantiles (a few ranges per shuffle partition), number rows inside each
  range with ``row_number``, and add the running count of the earlier
  ranges (a table with one row per range, broadcast because its size is the
  number of ranges, not of rows);
* any other ordering: range-partition and sort, checkpoint so the partitions
  are fixed, then add per-partition offsets to the position within the
  partition.

Either way the result is the same as a global ``row_number`` and does not
depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seedstack.settings import checkpoint_root


# Numbering ranges per shuffle partition: several small ranges per task keep
# the tasks even when the ranges are spread by hashing.
RANGES_PER_PARTITION = 4
# Rows that a task sorts at a time: few enough to stay in memory at any input size.
ROWS_PER_TASK = 200_000


def _shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _numbering_tasks(rows: int) -> int:
    return -(-rows // ROWS_PER_TASK)


def _offsets(counts: DataFrame, bucket: str) -> DataFrame:
    # One row per range; the window has at most a few thousand rows.
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket, F.coalesce(F.sum("n").over(w), F.lit(0)).alias("_offset"))


def _numeric_dense_key(
    df: DataFrame, order_col: str, key_name: str, bounds_from: DataFrame | None
) -> DataFrame:
    tasks = _numbering_tasks(bounds_from.count()) if bounds_from is not None else 1
    ranges = max(_shuffle_partitions(df), tasks) * RANGES_PER_PARTITION
    splits = [float("-inf"), float("inf")]
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        source = bounds_from if bounds_from is not None else df
        bounds = source.approxQuantile(order_col, probs, 0.5 / ranges)
        inner = sorted({float(b) for b in bounds})
        splits = [float("-inf"), *inner, float("inf")]
    if len(splits) >= 3:
        bucketizer = Bucketizer(
            splits=splits, inputCol="_order_value", outputCol="_range", handleInvalid="keep"
        )
        bucketed = bucketizer.transform(
            df.withColumn(
                "_order_value", F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
            )
        ).drop("_order_value")
        bucketed = bucketed.withColumn("_range", F.col("_range").cast("int"))
    else:
        bucketed = df.withColumn("_range", F.lit(0))
    # The window hashes whole ranges to tasks.  The range number is already
    # fixed, so there is no sampling pass over the input (as a range
    # repartition would need), and each task numbers a few ranges.
    w = Window.partitionBy("_range").orderBy(F.col(order_col).asc_nulls_first())
    spread = bucketed.repartition(tasks, "_range") if tasks > 1 else bucketed
    numbered = spread.withColumn("_pos", F.row_number().over(w))
    counts = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.broadcast(_offsets(counts, "_range"))
    out = numbered.join(offsets, "_range", "left").withColumn(
        key_name, (F.col("_offset") + F.col("_pos")).cast("long")
    )
    return out.drop("_range", "_pos", "_offset")


def _generic_dense_key(df: DataFrame, order: list[Column], key_name: str) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(_shuffle_partitions(df), *order).sortWithinPartitions(*order)
    # Fix the partitions (and their order) in the shared checkpoint folder,
    # so positions and offsets are computed from the same partitions.  The
    # persist keeps the checkpoint from computing the sort a second time.
    ordered = ordered.persist()
    frozen = ordered.checkpoint(eager=True)
    ordered.unpersist()
    with_pos = frozen.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.broadcast(_offsets(counts, "_part"))
    out = with_pos.join(offsets, "_part", "left").withColumn(
        key_name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return out.drop("_part", "_pos", "_offset")


def _small_dense_key(df: DataFrame, order: list[Column], key_name: str) -> DataFrame:
    # Only for inputs whose size the caller has bounded: one task numbers all.
    return df.withColumn(key_name, F.row_number().over(Window.orderBy(*order)).cast("long"))


# Inputs with at most this many rows (a count the caller proved) are numbered
# in one task.
SMALL_INPUT_ROWS = 100_000


def with_dense_key(
    df: DataFrame,
    order_by: str | list,
    key_name: str,
    bounds_from: DataFrame | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = 1..n dense in ascending ``order_by`` (ties not allowed).

    ``order_by`` is a column name or a list of names/columns.  The key column
    is placed first.  ``bounds_from`` may name a cheaper DataFrame with the
    same order column (such as the raw table before cleaning) to take the
    range boundaries from; they only balance the work and never change the
    keys.  ``known_rows`` is a row count the caller has already established;
    a small one is numbered directly.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    original = df.columns
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]
    if known_rows is not None and known_rows <= SMALL_INPUT_ROWS:
        out = _small_dense_key(df, order, key_name)
    elif len(cols) == 1 and isinstance(cols[0], str) and isinstance(
        df.schema[cols[0]].dataType, NumericType
    ):
        out = _numeric_dense_key(df, cols[0], key_name, bounds_from)
    else:
        # Count first: a small input is numbered directly instead of being
        # range-partitioned and checkpointed.
        rows = df.count()
        if rows <= SMALL_INPUT_ROWS:
            out = _small_dense_key(df, order, key_name)
        else:
            out = _generic_dense_key(df, order, key_name)
    return out.select(key_name, *original)
