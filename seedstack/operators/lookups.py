"""Resolving natural keys to surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedstack.functions import hash_uint32

# Tables of at most this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the caller has proven the row count small.

    ``rows`` is a count the caller knows (for example the number of calendar
    days).  Beyond ``limit`` the table is left to Spark's shuffle joins.
    """
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    natural: str,
    key: str,
    carry: list[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join a surrogate ``key`` (and optional ``carry`` columns) from ``dim``.

    The join strategy is Spark's: dimensions grow with the data, so they are
    not forced into a broadcast; adaptive execution broadcasts a small one
    and splits skewed keys of a large one.
    """
    cols = [natural, key, *(carry or [])]
    return fact.join(dim.select(*cols), natural, how)


def date_key(date_col: str, first_day) -> F.Column:
    """Key of a date in the gapless calendar that starts on ``first_day``.

    The calendar numbers its days 1, 2, ... so the lookup is arithmetic and
    needs no join.
    """
    return (F.datediff(F.col(date_col), F.lit(first_day)) + F.lit(1)).cast("long")


def assign_sampled_key(fact: DataFrame, id_col: str, n_keys: int, seed: int, out: str) -> DataFrame:
    """Give each row a key drawn uniformly from 1..n_keys, with replacement.

    The draw is a hash of the seed and the row's id, so it is independent per
    row, repeatable, and the same under any partitioning.  With no keys to
    draw from, the key is null.
    """
    if n_keys <= 0:
        return fact.withColumn(out, F.lit(None).cast("long"))
    drawn = F.pmod(hash_uint32("investor", seed, F.col(id_col)), F.lit(n_keys)) + F.lit(1)
    return fact.withColumn(out, drawn.cast("long"))


# A key is hot when it holds more than this many times one shuffle partition's
# fair load, so at most half as many keys as partitions can be hot.
HOT_KEY_FACTOR = 2.0


def hot_keys(df: DataFrame, key: str) -> list:
    """Keys of ``df`` holding far more rows than an even share of one task.

    One aggregate with map-side combining finds them.  The threshold bounds
    their number by the number of shuffle partitions, whatever the data.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = df.select(key).filter(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    threshold = max(HOT_KEY_FACTOR * total / max(parts, 1), 1.0)
    heavy = counts.filter(F.col("n") > F.lit(threshold))
    return [r[key] for r in heavy.collect()]


def skew_aware_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot_from: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``key``) with hot keys split out.

    Rows of the hot keys join a broadcast of just those keys' rows of
    ``small`` (fewer than there are shuffle partitions), so no task receives a hot
    key's share of ``big``; all other rows take the ordinary shuffle join.
    ``hot_from`` may name a cheaper DataFrame with the same key column (the
    raw table) to find the hot keys in, and ``hot`` a list found before;
    they only steer the split.
    """
    if hot is None:
        hot = hot_keys(hot_from if hot_from is not None else big, key)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    rest = big.filter(~is_hot | F.col(key).isNull()).join(small.filter(~is_hot), key, how)
    return hot_part.unionByName(rest)
