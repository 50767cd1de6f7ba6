"""Join helpers: broadcast only behind a measured size bound.

A dimension side is broadcast only after one aggregate over it has measured
its rows and text bytes and found them under the limit. Beyond the limit the
join shuffles, except for the keys with most fact rows (such as the counter-sale
customer account): their few dimension rows are broadcast, so their fact rows stay
where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
LIMIT_SETTING = "varejo.broadcast.maxBytes"
# Rough per-row overhead of an UnsafeRow plus hash-table entry, in bytes.
ROW_OVERHEAD = 48


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(LIMIT_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_LIMIT


def measured_bytes(df: DataFrame) -> int:
    """An upper estimate of the in-memory size of ``df``, from one aggregate."""
    text_cols = [f.name for f in df.schema.fields
                 if isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType))]
    fixed = len(df.schema.fields) - len(text_cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.octet_length(F.to_json(c) if isinstance(df.schema[c].dataType, T.ArrayType) else F.col(c))).alias(f"b{i}")
             for i, c in enumerate(text_cols)]
    row = df.agg(*aggs).first()
    rows = row["n"]
    text = sum((row[f"b{i}"] or 0) for i in range(len(text_cols)))
    return rows * (ROW_OVERHEAD + 8 * fixed + 8 * len(text_cols)) + text


def bounded_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its measured size is under the limit, else ``df``."""
    limit = broadcast_limit(df) if limit is None else limit
    if measured_bytes(df) <= limit:
        return F.broadcast(df)
    return df


def left_join_null_safe(fact: DataFrame, dim: DataFrame, key: str,
                        limit: int | None = None, also: Column | None = None) -> DataFrame:
    """Left join on ``key`` where a null key matches a null key, and on the condition
    ``also`` over other columns of both sides.

    Every fact row is kept; a fact row matching several dimension rows is
    repeated once per match. ``dim`` must carry ``key`` and the attributes to
    add. The dimension is broadcast when its measured size allows; otherwise
    only the rows of hot keys are (see ``split_left_join``).
    """
    other = f"__{key}_dim"
    also = F.lit(True) if also is None else also
    renamed = dim.withColumnRenamed(key, other)
    limit = broadcast_limit(dim) if limit is None else limit
    if measured_bytes(renamed) <= limit:
        right = F.broadcast(renamed)
        return fact.join(right, fact[key].eqNullSafe(right[other]) & also, "left").drop(other)
    if fact.isStreaming:
        # Hot keys of a stream are unknown up front: plain shuffle join.
        return fact.join(renamed, fact[key].eqNullSafe(renamed[other]) & also, "left").drop(other)
    return split_left_join(fact, dim, key, also=also)


#: The most keys whose rows a split join keeps out of the shuffle.
HOT_KEYS = 1000


def hot_keys(fact: DataFrame, key: str, most: int = HOT_KEYS) -> list:
    """The ``most`` keys with most fact rows (null is a key): every key that holds
    more than one in ``most`` of the rows is among them."""
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [row[0] for row in counts.orderBy(F.desc("__n"), key).limit(most).select(key).collect()]


def is_among(column: Column, keys: list) -> Column:
    """Whether ``column`` is one of ``keys``, where null equals null; never null."""
    found = F.coalesce(column.isin([k for k in keys if k is not None]), F.lit(False))
    return found | column.isNull() if None in keys else found & column.isNotNull()


def split_left_join(fact: DataFrame, dim: DataFrame, key: str, most: int = HOT_KEYS,
                    also: Column | None = None) -> DataFrame:
    """Left join on ``key`` (null matching null) and ``also`` with a large dimension.

    Rows of the ``most`` hottest keys meet their few dimension rows by broadcast and
    never move; the others are shuffled by key. The result equals the plain join.
    """
    hot = hot_keys(fact, key, most)
    also = F.lit(True) if also is None else also
    other = f"__{key}_dim"
    renamed = dim.withColumnRenamed(key, other)

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left[key].eqNullSafe(right[other]) & also, "left").drop(other)

    return (joined(fact.where(is_among(F.col(key), hot)),
                   bounded_broadcast(renamed.where(is_among(F.col(other), hot)), DEFAULT_BROADCAST_LIMIT))
            .unionByName(joined(fact.where(~is_among(F.col(key), hot)),
                                renamed.where(~is_among(F.col(other), hot)).hint("merge"))))


def duplicate_key_counts(dim: DataFrame, key: str, count_name: str) -> DataFrame:
    """Keys held by more than one row of ``dim`` (the null key included)."""
    return (dim.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
