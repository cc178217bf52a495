"""Ordered per-key operations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. With
one device or one log partition holding a third of all records, that task
would sort a third of the data alone. These helpers split each key's sequence
into chunks (for example hours of message time, or ranges of offsets) that
are monotone in the sort order. Windows run per (key, chunk); the values that
cross a chunk boundary (the last row of the previous chunk, running sums and
maxima of earlier chunks) come from a per-(key, chunk) summary, which is tiny
compared with the rows, and are joined back on (key, chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    return df.withColumn(_CHUNK, chunk)


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-(key, chunk) summary back on equal keys (keys must be non-null).

    The rows are already hash-partitioned and sorted by (key, chunk) for the
    in-chunk window, so only the small summary moves for this join.
    """
    return df.join(summary, [*keys, _CHUNK], "left")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<col>`` for every ``order`` and ``values`` column.

    The previous row is the one just before in ``order`` within the key; the
    first row of a key gets nulls. ``chunk`` must not decrease along ``order``.
    """
    cols = list(dict.fromkeys([*order, *values]))
    packed = F.struct(*[F.col(c) for c in cols])
    data = _with_chunk(df, chunk)
    in_chunk = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    data = data.withColumn("_prev_in_chunk", F.lag(packed).over(in_chunk))

    last_of_chunk = data.groupBy(*keys, _CHUNK).agg(F.max(packed).alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    boundary = last_of_chunk.select(
        *keys, _CHUNK, F.lag("_last").over(by_chunk).alias("_prev_chunk_last")
    )
    data = _join_summary(data, boundary, keys)
    prev = F.coalesce(F.col("_prev_in_chunk"), F.col("_prev_chunk_last"))
    data = data.withColumns({f"{prefix}{c}": prev[c] for c in cols})
    return data.drop("_prev_in_chunk", "_prev_chunk_last", _CHUNK)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    data = _with_chunk(df, chunk)
    in_chunk = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    data = data.withColumn("_sum_in_chunk", F.sum(value).over(in_chunk))
    totals = data.groupBy(*keys, _CHUNK).agg(F.sum(value).alias("_chunk_total"))
    before = (
        Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(*keys, _CHUNK, F.sum("_chunk_total").over(before).alias("_sum_before"))
    data = _join_summary(data, offsets, keys)
    total = F.col("_sum_in_chunk") + F.coalesce(F.col("_sum_before"), F.lit(0))
    return data.withColumn(name, total).drop("_sum_in_chunk", "_sum_before", _CHUNK)


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among the key's earlier rows (null for the first)."""
    data = _with_chunk(df, chunk)
    in_chunk = (
        Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    data = data.withColumn("_max_in_chunk", F.max(value).over(in_chunk))
    maxima = data.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_chunk_max"))
    before = (
        Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = maxima.select(*keys, _CHUNK, F.max("_chunk_max").over(before).alias("_max_before"))
    data = _join_summary(data, earlier, keys)
    return data.withColumn(
        name, F.greatest(F.col("_max_in_chunk"), F.col("_max_before"))
    ).drop("_max_in_chunk", "_max_before", _CHUNK)


def hour_chunk(ts: str = "timestamp") -> Column:
    """Chunk rows by hour of a timestamp column."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600))


def offset_chunk(offset: str = "offset", size: int = 1 << 16) -> Column:
    """Chunk rows by fixed-size ranges of an offset column."""
    return F.floor(F.col(offset) / F.lit(size))
