"""Counting records that fall into half-open offset ranges.

A join on ``lo <= offset < hi`` has no equality key beyond the partition, so
Spark would compare every record of a partition with every range of it. Here
each range is expanded to the fixed-size offset buckets it touches and the
records are equi-joined on (keys, bucket); each record meets only the few
ranges near it, and the work stays linear in records plus covered buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = 1024


def count_in_ranges(
    records: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    position: str,
    lo: str,
    hi: str,
    counts: dict[str, Column] | None = None,
    bucket: int = BUCKET,
) -> DataFrame:
    """For every row of ``ranges``, aggregate the ``records`` with lo <= position < hi.

    ``ranges`` must have distinct, non-null rows; all of its columns are kept. ``counts``
    maps output names to aggregate expressions over the matched records
    (default: ``records`` = number of matches). Ranges without matches get 0.
    """
    counts = counts or {"records": F.count(F.lit(1))}
    range_cols = list(ranges.columns)
    first = F.floor(F.col(lo) / F.lit(bucket)).cast("long")
    last = F.floor((F.col(hi) - F.lit(1)) / F.lit(bucket)).cast("long")
    touched = ranges.filter(F.col(hi) > F.col(lo)).withColumn(
        "_bucket", F.explode(F.sequence(first, last))
    )
    rec = records.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col(position).alias("_r_pos"),
        F.floor(F.col(position) / F.lit(bucket)).cast("long").alias("_r_bucket"),
        *[c for c in records.columns if c not in (*keys, position)],
    )
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys] + [F.col("_bucket") == F.col("_r_bucket")]
    matched = touched.join(rec, cond).filter(
        (F.col("_r_pos") >= F.col(lo)) & (F.col("_r_pos") < F.col(hi))
    )
    agg = matched.groupBy(*range_cols).agg(*[e.alias(n) for n, e in counts.items()])
    return ranges.join(agg, range_cols, "left").select(
        *range_cols, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in counts]
    )


def count_in_long_ranges(
    records: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    position: str,
    lo: str,
    hi: str,
    name: str = "records",
) -> DataFrame:
    """Like ``count_in_ranges`` for long ranges, such as a consumer group's backlog.

    Records are counted once per bucket of offsets. A range sums the buckets that
    it covers whole and meets single records only in the buckets at its two ends,
    so the work doesn't multiply with the number of ranges over a partition.
    """
    range_cols = list(ranges.columns)
    size = F.lit(BUCKET)
    ranges = ranges.withColumns(
        {"_first": F.ceil(F.col(lo) / size).cast("long"), "_last": F.floor(F.col(hi) / size).cast("long")}
    )
    per_bucket = records.groupBy(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.floor(F.col(position) / size).cast("long").alias("_b")
    ).agg(F.count(F.lit(1)).alias("_n"))
    inside = [F.col(k) == F.col(f"_b_{k}") for k in keys]
    whole = ranges.join(per_bucket, [*inside, F.col("_b") >= F.col("_first"), F.col("_b") < F.col("_last")]).select(
        *range_cols, "_n"
    )
    head_end = F.least(F.col("_first") * size, F.col(hi))
    tail_start = F.greatest(F.col("_last") * size, head_end)
    ends = ranges.select(
        *range_cols,
        F.explode(
            F.array(
                F.struct(F.col(lo).alias("lo"), head_end.alias("hi")),
                F.struct(tail_start.alias("lo"), F.col(hi).alias("hi")),
            )
        ).alias("_end"),
    ).select(*range_cols, F.col("_end.lo").alias("_end_lo"), F.col("_end.hi").alias("_end_hi"))
    rest = count_in_ranges(
        records, ends.filter("_end_hi > _end_lo"), keys, position, "_end_lo", "_end_hi", {"_n": F.count(F.lit(1))}
    ).select(*range_cols, "_n")
    total = whole.unionByName(rest).groupBy(*range_cols).agg(F.sum("_n").alias(name))
    return ranges.join(total, range_cols, "left").select(
        *range_cols, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    )
