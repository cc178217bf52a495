"""Per-group top-k that stays parallel when one group is hot.

A window partitioned by the group alone would rank a hot group's rows in one
task. Here rows are first ranked within (group, salt) buckets, which spreads a
hot group over ``salts`` tasks and keeps at most ``k`` rows per bucket; the
final ranking per group then sees at most ``salts * k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    salts: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (a total order).

    ``salt`` is any well-spread column expression (for example a hash of a
    unique key); it only decides which bucket a row is pre-ranked in.
    """
    bucketed = df.withColumn("_salt", F.pmod(salt, F.lit(salts)))
    in_bucket = Window.partitionBy(*groups, "_salt").orderBy(*order)
    candidates = bucketed.withColumn("_r", F.row_number().over(in_bucket)).filter(
        F.col("_r") <= k
    )
    in_group = Window.partitionBy(*groups).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(in_group))
        .filter(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
