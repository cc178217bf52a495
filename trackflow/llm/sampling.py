"""Bounded, repeatable samples of labelled rows for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all of a label's rows if it has fewer.

    A row's place in the sample depends on the hash of its key alone, so the
    sample is the same in every run and costs no shuffle of the rows: each label
    keeps the share of the hash range that its count calls for. Rows without a
    label are never chosen. The number of labels must be small.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, count in sorted(counts.items(), key=str):
        chosen = chosen | ((F.col(label) == value) & (place < per_label / count))
    return rows.filter(chosen)


def fold(key: Column, folds: int) -> Column:
    """A row's fold: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds
