"""Readers and small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.session import run_folder, table_path

#: Words of 64 bits in the filter that ``prefilter`` sends to all tasks: about 20 MB in memory at most.
FILTER_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``benchmark``, ``labels``, ``pages``)."""
    return spark.read.parquet(table_path(data_dir, name))


def staged_table(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` to a new shared folder and read it back; also a function that removes that folder.

    Call it once every result that depends on the table is written itself.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(f"{folder}/table")

    def remove() -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return spark.read.schema(df.schema).parquet(f"{folder}/table"), remove


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def prefilter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys`` before a join shuffles them.

    The filter has a fixed largest size, however many keys there are. Rows that
    share a bit with a key pass as well: follow with the exact join.
    """
    marked, hit = _marked(rows, keys, key)
    return marked.filter(F.col(hit)).select(*(F.col(f"`{c}`") for c in rows.columns))


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``; rows with a null key stay.

    Only rows that share a bit of the filter with one of the keys are shuffled.
    """
    marked, hit = _marked(rows, keys, key)
    columns = [F.col(f"`{c}`") for c in rows.columns]
    unsure = marked.filter(F.col(hit)).select(*columns)
    return marked.filter(~F.col(hit)).select(*columns).union(unsure.join(keys.select(key), key, "left_anti").select(*columns))


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Add a column that tells whether the bit of a row's key is set by any of ``keys``, and its name."""
    word, bits, hit = (unused_name(rows, n) for n in ("_word", "_bits", "_hit"))
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 64))
    at, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    same_type = keys.select(F.col(key).cast(rows.select(key).schema[0].dataType).alias(key))  # equal keys of other types hash differently
    table = same_type.select(at.alias(word), one.alias(bits)).groupBy(word).agg(F.bit_or(bits).alias(bits))
    found = rows.withColumn(word, at).join(F.broadcast(table), word, "left")
    return found.withColumn(hit, F.coalesce(F.getbit(bits, bit) == 1, F.lit(False))), hit
