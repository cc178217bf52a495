"""Exact document deduplication as a stateful stream.

The stream keeps one state entry per distinct text, in RocksDB on the
executors' disks, and never expires it: the digest as the key, the id of the
document to keep, the locator of its content (file and row) and the number of
copies so far. A text that arrives months later still meets its first copy.

Digests only propose duplicates. For every digest that more than one row has,
the full texts are compared before the group is accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import prefilter
from trackflow.session import is_directory, path_exists, run_folder, table_path, written_table

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOCATED = ("_metadata.file_path", "_metadata.row_index")


def sha256(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def _located(rows: DataFrame, key: str, text: Column) -> DataFrame:
    """Each row's id, text and locator; the locator tells apart rows that repeat an id."""
    path, row = (F.col(c) for c in LOCATED)
    return rows.select(F.struct(F.col(key).cast("long").alias("id"), path.alias("file"), row.alias("row")).alias("at"), text.alias("text"))


def stream_groups(
    spark: SparkSession,
    path: str,
    work_dir: str,
    key: str,
    text: Column,
    digest: Callable[[Column], Column] = sha256,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Run the stream over all files not yet seen and return every digest that several rows share.

    ``work_dir`` holds the stream's checkpoint and its output; calling again
    with the same folder after files were added reads only those. Returns
    digest, keep (the locator with the largest id) and copies.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Many small stores: no disk space set aside for each store's logs.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # A stream reads folders; for a table in one file that is its folder, narrowed to the file's name.
    folder, name = (path, "*") if is_directory(spark, path) else path.rstrip("/").rsplit("/", 1)
    arriving = (
        session.readStream.schema(spark.read.parquet(path).schema)
        .option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        .option("pathGlobFilter", name)
        .parquet(folder)
    )
    state = (
        _located(arriving, key, text)
        .select(digest(F.col("text")).alias("digest"), "at")
        .groupBy("digest")
        .agg(F.max("at").alias("keep"), F.count("*").alias("copies"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.filter("copies > 1").write.mode("overwrite").parquet(f"{work_dir}/groups/batch={batch}")

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()
    schema = "digest binary, keep struct<id:long,file:string,row:long>, copies long, batch int"
    saved = f"{work_dir}/groups"
    changes = spark.read.schema(schema).parquet(saved) if path_exists(spark, saved) else spark.createDataFrame([], schema)
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("keep", "copies"), "copies").alias("last"))
    return latest.select("digest", "last.keep", "last.copies")


def deduplicate(
    spark: SparkSession,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
    digest: Callable[[Column], Column] = sha256,
    work_dir: str | None = None,
) -> DataFrame:
    """Group the rows of a Parquet table by equal text and decide which row of each group stays.

    Returns one row per input row: id, digest, keep_id, copies (rows in the
    group) and kept. The row with the largest id stays; of repeated rows with
    that id, exactly one. A null text counts as empty, and empty texts are equal
    to each other. A row with a null id stays only if no row of its group has
    one. Other columns, whatever their names, play no part. An empty table
    gives no rows.

    Texts are equal when their normalised UTF-8 bytes are; ``digest`` only has
    to be the same for equal texts.
    """
    clean = F.coalesce(normalise(F.coalesce(F.col(text), F.lit(""))), F.lit(""))
    work_dir = work_dir or run_folder(spark, "exact-dedup")
    groups = written_table(stream_groups(spark, path, work_dir, key, clean, digest), "exact-dedup-groups")
    rows = _located(spark.read.parquet(path), key, clean).withColumn("digest", digest(F.col("text")))

    # Full texts of the hits, reduced within each task to one row per distinct text.
    hits = prefilter(rows, groups, "digest").join(groups.select("digest"), "digest", "left_semi")
    texts = hits.groupBy("digest", "text").agg(F.max("at").alias("keep"), F.count("*").alias("copies"))
    clashes = written_table(
        texts.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest"), "exact-dedup-clashes"
    )
    slim = rows.select("at", "digest")
    if clashes.isEmpty():
        decided = slim.join(groups, "digest", "left")
    else:
        # Different texts with one digest: these rows are grouped by their texts instead.
        clashing = prefilter(rows, clashes, "digest").join(clashes, "digest", "left_semi")
        by_text = clashing.groupBy("digest", "text").agg(F.max("at").alias("keep"), F.count("*").alias("copies"))
        decided = (
            slim.join(clashes, "digest", "left_anti")
            .join(groups, "digest", "left")
            .unionByName(clashing.join(by_text, ["digest", "text"]).drop("text"))
        )
    keep = F.coalesce("keep", "at")
    return decided.select(
        F.col("at.id").alias("id"),
        "digest",
        keep["id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        (keep == F.col("at")).alias("kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when each distinct text is kept once.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every document.
    """
    decided = deduplicate(spark, table_path(data_dir, "documents"))
    return decided.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
