"""Find and remove passages of evaluation benchmarks in training documents.

Every window of ten consecutive words of a benchmark item goes into a hash set
that is broadcast to all tasks. Each task slides a window of the same width
over its documents' words, looks the hashes up and compares the words
themselves on a hit. A benchmark too large for one broadcast is split, and the
documents are scanned once for each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.llm.tables import read_table, unused_name
from trackflow.llm.words import ALPHANUMERIC, small_batches, split_words, windows
from trackflow.session import written_table

WINDOW = 10
#: Benchmark text per broadcast; its windows take about ten times as much memory.
MOST_BENCHMARK_BYTES = 16 << 20

HIT = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("word_from", T.LongType()),
        T.StructField("word_to", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]
)
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(HIT))])


def benchmark_windows(items: list[tuple[str, str]], width: int = WINDOW) -> dict[int, dict[bytes, tuple[str, ...]]]:
    """For each window length, the windows of the items and the ids of the items that have them.

    An item of fewer words than ``width`` is one window of its own length; an
    item without words has none.
    """
    found: dict[int, dict[bytes, set[str]]] = {}
    for item_id, text in items:
        words = split_words(pa.array([text], pa.string()), ALPHANUMERIC)
        n = len(words.starts)
        size = min(n, width)
        for a in range(n - size + 1 if n else 0):
            found.setdefault(size, {}).setdefault(words.text(a, a + size), set()).add(item_id)
    return {size: {w: tuple(sorted(ids)) for w, ids in of.items()} for size, of in found.items()}


def _hash_table(of: dict[bytes, tuple[str, ...]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the windows, and which of the 65,536 leading bit patterns occur among them."""
    words = split_words(pa.array([w.decode("utf-8") for w in of], pa.string()), ALPHANUMERIC)
    hashes = np.unique(windows(words.hashes(), size)[words.first[:-1]])
    leading = np.zeros(1 << 16, dtype=bool)
    leading[(hashes >> np.uint64(48)).astype(np.int64)] = True
    return hashes, leading


def _scan(texts: pa.Array, tables: dict) -> tuple[np.ndarray, list[list[dict]]]:
    """Words per text, and the hits in each text; neighbouring windows of one item make one hit."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, first = words.hashes(), words.first
    hits: list[list[dict]] = [[] for _ in range(len(texts))]
    for size, (of, (known, leading)) in tables.items():
        seen = windows(hashes, size)
        maybe = np.flatnonzero(leading[(seen >> np.uint64(48)).astype(np.int64)])
        maybe = maybe[known[np.minimum(np.searchsorted(known, seen[maybe]), len(known) - 1)] == seen[maybe]]
        doc = np.searchsorted(first, maybe, side="right") - 1
        whole = maybe + size <= first[doc + 1]
        last: dict[tuple[int, str], dict] = {}
        for a, d in zip(maybe[whole].tolist(), doc[whole].tolist()):
            for item in of.get(words.text(a, a + size), ()):
                run = last.get((d, item))
                if run and a <= run["word_to"]:
                    run["word_to"] = a + size
                else:
                    last[d, item] = run = {"item_id": item, "word_from": a, "word_to": a + size}
                    hits[d].append(run)
    for d, of_doc in enumerate(hits):
        if of_doc:
            begin = words.offsets[d]
            character = np.cumsum((words.data[begin : words.offsets[d + 1]] & 0xC0) != 0x80)
            for run in of_doc:
                run["start"] = int(character[words.starts[run["word_from"]] - begin]) - 1
                run["end"] = int(character[words.ends[run["word_to"] - 1] - 1 - begin])
                run["word_from"] -= int(first[d])
                run["word_to"] -= int(first[d])
    return np.diff(first), hits


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    into: str = "contamination",
    keep_text: bool = True,
    width: int = WINDOW,
    most_bytes: int = MOST_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``into``: the number of words of each text and where benchmark windows occur in it.

    Hits give the item, the range of words and the range of characters, ends
    exclusive. A null text has no words. Benchmark rows without text add
    nothing; rows that repeat an id count as one item; a null id is written as
    an empty string. Repeated documents each get their result. An existing column
    ``into`` is replaced; the others are kept, without ``text`` if ``keep_text``
    is false.
    """
    spark = docs.sparkSession
    docs = docs.drop(into)
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // most_bytes))
    out = docs.withColumn(into, F.lit(None).cast(FOUND))
    for part in range(parts):
        chosen = items if parts == 1 else items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        found = benchmark_windows([(r.id, r.text) for r in chosen.toLocalIterator()], width)
        tables = spark.sparkContext.broadcast({size: (of, _hash_table(of, size)) for size, of in found.items()})
        last = part == parts - 1
        names = [c for c in out.columns if c != text or keep_text or not last]
        schema = T.StructType([out.schema[c] for c in names])

        def scan(batches, tables=tables, names=names):
            for batch in small_batches(batches, text):
                counts, hits = _scan(batch.column(text), tables.value)
                before = batch.column(into).to_pylist()
                rows = [
                    {"n_words": int(n), "hits": [*((b or {}).get("hits") or ()), *h]} for n, h, b in zip(counts, hits, before)
                ]
                added = pa.array(rows, batch.schema.field(into).type)
                yield pa.RecordBatch.from_arrays([added if c == into else batch.column(c) for c in names], names)

        out = out.mapInArrow(scan, schema)
        if not last:
            out = written_table(out, "decontamination")
    return out


def words_hit(hits: Column) -> Column:
    """The number of words inside any hit; overlapping hits count once."""
    ranges = F.array_sort(F.transform(hits, lambda h: F.struct(h["word_from"].alias("a"), h["word_to"].alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))

    def add(done: Column, r: Column) -> Column:
        reach = F.greatest(done["reach"], r["b"])
        return F.struct((done["n"] + reach - F.greatest(done["reach"], F.least(r["a"], reach))).alias("n"), reach.alias("reach"))

    return F.aggregate(ranges, zero, add, lambda done: done["n"])


def _without(text: Column, hits: Column) -> Column:
    """``text`` without the characters inside any hit."""
    ranges = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].cast("int").alias("a"), h["end"].cast("int").alias("b"))))
    zero = F.struct(F.lit("").alias("kept"), F.lit(0).alias("reach"))

    def add(done: Column, r: Column) -> Column:
        gap = F.substring(text, done["reach"] + 1, F.greatest(r["a"] - done["reach"], F.lit(0)))
        return F.struct(F.concat(done["kept"], gap).alias("kept"), F.greatest(done["reach"], r["b"]).alias("reach"))

    return F.aggregate(ranges, zero, add, lambda done: F.concat(done["kept"], F.substring(text, done["reach"] + 1, F.length(text))))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text", **options) -> DataFrame:
    """Remove benchmark passages: whole ``documents`` that contain one, or only the ``spans``.

    Returns the columns of ``docs``. Documents without a hit come back unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = unused_name(docs, "_contamination")
    scanned = find_contamination(docs, benchmark, text=text, into=found, **options)
    hits = F.col(found)["hits"]
    if remove == "documents":
        return scanned.filter(F.size(hits) == 0).drop(found)
    return scanned.withColumn(text, F.when(F.size(hits) > 0, _without(F.col(text), hits)).otherwise(F.col(text))).drop(found)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_contamination(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    hits = F.col("contamination")["hits"]
    items = F.array_sort(F.array_distinct(hits["item_id"]))
    return scanned.select(
        "doc_id",
        F.col("contamination")["n_words"].alias("n_words"),
        words_hit(hits).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hits) > 0).alias("contaminated"),
    )
