"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

Two fingerprints at most ``RADIUS`` bits apart have a common variant that is at most
half as far from both. So every fingerprint stands for all variants within half the
radius, and fingerprints that share one meet:

1. The variants are dealt to tasks by their leading bits. All variants of a fingerprint
   that begin alike travel as one row, which says how many more bits may be flipped.
   Beginnings with too many variants are split by further bits until each fits a task.
   This always ends: a whole variant has no more fingerprints around it than there are
   ways to flip half the radius.
2. A task writes out the variants of its rows, sorts them and links the fingerprints of
   equal ones. Links between fingerprints that are connected already are left out.
3. The links connect documents to components.

Documents with equal fingerprints are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table
from trackflow.llm.words import small_batches
from trackflow.operators.graph import connected_components
from trackflow.session import written_table

SHINGLE = 4
SEED = 42
BITS = 64
RADIUS = 4
#: Variants that share their leading bits and meet in one task: about 100 MB of its memory.
MOST_VARIANTS = 1 << 21
#: Further leading bits for beginnings that exceed it.
MORE_BITS = 6


def fingerprint_bits(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of each text; zero without words."""
    hashes: list[int] = []
    first = [0]
    for text in texts.to_pylist():
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if words:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            size = min(SHINGLE, len(words))
            hashes += [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
        first.append(len(hashes))
    packed = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    prints = np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if b > a:
            ones = np.zeros(BITS, np.int64)
            for at in range(a, b, 1 << 16):
                ones += np.unpackbits(packed[at : min(b, at + (1 << 16))], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            prints[i] = np.packbits(2 * ones > b - a, bitorder="little").view(np.uint64)[0]
    return prints


def fingerprints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return id and fingerprint (a signed 64-bit number with the same bits) of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = fingerprint_bits(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(read, "id long, fingerprint long")


def flips(first: int, last: int, most: int) -> list[tuple[int, int]]:
    """Every way to flip up to ``most`` of the bits ``first`` to ``last`` - 1, counted from the highest: mask and number of flips."""
    return [(sum(1 << (BITS - 1 - b) for b in chosen), k) for k in range(most + 1) for chosen in combinations(range(first, last), k)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def begin_variants(rows: DataFrame, depth: int, more: int) -> DataFrame:
    """Settle ``more`` further leading bits of the variants, which are settled up to ``depth``.

    Rows have fingerprint, variant and left: the number of flips still allowed.
    """
    ways = F.array(*(F.struct(F.lit(_signed(m)).cast("long").alias("mask"), F.lit(k).alias("used")) for m, k in flips(depth, depth + more, RADIUS // 2)))
    fitting = F.filter(ways, lambda way: way["used"] <= F.col("left"))
    return rows.select("fingerprint", "variant", "left", F.explode(fitting).alias("way")).select(
        "fingerprint", F.col("variant").bitwiseXOR(F.col("way.mask")).alias("variant"), (F.col("left") - F.col("way.used")).alias("left"),
        F.lit(depth + more).alias("depth"),
    )


def _variants_of(left, depth):
    """How many variants a row stands for."""
    rest = F.lit(BITS) - depth
    return F.when(left == 0, F.lit(1)).when(left == 1, rest + 1).otherwise(1 + rest + rest * (rest - 1) / 2).cast("long")


def dealt_variants(prints: DataFrame) -> DataFrame:
    """Rows of begun variants with the ``start`` they share, none of which has more than ``MOST_VARIANTS``."""
    count = prints.count()
    depth = max(6, math.ceil(math.log2(max(count, 1) * len(flips(0, BITS, RADIUS // 2)) / MOST_VARIANTS)) + 4)
    rows = begin_variants(prints.select("fingerprint", F.col("fingerprint").alias("variant"), F.lit(RADIUS // 2).alias("left")), 0, depth)
    done = []
    while True:
        start = F.shiftrightunsigned("variant", BITS - depth)
        rows = rows.withColumn("start", start)
        hot = rows.groupBy("start").agg(F.sum(_variants_of(F.col("left"), F.col("depth"))).alias("variants")).filter(F.col("variants") > MOST_VARIANTS)
        hot = written_table(hot.select("start"), "simhash-hot")
        if depth == BITS or hot.isEmpty():
            break
        done.append(rows.join(hot, "start", "left_anti").select("fingerprint", "variant", "left", "depth", "start"))
        more = min(MORE_BITS, BITS - depth)
        rows = begin_variants(written_table(rows.join(hot, "start", "left_semi"), "simhash-split"), depth, more)
        depth += more
    for part in done:
        rows = rows.select("fingerprint", "variant", "left", "depth", "start").union(part)
    return rows


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of ``n`` positions is connected to by the pairs a, b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_pairs = label[a] != label[b]
        a, b = a[open_pairs], b[open_pairs]
    return label


def link_variants(prints: np.ndarray, variants: np.ndarray, left: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect fingerprints that share a variant: pairs that hold the same groups together as all such pairs."""
    unique, own = np.unique(prints, return_inverse=True)
    whole, owner = [], []
    for d, k in {(int(d), int(k)) for d, k in zip(depth, left)}:
        at = np.flatnonzero((depth == d) & (left == k))
        masks = np.array([m for m, _ in flips(d, BITS, k)], np.uint64)
        whole.append((variants[at][:, None] ^ masks).ravel())
        owner.append(np.repeat(own[at].astype(np.int32), len(masks)))
    values, owners = np.concatenate(whole), np.concatenate(owner)
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    same = np.flatnonzero(values[1:] == values[:-1])
    pairs = np.unique(owners[same].astype(np.int64) * len(unique) + owners[same + 1])
    a, b = pairs // len(unique), pairs % len(unique)
    near = np.bitwise_count(unique[a] ^ unique[b]) <= RADIUS
    label = _joined(a[near], b[near], len(unique))
    linked = np.flatnonzero(label != np.arange(len(unique)))
    return unique[linked], unique[label[linked]]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links a, b that connect all fingerprints at most ``RADIUS`` bits apart, directly or through others."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def solve(rows):
            a, b = link_variants(rows[0].view(np.uint64), rows[1].view(np.uint64), rows[2], rows[3])
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cuts = np.flatnonzero(np.diff(columns[4]) | np.diff(columns[3])) + 1
            if held and (held[-1][4][-1], held[-1][3][-1]) != (columns[4][0], columns[3][0]):
                yield solve([np.concatenate(c) for c in zip(*held)])
                held = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(columns[0])]):
                held.append(tuple(c[a:b] for c in columns))
                if b < len(columns[0]):
                    yield solve([np.concatenate(c) for c in zip(*held)])
                    held = []
        if held:
            yield solve([np.concatenate(c) for c in zip(*held)])

    rows = dealt_variants(prints).select("fingerprint", "variant", "left", "depth", "start")
    return rows.repartition("start", "depth").sortWithinPartitions("depth", "start").mapInArrow(link, "a long, b long")


def simhash_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of each document and the component of near-duplicates it belongs to.

    Returns one row per input row: id, fingerprint (16 hex digits) and component_id, the
    smallest id that can be reached by links between fingerprints at most ``RADIUS``
    bits apart. White space separates words, A-Z are lower-cased. Texts without words,
    null ones included, have the fingerprint zero and are linked like any other. Rows
    without an id take part in no links and have a null component. Rows that repeat an
    id are separate rows. Other columns play no part. An empty table gives no rows.
    """
    index = written_table(fingerprints(docs, key, text), "simhash-index")
    nodes = written_table(index.filter("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-nodes")
    links = written_table(fingerprint_links(nodes.select("fingerprint")), "simhash-links")
    connected = connected_components(links)
    named = nodes.join(connected, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = named.join(smallest, "component").select("fingerprint", "component_id")
    found = index.join(answer, "fingerprint", "left")
    return found.select("id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents: doc_id, fingerprint and component_id."""
    return simhash_components(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
