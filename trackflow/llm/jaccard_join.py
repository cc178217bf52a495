"""Near-duplicate documents: an exact similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. The join finds every link without comparing all
pairs:

1. All shingles are put in one order, rare ones first. If two sets are similar
   enough, their *prefixes* in that order share a shingle, and prefixes that are
   ``m - 1`` shingles longer share ``m``. Each document picks the ``m`` that
   makes its estimated cost smallest: longer prefixes cost more postings, more
   required matches leave fewer candidates to verify.
2. Documents that share a prefix shingle meet in the group of that shingle's
   smallest document, its leader. Every candidate pair shares a group; pairs that
   also share the group of a smaller leader are left to that one.
3. Each set has a short bitmap: for every slot of a hash, whether it holds an odd
   number of shingles. Two bitmaps never differ in more bits than their sets differ
   in shingles, so members whose bitmap is too far from all others leave the group
   before any text is moved, and no link is lost.
4. A group compares its members in blocks: first the prefix matches are counted,
   then the full sets of pairs with enough matches. Members already connected are
   not compared again, so a large group of near copies takes one comparison per
   member. Blocks exchange only the members that did not connect to the leader.
5. The links found connect documents to components.

Documents with equal sets are one node throughout, so exact copies cost nothing.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import prefilter, read_table, staged_table, without_keys
from trackflow.llm.words import UNSPACED, mix, small_batches, split_words, windows
from trackflow.operators.graph import connected_components
from trackflow.session import written_table

SHINGLE = 5
#: Similarity as a fraction, so that sizes are compared in whole numbers.
THRESHOLD = (75, 100)
#: Counters of the frequency sketch: 16 MB, however large the corpus.
COUNTERS = 1 << 22
SLICE = 1 << 14
MOST_MATCHES = 8
#: Cost of one more prefix shingle, in units of one comparison of two shingles.
POSTING_COST = 50
#: Members of a group that one task compares with each other, and their shingles in all.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 22
#: Least bits of a set's bitmap; one with more shingles has about as many bits.
BITMAP = 512


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text of fewer than five words is one shingle; one without words is empty.
    """
    words = split_words(texts, UNSPACED)
    hashes = words.hashes()
    shingles = windows(hashes, SHINGLE)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a : b - SHINGLE + 1])
        else:
            yield windows(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Approximate number of documents per shingle, as a table of hashed counters over the whole corpus."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches, text):
            for shingles in shingle_sets(batch.column(text)):
                np.add.at(total, _counter(shingles), 1)
        parts = [(k, total[k * SLICE : (k + 1) * SLICE]) for k in range(COUNTERS // SLICE)]
        parts = [(k, zlib.compress(p.tobytes(), 1)) for k, p in parts if p.any()]
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k for k, _ in parts], pa.int32()), "counts": pa.array([p for _, p in parts], pa.binary())})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(packed.as_py()), np.int64)
                total[k] = total[k] + counts if k in total else counts
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(list(total), pa.int32()), "counts": pa.array([zlib.compress(c.tobytes(), 1) for c in total.values()], pa.binary())}
        )

    schema = "slice int, counts binary"
    summed = docs.select(text).mapInArrow(count, schema).repartition(8, "slice").mapInArrow(add, schema)
    out = np.zeros(COUNTERS, np.int64)
    for row in summed.collect():
        out[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return np.minimum(out, 2**32 - 1).astype(np.uint32)


def rare_first(shingles: np.ndarray, counters: np.ndarray, noise: float) -> tuple[np.ndarray, int, int]:
    """A set in the global order, the length of its prefix and the matches that the prefix requires.

    With ``m`` required matches the prefix holds all but ``need - m`` shingles,
    where ``need`` is the least overlap with any similar set. The estimated cost
    of ``m`` is that of its postings plus comparing the full set with the
    documents expected to share ``m`` prefix shingles.
    """
    n = len(shingles)
    seen = counters[_counter(shingles)]
    order = np.lexsort((shingles, seen))
    need = -(-THRESHOLD[0] * n // THRESHOLD[1])
    lengths = np.minimum(n - need + np.arange(1, MOST_MATCHES + 1), n)
    others = np.cumsum(np.maximum(seen[order].astype(float) - noise, 0))
    matches = np.arange(1, MOST_MATCHES + 1)
    cost = POSTING_COST * lengths + others[lengths - 1] * (1 + n / matches)
    cost[matches > need] = np.inf
    best = int(np.argmin(cost))
    return shingles[order], int(lengths[best]), int(matches[best])


def _node(shingles: np.ndarray) -> int:
    """One id for all documents with this set."""
    both = np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)
    return int(mix(both).astype(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    """For each slot of a hash, whether an odd number of the shingles falls into it."""
    slots = max(BITMAP, 1 << (len(shingles) - 1).bit_length())
    at = (shingles & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=slots) & 1).tobytes()


def _same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of one array, the wider ones folded to the narrowest."""
    width = min(map(len, bitmaps))
    if max(map(len, bitmaps)) > width:
        bitmaps = [np.bitwise_xor.reduce(np.frombuffer(b, np.uint8).reshape(-1, width)).tobytes() for b in bitmaps]
    return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width // 8)


def may_link(nodes: np.ndarray, queries: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray) -> np.ndarray:
    """Which members may be similar to another one, by size and bitmap, if one of the two is in ``queries``.

    Sets that reach the threshold differ in at most (whole - share) / (whole + share)
    of their shingles, counted over both.
    """
    share, whole = THRESHOLD
    keep = np.zeros(len(nodes), dtype=bool)
    for i in np.flatnonzero(queries):
        differing = np.bitwise_count(bitmaps ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        near = (whole + share) * differing <= (whole - share) * (sizes + sizes[i])
        near &= (whole * np.minimum(sizes, sizes[i]) >= share * np.maximum(sizes, sizes[i])) & (nodes != nodes[i])
        keep |= near
        keep[i] |= near.any()
    return keep


def link_members(sets: list[np.ndarray], prefixes: list[int], matches: list[int], queries: list[int]) -> np.ndarray:
    """Connect similar sets: the component of each member, named by a member's position.

    Compares each of ``queries`` with all members that it isn't connected to yet.
    """
    size = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    _, compact = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate(([0], np.cumsum(size)))
    within = np.concatenate([np.arange(n) < p for n, p in zip(size, prefixes)])
    prefix = compact[within]
    prefix_begin = np.concatenate(([0], np.cumsum(prefixes)))[:-1]
    required = np.array(matches)
    mark = np.zeros(int(compact.max()) + 1, dtype=np.int32)
    share, whole = THRESHOLD
    for i in queries:
        other = label != label[i]
        if not other.any():
            continue
        own = compact[begin[i] : begin[i + 1]]
        mark[own[: prefixes[i]]] = 1
        shared = np.add.reduceat(mark[prefix], prefix_begin)
        mark[own] = 1
        small, large = np.minimum(size, size[i]), np.maximum(size, size[i])
        for j in np.flatnonzero(other & (shared >= np.minimum(required, required[i])) & (whole * small >= share * large)):
            if label[j] != label[i]:
                both = int(mark[compact[begin[j] : begin[j + 1]]].sum())
                if whole * both >= share * (size[i] + size[j] - both):
                    label[label == label[j]] = label[i]
        mark[own] = 0
    return label


def _candidates(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The members of each group that may be similar to another one there (see ``may_link``): keys, node, query and id."""
    kept = [*keys, "node", "query", "id"]

    def choose(batches):
        rest = []
        for batch in itertools.chain(batches, [None]):
            parts = [b for b in (*rest, batch) if b is not None and b.num_rows]
            if not parts:
                continue
            held = pa.Table.from_batches(parts).combine_chunks()
            at = np.stack([held.column(k).to_numpy() for k in keys])
            cuts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1).tolist()]
            if batch is None:
                cuts.append(held.num_rows)
            nodes, queries, sizes = (held.column(c).to_numpy() for c in ("node", "query", "n_shingles"))
            bitmaps = held.column("bitmap").to_pylist()
            keep = np.zeros(len(nodes), dtype=bool)
            for a, b in itertools.pairwise(cuts):
                keep[a:b] = may_link(nodes[a:b], queries[a:b], sizes[a:b], _same_width(bitmaps[a:b]))
            rest = held.slice(cuts[-1]).to_batches()  # the last group may go on in the next batch
            yield from held.select(kept).filter(pa.array(keep)).to_batches()

    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(choose, rows.select(*kept).schema)


def _linked(rows: DataFrame, keys: tuple[str, ...], order: Callable[[np.ndarray], tuple[np.ndarray, int, int]]) -> DataFrame:
    """Link the members of each group; ``query`` marks those to compare with all others.

    ``rows`` holds the keys, node, query and text. Returns leader, band, node, root
    and apart: whether the node is not connected to the leader.
    """

    def solve(key, members):
        leader, band = key[:2]
        nodes = list(members)
        sets, prefixes, matches = zip(*(order(shingles) for shingles, _ in members.values()))
        # The leader first: most members connect to it.
        queries = sorted((i for i, n in enumerate(nodes) if members[n][1]), key=lambda i: nodes[i] != leader)
        label = link_members(list(sets), list(prefixes), list(matches), queries)
        lead = label[nodes.index(leader)] if leader in members else -1
        return [(leader, band, n, nodes[label[i]], bool(label[i] != lead)) for i, n in enumerate(nodes)]

    def link(batches):
        def emit(found):
            columns = list(zip(*found)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["leader", "band", "node", "root", "apart"])

        key, members = None, {}
        for batch in small_batches(batches, "text"):
            found = []
            at = zip(*(batch.column(k).to_pylist() for k in keys))
            for now, node, query, shingles in zip(at, batch.column("node").to_pylist(), batch.column("query").to_pylist(), shingle_sets(batch.column("text"))):
                if now != key:
                    if members:
                        found += solve(key, members)
                    key, members = now, {}
                if _node(shingles) == node:  # else the row repeats another document's id
                    members[node] = (shingles, query or (node in members and members[node][1]))
            yield emit(found)
        if members:
            yield emit(solve(key, members))

    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(link, "leader long, band int, node long, root long, apart boolean")


def _groups(postings: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Who may be similar to whom: leader, band and node for each member of a group.

    ``postings`` has shingle, node, n_shingles and matches. Similar sets are of
    similar size, so a shingle's documents only meet within a band of two
    neighbouring size classes. A pair has to share as many prefix shingles as the
    less demanding of the two requires. A document is left out of a band only if it
    cannot reach that number with any document there: for no ``m`` does it have
    ``m`` shingles that it shares within a group requiring ``m`` or fewer. Also
    returns a function that removes the table.
    """
    spread = postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    spread, remove_spread = staged_table(spread.select("shingle"), "shared-shingles")
    shared, remove_shared = staged_table(prefilter(postings, spread, "shingle").join(spread, "shingle"), "shared-postings")
    remove_spread()
    size_class = F.floor(F.log("n_shingles") / math.log(THRESHOLD[1] / THRESHOLD[0])).cast("int")
    banded = shared.select("shingle", "node", "matches", size_class.alias("class")).select(
        "*", F.explode(F.array(F.col("class"), F.col("class") + 1)).alias("band")
    )
    leaders = (
        banded.groupBy("shingle", "band")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"), F.max("class").alias("largest"), F.min("matches").alias("least"))
        .filter("leader <> last AND largest = band")
        .select("shingle", "band", "leader", "least")
    )
    members, remove_members = staged_table(
        banded.join(leaders, ["shingle", "band"]).select("shingle", "band", "leader", "node", "least"), "group-members"
    )
    remove_shared()
    reached = [F.count_if(F.col("least") <= m) >= m for m in range(1, MOST_MATCHES + 1)]
    shingles = members.select("node", "band", "shingle", "least").distinct()
    matched = shingles.groupBy("node", "band").agg(F.array_contains(F.array(*reached), True).alias("matched")).filter("matched")
    groups = members.select("leader", "band", "node").distinct().join(matched.select("node", "band"), ["node", "band"]).filter("node <> leader")
    groups, remove_groups = staged_table(groups, "shingle-groups")
    remove_members()
    return groups, remove_groups


def _uncovered(groups: DataFrame) -> DataFrame:
    """Mark the members of each group that its parent group does not hold.

    The parent is the group of the same band with the smallest leader that holds
    this group's leader. Two members that both belong to the parent meet there, so
    only the others (column ``query``) have to be compared here. Groups without
    such members are dropped.
    """
    parents = groups.groupBy(F.col("node").alias("leader"), "band").agg(F.min("leader").alias("parent"))
    held = groups.select(F.col("leader").alias("parent"), "band", "node", F.lit(True).alias("held"))
    marked = (
        groups.join(parents, ["leader", "band"], "left")
        .join(held, ["parent", "band", "node"], "left")
        .select("leader", "band", "node", F.col("held").isNull().alias("query"), F.col("parent").isNull().alias("top"))
    )
    open_groups = marked.filter("query").select("leader", "band").distinct()
    return marked.join(open_groups, ["leader", "band"], "left_semi")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Returns one row per input row: id, n_shingles and component_id, the smallest
    id that can be reached by links. White space separates words, A-Z are
    lower-cased. Null and empty texts have no shingles and are linked with
    nothing, not even each other. A row with a null id is linked with nothing
    and has a null component. Rows that repeat an id and a text count as copies.
    Other columns play no part. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    frequencies = shingle_frequencies(docs, "text")
    noise = float(frequencies.mean())
    counters = spark.sparkContext.broadcast(frequencies)
    order = lambda shingles: rare_first(shingles, counters.value, noise)

    def prefixes(batches):
        for batch in small_batches(batches, "text"):
            nodes, sizes, required, chosen, bitmaps = [], [], [], [], []
            for doc, shingles in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text"))):
                usable = len(shingles) and doc is not None
                nodes.append(_node(shingles) if usable else None)
                sizes.append(len(shingles))
                ordered, length, matches = order(shingles) if usable else (shingles, 0, 0)
                required.append(matches)
                chosen.append(ordered[:length].view(np.int64))
                bitmaps.append(bitmap(shingles) if usable else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(required, pa.int32()),
                    pa.array(chosen, pa.list_(pa.int64())),
                    pa.array(bitmaps, pa.binary()),
                ],
                ["id", "node", "n_shingles", "matches", "prefix", "bitmap"],
            )

    schema = "id long, node long, n_shingles long, matches int, prefix array<long>, bitmap binary"
    prefixed, remove_prefixes = staged_table(docs.mapInArrow(prefixes, schema), "shingle-prefixes")
    postings = prefixed.select(F.explode("prefix").alias("shingle"), "node", "n_shingles", "matches")
    groups, remove_groups = _groups(postings)
    index = written_table(prefixed.select("id", "node", "n_shingles", "bitmap"), "shingle-index")
    remove_prefixes()
    by_node = index.filter("node IS NOT NULL").groupBy("node")
    nodes = by_node.agg(F.min("id").alias("first_id"))
    open_groups, remove_open = staged_table(_uncovered(groups), "shingle-open-groups")
    remove_groups()

    def with_texts(rows: DataFrame) -> DataFrame:
        """Texts come last and by document id, so that each is moved to its groups without a stop in between."""
        return rows.join(prefilter(docs, rows, "id"), "id").drop("id")

    # Each group in blocks of bounded size, the leader in all of them. A band bounds the size of its sets.
    group = ["leader", "band"]
    largest = F.pow(F.lit(THRESHOLD[1] / THRESHOLD[0]), F.col("band") + 1)
    in_blocks = F.ceil(F.count("*") * F.greatest(F.lit(1 / BLOCK), F.first(largest) / BLOCK_SHINGLES)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sizes = open_groups.groupBy(*group, "top").agg(in_blocks.alias("blocks"))
    members = open_groups.join(sizes.drop("top"), group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    own = sizes.select(*group, F.col("leader").alias("node"), F.lit(True).alias("query"), "top", "blocks", each("blocks").alias("block"))
    described = by_node.agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"))
    placed, remove_placed = staged_table(members.unionByName(own).join(described, "node"), "shingle-blocks")
    remove_open()
    keys = (*group, "block")
    near, remove_near = staged_table(_candidates(placed, keys), "shingle-candidates")
    first = written_table(_linked(with_texts(near), keys, order), "shingle-links")
    remove_near()

    # In groups of several blocks, some members also meet the other blocks: those that the
    # parent doesn't hold or, without a parent, those that didn't connect to the leader.
    about = ["node", "id", "n_shingles", "bitmap"]
    split = placed.filter("blocks > 1")
    apart = (
        split.filter("node <> leader")
        .join(first.select(*group, "node", "apart"), [*group, "node"], "left")
        .filter(F.when(F.col("top"), F.coalesce("apart", F.lit(True))).otherwise(F.col("query")))
        .select(*group, *about, "blocks")
    )
    parts = apart.groupBy(*group).agg(in_blocks.alias("parts"))
    asking = (
        apart.join(parts, group)
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .select(*group, *about, "part", each("blocks").alias("block"), F.lit(True).alias("query"))
    )
    asked = split.join(parts, group).select(*group, *about, each("parts").alias("part"), "block", F.lit(False).alias("query"))
    keys = (*group, "block", "part")
    meetings, remove_meetings = staged_table(_candidates(asking.unionByName(asked), keys), "shingle-meetings")
    remove_placed()
    second = written_table(_linked(with_texts(meetings), keys, order), "shingle-links")
    remove_meetings()
    counters.unpersist()

    links = first.select("node", "root").union(second.select("node", "root"))
    connected = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.join(connected, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = written_table(named.join(smallest, "component").select("node", "component_id"), "shingle-components")
    return index.join(answer, "node", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Of each component of near-duplicates keep the document with the smallest id.

    Documents without words and rows with a null id all stay. Rows that repeat the id
    that stays are one document and stay together.
    """
    found = near_duplicates(docs, key, text).filter("id <> component_id").select(F.col("id").alias(key))
    return without_keys(docs, written_table(found, "near-duplicates"), key)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: doc_id, n_shingles and component_id."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
