"""A Merkle manifest of a document table, with a proof for every row.

Every document is a leaf. The leaves of one language, in the order of their ids, are
hashed eight at a time until one digest is left, and the digests of all languages are
hashed together the same way. The root names the exact content of the whole table, and
a document can be checked against it with nothing but the digests beside its path.

The levels are written as rows that name their parent. A recursive query then climbs
from all leaves to the root at once. It appends the digests beside the path and folds
the leaf into them. Leaves with the same parent climb as one row, because all that
they meet above it is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table
from trackflow.session import written_table

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree above the languages; theirs are named "." and the language, or nothing for null.
TOP = "/"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT node, run, '' AS above, folded FROM {starts}
  UNION ALL
  SELECT n.parent, c.run, concat(c.above, n.before, n.after),
         transform(c.folded, digest -> sha2(concat(n.before, digest, n.after), 256))
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT run, above, folded FROM climb WHERE node = :root LIMIT ALL
"""


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, as lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(text: Column, fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a document whose text is ``text``: every field with its length in bytes, or - for null."""

    def framed(name: str) -> Column:
        value = text if name == "text" else F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*(framed(f) for f in fields))


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its tree (``pos``, from 0) and the number of rows in the tree (``n``).

    The rows are sorted over all tasks, so that a tree may hold any share of them;
    only the number of rows per task and tree is added up in one place.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written_table(dealt.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "merkle-order")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    so_far = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = parts.select("tree", "part", (F.sum("rows").over(so_far) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(starts, ["tree", "part"]).withColumn("pos", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _name(tree: Column, depth: int, pos: Column) -> Column:
    return F.concat(tree, F.lit(f"/{depth}/"), pos.cast("string"))


def _beside(digests: Column, keep) -> Column:
    return F.array_join(F.filter(digests, keep), "")


def _climbing(level: DataFrame, depth: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash the nodes of each tree, eight at a time, until one is left.

    ``level`` has tree, pos, n (nodes of the tree at this level), node and digest.
    Returns the levels as rows that name their parent, and the last node of each tree.
    """
    links, tops = [], []
    while True:
        tops.append(level.filter("n = 1").select("tree", "node", "digest"))
        most = level.agg(F.max("n")).first()[0]
        if most is None or most == 1:
            return links, tops
        depth += 1
        run = F.floor(F.col("pos") / FANOUT)
        members = F.array_sort(F.collect_list(F.struct("pos", "digest", "node")))
        runs = level.filter("n > 1").groupBy("tree", run.alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n")).agg(members.alias("members"))
        named = runs.withColumn("node", _name(F.col("tree"), depth, F.col("pos"))).withColumn("digest", digest(F.array_join("members.digest", "")))
        level = written_table(named, "merkle-level")
        digests = F.col("members.digest")
        links.append(
            level.select(F.col("node").alias("parent"), "members", F.posexplode("members.node").alias("i", "node")).select(
                "node", "parent", _beside(digests, lambda _, j: j < F.col("i")).alias("before"), _beside(digests, lambda _, j: j > F.col("i")).alias("after")
            )
        )


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.union(table)
    return whole


def manifest(docs: DataFrame, held: Column | None = None) -> DataFrame:
    """Leaf, subroot, root and checked proof of every document.

    ``held`` is the text that somebody presents as the document's; by default the
    text itself. Returns doc_id, leaf, subroot (the digest of its language), root,
    proof_sha256 (digest of all digests beside the path), folded_root (the root that
    follows from ``held`` and the proof) and verified: whether it is the root.

    Nulls are values of their own in any field, and a null language is a tree of its
    own. Rows that repeat an id are ordered by their digest, rows without an id come
    first; equal rows have equal leaves. A table of one row is its own root. An empty
    table gives no rows. Other columns play no part.
    """
    spark = docs.sparkSession
    text = F.col("text")
    tree = F.coalesce(F.concat(F.lit("."), F.col("lang")), F.lit(""))
    leaves = docs.select(
        F.col("doc_id").alias("id"), tree.alias("tree"), leaf_digest(text).alias("leaf"), leaf_digest(text if held is None else held).alias("start")
    )
    members = F.array_sort(F.collect_list(F.struct("pos", "leaf", "start", "id")))
    runs = numbered(leaves, "id", "leaf", "start").groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n")).agg(members.alias("members"))
    alone = (F.col("n") == 1) & (F.size("members") == 1)
    level = written_table(
        runs.withColumn("node", _name(F.col("tree"), 1, F.col("pos"))).withColumn(
            "digest", F.when(alone, F.col("members")[0]["leaf"]).otherwise(digest(F.array_join("members.leaf", "")))
        ),
        "merkle-leaves",
    )
    links, tops = _climbing(level.select("tree", "pos", "n", "node", "digest"), 1)
    subroots = written_table(_union(tops), "merkle-subroots")
    by_language = numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("lang"), "node", "digest"), "lang")
    above, last = _climbing(by_language.select("tree", "pos", "n", "node", "digest"), 0)
    root = _union(last).first()

    own = F.col("members.leaf")
    beside = lambda i: _beside(own, lambda _, j: j != i)
    folded = F.transform(
        F.col("members"),
        lambda m, i: F.when(alone, m["start"]).otherwise(digest(_beside(own, lambda _, j: j < i), m["start"], _beside(own, lambda _, j: j > i))),
    )
    starts = level.select("node", F.col("node").alias("run"), folded.alias("folded"))
    nodes = _union([*links, *above]) if links or above else spark.createDataFrame([], "node string, parent string, before string, after string")
    climbed = spark.sql(CLIMB, {"root": root.node if root else None}, starts=starts, nodes=written_table(nodes, "merkle-nodes"))
    return (
        level.select("tree", F.col("node").alias("run"), "members")
        .join(climbed, "run")
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .select("members", "above", "folded", "subroot", F.posexplode("members").alias("i", "m"))
        .select(
            F.col("m.id").alias("doc_id"),
            "m.leaf",
            "subroot",
            F.lit(root.digest if root else None).cast("string").alias("root"),
            digest(beside(F.col("i")), F.col("above")).alias("proof_sha256"),
            F.col("folded")[F.col("i")].alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, with every third one presented in lower case to show that its proof fails."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest(read_table(spark, data_dir, "documents"), F.when(third, lowered(F.col("text"))).otherwise(F.col("text")))
