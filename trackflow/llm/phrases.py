"""Phrases whose words occur together more often than alone (collocations), per language.

The corpus is read three times, however many phrases there are:

1. Every word is counted. From here on a 64-bit hash stands for a word of a language. If
   two words share one, all words get other hashes, so every later count is exact.
2. All pairs of neighbouring words are counted.
3. A phrase can only be frequent if every shorter phrase in it is. So triples are counted
   where both pairs may be frequent, which a bit table of the frequent pairs tells.

Parts, scores and words of the frequent phrases then come from joins of these tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table
from trackflow.llm.words import UNSPACED, Words, mix, small_batches, split_words
from trackflow.operators.topk import top_k_per_group
from trackflow.session import written_table

LEAST_COUNT = 10
#: A phrase is left out if this share of its occurrences, in percent, lies inside one longer candidate.
COVERED = 50
#: Bytes that end a piece of text; no phrase goes across them.
ENDS = np.zeros(256, dtype=bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
LETTERS = UNSPACED & ~ENDS

BATCH_BYTES = 1 << 20
#: Largest size of the bit table of frequent pairs. Beyond it, more rare triples are counted as well.
MOST_BYTES = 1 << 26
#: Places for hashes in one block of the bit table. A task fills a block at a time.
MOST_HASHES = 1 << 22


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def _joined(words: Words) -> np.ndarray:
    """For each word, whether the next one follows in the same piece."""
    ends = np.concatenate(([0], np.cumsum(ENDS[words.data])))
    joined = np.zeros(len(words.starts), dtype=bool)
    joined[:-1] = ends[words.starts[1:]] == ends[words.ends[:-1]]
    last = words.first[1:][words.first[1:] > words.first[:-1]] - 1
    joined[last] = False
    return joined


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds texts of one language."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode().indices.to_numpy()
        order = np.argsort(langs, kind="stable")
        batch = batch.take(pa.array(order))
        cuts = [0, *(np.flatnonzero(np.diff(langs[order])) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _split(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts of one language at a time.

    Gives the language, its different words and their hashes, and for each word in the
    texts its place among these and whether the next one follows in the same piece.
    """
    for batch in small_batches(_by_language(batches), "text", BATCH_BYTES):
        words = split_words(batch.column("text"), LETTERS)
        if not len(words.starts):
            continue
        lang = batch.column("lang")[0].as_py()
        offsets = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        letters = words.data[LETTERS[words.data]]
        spelled = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        salt = xxhash.xxh64_intdigest(lang.encode(), seed)
        hashes = np.array([xxhash.xxh64_intdigest(word, salt) for word in spelled.dictionary.to_pylist()], np.uint64)
        yield lang, spelled.dictionary, hashes.view(np.int64), spelled.indices.to_numpy().astype(np.int64), _joined(words)


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """Every word of every language: hash, lang, word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes, at, _ in _split(batches, seed):
            columns = [pa.array(hashes), pa.array([lang] * len(words), pa.string()), words.cast(pa.binary()).cast(pa.string()), pa.array(np.bincount(at))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "lang", "word", "n"])

    counted = texts.mapInArrow(count, "hash long, lang string, word string, n long")
    return counted.groupBy("hash", "lang", "word").agg(F.sum("n").alias("n"))


def vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """The words of all languages with their counts, and a seed for which all their hashes differ."""
    for seed in numbers():
        words = written_table(_word_counts(texts, seed), "phrase-words")
        if words.groupBy("hash").count().filter("count > 1").isEmpty():
            return words, seed


def _pair_counts(texts: DataFrame, seed: int) -> DataFrame:
    """All pairs of neighbouring words, as hashes a and b, with their count n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes, at, joined in _split(batches, seed):
            first = np.flatnonzero(joined)
            pairs, n = np.unique(at[first] * len(hashes) + at[first + 1], return_counts=True)
            a, b = np.divmod(pairs, len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[a]), pa.array(hashes[b]), pa.array(n)], ["a", "b", "n"])

    return texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _places(a: np.ndarray, b: np.ndarray, size: int, per_block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs stand in a bit table of ``size`` places: the block and the place in it."""
    place = mix(mix(a.view(np.uint64)) + b.view(np.uint64)) % np.uint64(size)
    return np.divmod(place.astype(np.int64), per_block)


def pair_table(pairs: DataFrame, per_block: int) -> tuple[np.ndarray, int]:
    """A bit table in which the place of every pair is set, one row per block, and its number of places."""
    size = max(8, min(16 * pairs.count(), 8 * MOST_BYTES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, at = _places(batch.column("a").to_numpy(), batch.column("b").to_numpy(), size, per_block)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(at)], ["block", "at"])

    def fill(places):
        bits = np.zeros(per_block, bool)
        bits[places.column("at").to_numpy()] = True
        return pa.table({"block": places.column("block").slice(0, 1), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    table = np.zeros((-(-size // per_block), -(-per_block // 8)), np.uint8)
    for row in pairs.select("a", "b").mapInArrow(place, "block long, at long").groupBy("block").applyInArrow(fill, "block long, bits binary").toLocalIterator():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table, size


def _triple_counts(texts: DataFrame, seed: int, pairs: DataFrame) -> DataFrame:
    """Triples of words a, b and c with their count n: all those of which both pairs are in ``pairs``, and a few others."""
    per_block = MOST_HASHES
    table, size = pair_table(pairs, per_block)
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for _, _, hashes, at, joined in _split(batches, seed):
            first = np.flatnonzero(joined)
            block, place = _places(hashes[at[first]], hashes[at[first + 1]], size, per_block)
            likely = np.zeros(len(at) + 1, bool)
            likely[first] = table[block, place >> 3] >> (place & 7) & 1
            first = np.flatnonzero(likely[:-1] & likely[1:])
            # Numbers for the pairs keep the triples' numbers within 64 bits.
            begins, number = np.unique(at[first] * len(hashes) + at[first + 1], return_inverse=True)
            triples, n = np.unique(number * len(hashes) + at[first + 2], return_counts=True)
            begin, c = np.divmod(triples, len(hashes))
            a, b = np.divmod(begins[begin], len(hashes))
            yield pa.RecordBatch.from_arrays([*(pa.array(hashes[w]) for w in (a, b, c)), pa.array(n)], ["a", "b", "c", "n"])

    return texts.mapInArrow(count, "a long, b long, c long, n long").groupBy("a", "b", "c").agg(F.sum("n").alias("n"))


def _cut(k: int, left: str, right: str) -> Column:
    """The score of a phrase of count n that is cut after ``k`` words, with the counts of both parts."""
    score = F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * CAST(CAST(n AS DECIMAL(15, 0)) * n AS DECIMAL(30, 0)) div (CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(19, 0)))")
    return F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, by how much their words belong together.

    Returns lang, rank, phrase, a (occurrences), l and r (occurrences of the two parts at
    the cut that separates them most easily), n (words of the language) and score:
    1,000,000 a * a / (l * r), rounded down. A phrase of which half the occurrences lie
    inside one longer candidate is left out. Ties go to the more frequent phrase, then to
    the first in byte order.

    A null language counts as ``und``; null and empty texts have no words. Every row
    counts, repeated ones too. Other columns play no part. An empty table gives no rows.
    """
    texts = _texts(docs)
    words, seed = vocabulary(texts)
    pairs = written_table(_pair_counts(texts, seed).filter(F.col("n") >= least), "phrase-pairs")
    triples = written_table(_triple_counts(texts, seed, pairs).filter(F.col("n") >= least), "phrase-triples")

    def with_word(phrases: DataFrame, at: str) -> DataFrame:
        """Add the word behind the hash in column ``at``, and its count."""
        known = words.filter(F.col("n") >= least)
        return phrases.join(known.select(F.col("hash").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"), F.col("lang").alias(f"{at}_lang")), at)

    def with_pair(phrases: DataFrame, a: str, b: str) -> DataFrame:
        return phrases.join(pairs.select(F.col("a").alias(a), F.col("b").alias(b), F.col("n").alias(f"{a}{b}_n")), [a, b])

    inside = triples.select(F.explode(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "n"))).alias("part"))
    covered = inside.groupBy(F.col("part.a").alias("a"), F.col("part.b").alias("b")).agg(F.max("part.n").alias("longer"))
    kept = pairs.join(covered, ["a", "b"], "left").filter(F.coalesce(100 * F.col("longer") < COVERED * F.col("n"), F.lit(True)))

    phrase = lambda *at: F.concat_ws(" ", *(f"{w}_word" for w in at)).alias("phrase")
    of_two = with_word(with_word(kept, "a"), "b").select(F.col("a_lang").alias("lang"), phrase("a", "b"), F.col("n").alias("a"), _cut(1, "a_n", "b_n").alias("cut"))
    of_three = with_word(with_word(with_word(with_pair(with_pair(triples, "a", "b"), "b", "c"), "a"), "b"), "c")
    weakest = F.array_min(F.array(_cut(1, "a_n", "bc_n"), _cut(2, "ab_n", "c_n")))
    of_three = of_three.select(F.col("a_lang").alias("lang"), phrase("a", "b", "c"), F.col("n").alias("a"), weakest.alias("cut"))

    scored = of_two.union(of_three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = top_k_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, F.xxhash64("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
