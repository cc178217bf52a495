"""Encode text into SentencePiece ids by sampling a segmentation, and decode it without loss.

A text has many segmentations into the pieces of a vocabulary. They form a
lattice whose edges are pieces, each with a probability. Forward filtering sums
the probability of all ways to reach each position; backward sampling then draws a
whole segmentation with exactly its probability. The draws depend on the row's key
alone, so a row gets the same segmentation in every run and on any cluster.

No piece crosses a space, so the lattice falls apart into words. Every distinct
word of a batch is filtered once and all its occurrences are drawn together, in
numpy. Characters outside the vocabulary become one piece per byte.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table
from trackflow.llm.words import mix, small_batches

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Log probability of spelling a character in bytes.
SPELLED = -30.0
#: Stands for a space mark that the text itself contains; no piece matches it.
LITERAL_MARK = 0x110000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> bytes:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceSampler:
    """Samples and decodes segmentations over one vocabulary.

    A merge vocabulary has ranks, not probabilities. A piece's probability falls
    with its rank, as word frequencies do; ``sharpness`` above 1 prefers likely
    segmentations more strongly, 0 makes all pieces equal.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.spelling = np.zeros(256, np.int32)
        contents, words, ids, chances = [], [], [], []
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.spelling[int(piece[3:5], 16)] = i
                contents.append(bytes([int(piece[3:5], 16)]))
                continue
            usable = not (vocabulary.is_control(i) or vocabulary.is_unknown(i))
            contents.append(piece.replace(SPACE, " ").encode() if usable else b"")
            if usable and SPACE not in piece[1:]:
                words.append(piece)
                ids.append(i)
                chances.append(-sharpness * np.log(2 + max(0.0, -vocabulary.get_score(i))))
        self.content = np.frombuffer(b"".join(contents), np.uint8)
        self.content_at = np.concatenate(([0], np.cumsum([len(c) for c in contents])))
        lengths = np.array([len(w) for w in words])
        self.longest = int(lengths.max())
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        end = np.cumsum(lengths)
        hashes = np.zeros(len(words), np.uint64)
        for k in range(int(lengths.max())):
            longer = np.flatnonzero(lengths > k)
            hashes[longer] = self._longer(hashes[longer], points[(end - lengths)[longer] + k])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.chances = hashes[order], np.array(ids, np.int64)[order], np.array(chances)[order]
        self.leading = np.zeros(1 << 20, bool)
        self.leading[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _longer(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Hashes of character runs that are one character longer."""
        return mix(hashes * _STEP + points.astype(np.uint64) + np.uint64(1))

    def _edges(self, points: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that fit between two characters of a word: start, end, id and log probability."""
        found = []
        fits, running = np.arange(len(points)), np.zeros(len(points), np.uint64)
        single = np.zeros(len(points), bool)
        for length in range(1, self.longest + 1):
            inside = fits + length <= word_end[fits]
            fits = fits[inside]
            running = self._longer(running[inside], points[fits + length - 1])
            maybe = np.flatnonzero(self.leading[(running >> np.uint64(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.hashes, running[maybe]), len(self.hashes) - 1)
            hit = self.hashes[place] == running[maybe]
            start = fits[maybe[hit]]
            found.append((start, start + length, self.ids[place[hit]], self.chances[place[hit]]))
            if length == 1:
                single[start] = True
        bare = np.flatnonzero(~single)
        # A negative id names a character to spell in bytes.
        found.append((bare, bare + 1, -1 - points[bare].astype(np.int64), np.full(len(bare), SPELLED)))
        return tuple(np.concatenate(c) for c in zip(*found))

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sampled segmentation per text: all ids in a row, and where each text's ids begin.

        A leading space is added to every text, as the vocabulary expects. Null
        texts have no ids.
        """
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        per_text = pc.fill_null(pc.list_value_length(split), 0).to_numpy().astype(np.int64)
        if not per_text.sum():
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = pc.list_flatten(split).dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        size = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64) + 1
        points = np.frombuffer((SPACE + SPACE.join(coded.dictionary.to_pylist())).encode("utf-32-le"), np.uint32).copy()
        end = np.cumsum(size)
        mark = np.zeros(len(points), bool)
        mark[end - size] = True
        points[(points == ord(SPACE)) & ~mark] = LITERAL_MARK

        start, stop, piece, chance = self._edges(points, np.repeat(end, size))
        order = np.argsort(stop, kind="stable")
        start, stop, piece, chance = start[order], stop[order], piece[order], chance[order]
        # Boundaries inside words are numbered by the character before them, so each word has its own.
        first = np.flatnonzero(np.concatenate(([True], stop[1:] != stop[:-1])))
        last = np.concatenate((first[1:], [len(stop)]))
        inside = np.arange(len(points)) - np.repeat(end - size, size)  # position in its word
        reach = np.zeros(len(points) + 1)
        word_start = mark[start]
        by_depth = np.argsort(inside, kind="stable")
        cuts = np.concatenate(([0], np.cumsum(np.bincount(inside))))
        for depth in range(len(cuts) - 1):
            ends = by_depth[cuts[depth] : cuts[depth + 1]]  # boundary after character i has edges first[i]:last[i]
            count = last[ends] - first[ends]
            begin = np.cumsum(count) - count
            edge = np.repeat(first[ends] - begin, count) + np.arange(count.sum())
            score = np.where(word_start[edge], 0.0, reach[start[edge]]) + chance[edge]
            top = np.maximum.reduceat(score, begin)
            reach[ends + 1] = top + np.log(np.add.reduceat(np.exp(score - np.repeat(top, count)), begin))
        share = np.exp(np.where(word_start, 0.0, reach[start]) + chance - reach[stop])
        total = np.cumsum(share)
        total -= np.repeat(total[first] - share[first], last - first)
        ladder = total + stop  # rises from one boundary to the next

        text_of = np.repeat(np.arange(len(texts)), per_text)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        seed = mix(mix(keys.astype(np.uint64))[text_of] + nth.astype(np.uint64) * _STEP)
        active, at, drawn = np.arange(len(which)), end[which], []
        while len(active):
            seed_now = mix(seed[active] + np.full(1, len(drawn) + 1, np.uint64) * _STEP)
            chance_now = (seed_now >> np.uint64(11)).astype(float) / (1 << 53)
            edge = np.clip(np.searchsorted(ladder, at + chance_now, side="right"), first[at - 1], last[at - 1] - 1)
            drawn.append((active, piece[edge]))
            going = ~word_start[edge]
            active, at = active[going], start[edge][going]

        word = np.concatenate([a for a, _ in drawn])
        step = np.repeat(np.arange(len(drawn)), [len(a) for a, _ in drawn])
        order = np.lexsort((-step, word))
        word, ids = word[order], np.concatenate([p for _, p in drawn])[order]
        ids, copies = self._spell(ids)
        counts = np.bincount(text_of[word], copies, len(texts)).astype(np.int64)
        return ids, np.concatenate(([0], np.cumsum(counts)))

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each character that has no piece by the pieces of its bytes; also the number of ids each became."""
        copies = np.ones(len(ids), np.int64)
        odd, where = np.unique(ids[ids < 0], return_inverse=True)
        if not len(odd):
            return ids.astype(np.int32), copies
        spelled = [self.spelling[list((SPACE if -1 - c == LITERAL_MARK else chr(-1 - c)).encode())] for c in odd.tolist()]
        table = np.zeros((len(odd), 4), np.int32)
        for k, s in enumerate(spelled):
            table[k, : len(s)] = s
        copies[ids < 0] = np.array([len(s) for s in spelled])[where]
        row = np.full(len(ids), -1)
        row[ids < 0] = where
        row, nth = np.repeat(row, copies), np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.where(row >= 0, table[row, nth], np.repeat(ids, copies)).astype(np.int32), copies

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of each text, without the leading space that encoding added."""
        size = (self.content_at[1:] - self.content_at[:-1])[ids]
        end = np.concatenate(([0], np.cumsum(size)))
        data = self.content[np.repeat(self.content_at[ids] - end[:-1], size) + np.arange(end[-1])].tobytes()
        edges = end[begins].tolist()
        return [data[a + 1 : b] for a, b in zip(edges, edges[1:])]


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", sharpness: float = 1.0) -> DataFrame:
    """Sampled piece ids of each text, checked by decoding them again.

    Returns the key, ``pieces``, ``n_pieces`` and ``lossless``: whether the decoded
    bytes equal the text's. A null text has null pieces and counts as lossless; an
    empty one is the single piece of the leading space. Rows with equal keys and
    texts get equal pieces; a null key is a key of its own. Other columns play no part.
    """
    sampler = docs.sparkSession.sparkContext.broadcast((model, sharpness))
    rows = docs.select(F.col(key), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("seed"))

    def encode(batches):
        pieces = PieceSampler(*sampler.value)
        for batch in small_batches(batches, "text", 1 << 20):
            texts = batch.column("text")
            ids, begins = pieces.encode(texts, batch.column("seed").to_numpy())
            same = [t is None or t.encode() == d for t, d in zip(texts.to_pylist(), pieces.decode(ids, begins))]
            missing = texts.is_null()
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))
            lists = pc.if_else(missing, pa.scalar(None, lists.type), lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(np.diff(begins), pa.int64()), pa.array(same, pa.bool_())],
                [key, "pieces", "n_pieces", "lossless"],
            )

    empty = rows.select(F.col(key), F.lit(None).cast("array<int>").alias("pieces"), F.lit(0).cast("long").alias("n_pieces"), F.lit(True).alias("lossless"))
    return rows.mapInArrow(encode, empty.schema)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sampled piece ids: doc_id, pieces, n_pieces and lossless."""
    return encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), default_model())
