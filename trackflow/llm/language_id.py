"""Identify the language of documents with a small byte convolutional network.

The network reads UTF-8 bytes. Filters of several widths slide over a window of
fixed length, max pooling keeps each filter's strongest response, and a softmax
turns the responses into language probabilities. A filter is a table of weights
per byte and offset, so no embedding is needed. It is trained here, in numpy, on
labelled text. A document's windows cover all of its text, and their
probabilities are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.sampling import fold, training_sample
from trackflow.llm.tables import read_table
from trackflow.llm.words import LOWER, small_batches

WINDOW = 256
#: Filters per width in bytes.
WIDTHS = {2: 24, 3: 24, 4: 24}
#: Documents per language in the training sample, and windows taken from each.
SAMPLE_PER_LANGUAGE = 600
WINDOWS_PER_DOCUMENT = 3
UNKNOWN = "und"


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into rows of ``WINDOW`` lower-cased bytes, padded with zeros, and each row's text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = LOWER[np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]]] if values else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    doc = np.repeat(np.arange(len(texts)), count)
    start = offsets[doc] + WINDOW * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    left = np.minimum(offsets[doc + 1] - start, WINDOW)
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    rows = padded[start[:, None] + np.arange(WINDOW)] if len(doc) else np.zeros((0, WINDOW), np.uint8)
    rows[np.arange(WINDOW)[None, :] >= left[:, None]] = 0
    return rows, doc


@dataclass
class ByteNetwork:
    """filters: for each width a (width, 256, filters) table; dense: responses to languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's strongest response per filter, and where it occurs."""
        pooled, places = [], []
        for width, table in self.filters.items():
            n = rows.shape[1] - width + 1
            total = table[0][rows[:, :n]]
            for k in range(1, width):
                total += table[k][rows[:, k : k + n]]
            place = total.argmax(1)
            places.append(place)
            pooled.append(np.take_along_axis(total, place[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(pooled, 1), 0), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each row, a few hundred rows at a time."""
        out = np.zeros((len(rows), len(self.languages)))
        for a in range(0, len(rows), 256):
            pooled = np.concatenate([self._strongest(rows[a : a + 256], w, t) for w, t in self.filters.items()], 1)
            out[a : a + 256] = softmax(np.maximum(pooled, 0) @ self.dense + self.bias)
        return out

    @staticmethod
    def _strongest(rows: np.ndarray, width: int, table: np.ndarray) -> np.ndarray:
        n = rows.shape[1] - width + 1
        total = table[0][rows[:, :n]]
        for k in range(1, width):
            total += table[k][rows[:, k : k + n]]
        return total.max(1)

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability; texts without a letter are unknown with score 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows, doc = byte_windows(texts)
        belief = np.zeros((len(texts), len(self.languages)))
        # The share of each window's own bytes is its weight.
        np.add.at(belief, doc, np.log(self.probabilities(rows) + 1e-6) * (rows > 0).mean(1, keepdims=True))
        weight = np.maximum(np.bincount(doc, (rows > 0).mean(1), len(texts)), 1e-9)[:, None]
        chance = softmax(belief / np.sqrt(weight))
        has_letter = [t is not None and any(c.isalpha() for c in t) for t in texts.to_pylist()]
        best = chance.argmax(1)
        known = np.array(has_letter, bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, chance.max(1), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    """Rows of scores as probabilities."""
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network by gradient descent on windows drawn from all over the texts."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    filters = {w: random.normal(0, 0.3, (w, 256, n)).astype(np.float32) for w, n in WIDTHS.items()}
    dense = random.normal(0, 0.1, (sum(WIDTHS.values()), len(languages))).astype(np.float32)
    net = ByteNetwork(languages, filters, dense, np.zeros(len(languages), np.float32))
    rows, doc = byte_windows(pa.array(texts, pa.string()))
    if not len(rows):
        return net
    order = np.lexsort((random.random(len(doc)), doc))
    nth = np.arange(len(doc)) - np.searchsorted(doc, doc)
    chosen = order[nth < WINDOWS_PER_DOCUMENT]
    rows = rows[chosen]
    truth = np.searchsorted(languages, np.array(labels)[doc[chosen]])
    share = np.bincount(truth, minlength=len(languages))
    importance = (len(truth) / (len(languages) * np.maximum(share, 1)))[truth]
    squares = {w: np.full_like(t, 1e-4) for w, t in filters.items()} | {"dense": np.full_like(dense, 1e-4), "bias": np.full_like(net.bias, 1e-4)}

    def step(name, value, slope, rate=0.05):
        squares[name] += slope**2
        value -= rate * slope / np.sqrt(squares[name])

    for _ in range(epochs):
        for at in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            x, y = rows[at], truth[at]
            pooled, places = net.respond(x)
            error = softmax(pooled @ net.dense + net.bias)
            error[np.arange(len(y)), y] -= 1
            error *= importance[at][:, None] / len(y)
            back = (error @ net.dense.T) * (pooled > 0)
            step("dense", net.dense, pooled.T @ error)
            step("bias", net.bias, error.sum(0))
            first = 0
            for (width, table), place in zip(filters.items(), places):
                n = table.shape[2]
                slope = np.zeros_like(table)
                for k in range(width):
                    seen = np.take_along_axis(x, place + k, 1)
                    np.add.at(slope[k], (seen, np.arange(n)[None, :].repeat(len(x), 0)), back[:, first : first + n])
                step(width, table, slope)
                first += n
    return net


def train_from_table(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Train on about ``per_language`` usable documents of each language in ``docs`` (doc_id, text, lang)."""
    rows = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sample = training_sample(rows, "lang", "doc_id", per_language).orderBy("doc_id", "text").select("text", "lang").toArrow()
    return train(sample.column("text").to_pylist(), sample.column("lang").to_pylist())


def identify_languages(docs: DataFrame, network: ByteNetwork, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Replace ``text`` by its predicted language and the probability of that language.

    Null texts and texts without a letter are ``und`` with score 0. All other
    columns are kept; columns that carry the new names are replaced.
    """
    docs = docs.drop(language, score)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    names = [c for c in docs.columns if c != text]

    def classify(batches):
        for batch in small_batches(batches, text, 1 << 20):
            languages, scores = shared.value.classify(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*names, language, score]
            )

    return docs.mapInArrow(classify, docs.select(*names).withColumns({language: F.lit(""), score: F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth.

    Returns doc_id, held_out, lang_pred and score.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    network = train_from_table(docs.select("doc_id", "text", "lang"), ~held_out)
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
