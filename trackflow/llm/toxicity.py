"""Score documents for toxicity with weak supervision.

Many simple voters look at a document: lexicons of insults, and patterns of word
beginnings that catch derived and compound forms. None is reliable alone, and
several react to the same words. A generative label model estimates from
labelled and unlabelled documents how accurate each voter is and how voters depend on
each other, and turns their votes into a probability per document. A linear classifier
over word features is then trained on those probabilities; it also scores
documents on which no voter has an opinion.

The models are trained on a bounded sample and every document is scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.sampling import fold, training_sample
from trackflow.llm.tables import read_table, unused_name
from trackflow.llm.words import ALPHANUMERIC, small_batches, split_words

#: Common insults that need no labels to be recognised.
INSULTS = (
    "clown creep disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic scum stupid trash ugly vermin worthless"
).split()

#: Labelled rows per class in the training sample, and rows without a label.
SAMPLE_PER_LABEL = 4000
SAMPLE_UNLABELLED = 500
#: How often an annotator's label is right. It votes on the documents that have one.
LABEL_ACCURACY = 0.999
#: Word features: whole words, and their first bytes for these lengths.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
TABLE = 1 << 20
#: Lexicon and pattern voters built from the sample, besides the insult list.
VOTERS_PER_KIND = 4
PREDICT_AT = 0.7


def document_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct words and distinct word beginnings, as slots of a hash table."""
    words = split_words(texts, ALPHANUMERIC)
    slot = lambda h: (h >> np.uint64(44)).astype(np.int32)
    whole = slot(words.hashes())
    starts = []
    for k, n in enumerate(BEGINNINGS):
        cut = slot(words.hashes(np.minimum(words.starts + n, words.ends)) + np.uint64((k + 1) << 44))
        starts.append(np.where(words.ends - words.starts > n, cut, -1))
    begin = np.stack(starts) if len(whole) else np.zeros((len(BEGINNINGS), 0), np.int32)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        patterns = np.unique(begin[:, a:b])
        out.append((np.unique(whole[a:b]), patterns[patterns >= 0]))
    return out


@dataclass
class LabelModel:
    """P(true label) and, for each voter, P(vote | label, vote of the voter it depends on most)."""

    prior: float
    parent: list[int]
    table: np.ndarray  # voter x label x parent's vote x vote

    def posterior(self, votes: np.ndarray, more_odds: np.ndarray | float = 0.0) -> np.ndarray:
        """The probability that each row of 0/1 votes belongs to a toxic document.

        ``more_odds`` is the evidence of a voter outside the model, as log odds.
        """
        score = np.log([1 - self.prior, self.prior])[None, :].repeat(len(votes), 0)
        for v, p in enumerate(self.parent):
            given = votes[:, p] if p >= 0 else np.zeros(len(votes), int)
            score += np.log(self.table[v][:, given, votes[:, v]]).T
        score[:, 1] += more_odds
        score -= score.max(1, keepdims=True)
        odds = np.exp(score)
        return odds[:, 1] / odds.sum(1)


def _dependencies(votes: np.ndarray, toxic: np.ndarray) -> list[int]:
    """A tree over the voters that joins those whose votes are most dependent, given the label."""
    n = votes.shape[1]
    strength = np.zeros((n, n))
    for weight in (toxic, 1 - toxic):
        total = weight.sum() + 4
        one = (votes * weight[:, None]).sum(0)
        both = (votes * weight[:, None]).T @ votes
        for cell, a, b in (
            (both, one[:, None], one[None, :]),
            (one[:, None] - both, one[:, None], total - one[None, :]),
            (one[None, :] - both, total - one[:, None], one[None, :]),
            (total - one[:, None] - one[None, :] + both, total - one[:, None], total - one[None, :]),
        ):
            joint = (np.maximum(cell, 0) + 1) / total
            strength += total * joint * np.log(joint * total * total / ((a + 2) * (b + 2)))
    parent, inside = [-1] * n, [0]
    while len(inside) < n:
        outside = [v for v in range(n) if v not in inside]
        p, v = max(((p, v) for p in inside for v in outside), key=lambda e: strength[e])
        parent[v] = p
        inside.append(v)
    return parent


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> LabelModel:
    """Estimate accuracies and correlations by expectation-maximisation.

    ``labels`` is 1, 0 or -1 for unknown. Known labels anchor the two classes;
    unknown ones take the model's own belief in each round.
    """
    known = labels >= 0
    toxic = np.where(known, labels, np.clip(votes.mean(1) * 2, 0.02, 0.98)).astype(float)
    model = None
    for _ in range(rounds):
        parent = _dependencies(votes, toxic)
        table = np.ones((votes.shape[1], 2, 2, 2))
        for v, p in enumerate(parent):
            given = votes[:, p] if p >= 0 else np.zeros(len(votes), int)
            for y, weight in ((0, 1 - toxic), (1, toxic)):
                np.add.at(table[v, y], (given, votes[:, v]), weight)
        model = LabelModel(float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3)), parent, table / table.sum(3, keepdims=True))
        toxic = np.where(known, labels, model.posterior(votes))
    return model


@dataclass
class ToxicityModel:
    """Weights of word features; a document's score depends on those it contains."""

    weights: np.ndarray
    bias: float
    scale: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.array([self.weights[w].sum() + self.weights[p].sum() for w, p in document_features(texts)], float)
        return 1 / (1 + np.exp(-np.clip(self.scale * (total + self.bias), -30, 30)))


def _evidence(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per feature: how much likelier toxic documents contain it (log odds), and in how many they do."""
    bad, good = np.zeros(TABLE), np.zeros(TABLE)
    for slots, y in zip(features, toxic):
        np.add.at(bad, slots, y)
        np.add.at(good, slots, 1 - y)
    odds = np.log((bad + 0.1) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    return odds, bad


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit voters, label model and classifier on a sample; ``labels`` is 1, 0 or -1 for unknown."""
    sample = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return train_on_features([f for part in small_batches([sample], "text") for f in document_features(part.column("text"))], labels)


def train_on_features(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> ToxicityModel:
    """``train`` for texts whose features are known. Changes ``features``, to save memory."""
    insults = np.unique(np.concatenate([w for w, _ in document_features(pa.array(INSULTS))]))
    if not (labels == 1).any() or not (labels == 0).any():
        weights = np.zeros(TABLE, np.float32)
        weights[insults] = 1
        return ToxicityModel(weights, -0.5, 4.0)
    # Features of one or two documents teach nothing.
    seen = np.zeros(TABLE, np.int32)
    for of_document in features:
        for slots in of_document:
            seen[slots] += 1
    seen[insults] += 3
    for i, (words, patterns) in enumerate(features):
        features[i] = words[seen[words] > 2], patterns[seen[patterns] > 2]
    known = labels >= 0
    voters = [insults]
    for kind in (0, 1):
        of_kind = [f[kind] for f, k in zip(features, known) if k]
        odds, bad = _evidence(of_kind, labels[known].astype(float))
        strong = np.flatnonzero((odds > 2) & (bad >= 3))
        strong = strong[np.argsort(-odds[strong] * np.sqrt(bad[strong]), kind="stable")]
        # Each voter gets its own share of the words, strong and weak alike, so that they err apart.
        voters += [np.sort(strong[k::VOTERS_PER_KIND]) for k in range(VOTERS_PER_KIND)]
    table = np.zeros((len(voters), TABLE), bool)
    for v, slots in enumerate(voters):
        table[v, slots] = True
    votes = np.array([[t[w].any() or t[p].any() for t in table] for w, p in features], int)
    odds = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * np.where(known, 2 * labels - 1, 0)
    beliefs = fit_label_model(votes, labels).posterior(votes, odds)
    for i, both in enumerate(features):
        features[i] = np.concatenate(both)
    return _fit_linear(features, beliefs)


def _fit_linear(features: list[np.ndarray], target: np.ndarray, most: int = 4000, rounds: int = 300) -> ToxicityModel:
    """Logistic regression with non-negative weights on the features that the targets call toxic."""
    odds, bad = _evidence(features, target)
    chosen = np.flatnonzero((odds > 1.5) & (bad >= 2.5))
    chosen = chosen[np.argsort(-odds[chosen] * np.sqrt(bad[chosen]), kind="stable")][:most]
    place = np.full(TABLE, -1)
    place[chosen] = np.arange(len(chosen))
    columns = [p[p >= 0] for p in (place[f] for f in features)]
    rows = np.repeat(np.arange(len(features)), [len(c) for c in columns])
    columns = np.concatenate(columns) if columns else np.zeros(0, int)
    weight, bias = np.zeros(len(chosen)), -2.0
    squares, bias_square = np.full(len(chosen), 1e-6), 1e-6
    for _ in range(rounds):
        z = np.bincount(rows, weight[columns], len(features)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        slope = np.bincount(columns, error[rows], len(chosen)) + 0.02 * weight
        squares += slope**2
        weight = np.maximum(weight - 0.5 * slope / np.sqrt(squares), 0)
        bias_square += error.sum() ** 2
        bias -= 0.5 * error.sum() / bias_square**0.5
    weights = np.zeros(TABLE, np.float32)
    weights[chosen] = weight
    return ToxicityModel(weights, float(bias), 1.0)


def train_from_tables(
    docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = SAMPLE_PER_LABEL, unlabelled: int = SAMPLE_UNLABELLED
) -> ToxicityModel:
    """Train on about ``per_label`` usable documents of each label and ``unlabelled`` other ones.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; ``usable`` refers to doc_id.
    Documents that repeat an id are used as often as they occur. The sample has a fixed
    largest size: one task trains on it, and only the weights reach the driver.
    """
    marked = labels.filter(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = training_sample(marked, "toxic", "doc_id", per_label)
    place = F.pmod(F.xxhash64(F.lit("unlabelled"), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)
    more = usable & (place < unlabelled / max(docs.count(), 1))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").filter(F.col("toxic").isNotNull() | more)

    def fit(batches):
        features, known = [], []
        for batch in small_batches(batches, "text"):
            features += document_features(batch.column("text"))
            known += batch.column("toxic").to_pylist()
        model = train_on_features(features, np.array(known, int))
        slots = np.flatnonzero(model.weights)
        columns = [pa.array([slots.tolist()], pa.list_(pa.int32())), pa.array([model.weights[slots].tolist()], pa.list_(pa.float32())), pa.array([model.bias]), pa.array([model.scale])]
        yield pa.RecordBatch.from_arrays(columns, ["slots", "weights", "bias", "scale"])

    sample = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("toxic").cast("int"), F.lit(-1)).alias("toxic"))
    in_order = sample.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")
    found = in_order.mapInArrow(fit, "slots array<int>, weights array<float>, bias double, scale double").first()
    weights = np.zeros(TABLE, np.float32)
    weights[found.slots] = found.weights
    return ToxicityModel(weights, found.bias, found.scale)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``, the probability that each text is toxic; null and empty texts get the score of no evidence.

    An existing column ``into`` is replaced; all others are kept.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def score(batches):
        for batch in small_batches(batches, text):
            scores = pa.array(shared.value.score(batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, into])

    return docs.mapInArrow(score, docs.withColumn(into, F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", at: float = PREDICT_AT) -> DataFrame:
    """The documents that score below ``at``, with their columns unchanged."""
    score = unused_name(docs, "_toxicity")
    return score_documents(docs, model, text, score).filter(F.col(score) < at).drop(score)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third.

    Returns doc_id, held_out, score and predicted.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_from_tables(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = score_documents(docs, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))
