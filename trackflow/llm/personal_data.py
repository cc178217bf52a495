"""Find personal data in text by combining weak labelers.

Exact patterns report e-mail addresses, IP addresses, card numbers and phone
numbers. Looser patterns propose further spans: numbers in national phone format,
identity numbers, disguised e-mail addresses. Labelers vote on every span: its
format or checksum, gazetteers of domain endings, card issuers and country codes,
the words before it, and its borders. Expectation-maximisation estimates how
reliable each labeler is from their agreement over the whole corpus, without true
labels. A classifier trained on the resulting probabilities decides which of the
proposed spans are personal data; spans of the exact patterns always stay.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.secret_scan import joined_spans
from trackflow.llm.tables import read_table
from trackflow.llm.words import small_batches

#: Kinds in report order: exact patterns, then proposals that the classifier decides on.
BASE = ("email", "ip", "card", "phone")
PROPOSED = ("disguised_email", "national_phone", "identity_number")
KINDS = BASE + PROPOSED

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "disguised_email": re.compile(r"(?i)\b[a-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]{1,63})+"),
    "national_phone": re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "identity_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
#: Every span of any kind contains one of these.
TRIGGER = re.compile(r"[0-9@]|[(\[](?:at|AT|At)[)\]]")

#: Common last labels of domain names.
ENDINGS = frozenset("com org net edu gov io info biz co uk de fr es it nl eu us ca au ch at be pl ru jp cn in br".split())
#: Words that announce personal data, and words that announce other numbers.
PERSONAL = re.compile(r"(?i)\b(?:e-?mail|mail|phone|tel|telephone|call|mobile|fax|contact|card|visa|mastercard|credit|ssn|social|passport|client|user)\b")
IMPERSONAL = re.compile(r"(?i)\b(?:version|release|isbn|issn|invoice|order|ref|page|figure|table|chapter|section|total|token|key|hash)\b")
CONTEXT = 40
VOTERS = 4


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for place, d in enumerate(reversed(digits)):
        n = int(d) * (1 + place % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the exact patterns: per kind the leftmost matches that do not overlap, without those that fail its check."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()


def all_spans(text: str) -> list[tuple[str, int, int]]:
    """Base spans and the proposed spans that overlap none of them."""
    if not TRIGGER.search(text):
        return []
    found = list(base_spans(text))
    covered: list[list[int]] = []  # the base spans, joined where they overlap
    for a, b in sorted((a, b) for _, a, b in found):
        if covered and a < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], b)
        else:
            covered.append([a, b])
    ends = [b for _, b in covered]
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            after = bisect_right(ends, m.start())  # the first one that ends behind the match's start
            if after == len(covered) or covered[after][0] >= m.end():
                found.append((kind, m.start(), m.end()))
    return found


def votes(text: str, kind: str, start: int, end: int) -> str:
    """Each labeler's vote on a span: ``1`` personal, ``0`` not, ``-`` no opinion.

    In order: format or checksum, gazetteer, words before, borders.
    """
    span = text[start:end]
    digits = _digits(span)
    strict = "1" if kind in BASE else "0" if len(set(digits)) == 1 and digits else "-"
    known = "-"
    if kind.endswith("email"):
        known = "1" if re.split(r"[^a-z0-9]+", span.lower().rstrip(")]"))[-1] in ENDINGS else "0"
    elif kind == "card":
        known = "1" if re.match(r"4|5[1-5]|3[47]|6011|65|2[2-7]", digits) else "0"
    elif kind == "ip":
        known = "0" if re.match(r"0\.|10\.|127\.|192\.168\.|255\.", span) else "1"
    elif kind == "identity_number":
        known = "0" if re.match(r"000|666|9", digits) or digits[3:5] == "00" or digits[5:] == "0000" else "1"
    elif kind.endswith("phone"):
        known = "0" if digits.startswith("0") and kind == "phone" else "1"
    before = text[max(0, start - CONTEXT) : start]
    personal, other = ([m.end() for m in p.finditer(before)] for p in (PERSONAL, IMPERSONAL))
    context = "-" if not personal and not other else "1" if max(personal, default=-1) > max(other, default=-1) else "0"
    outside = text[start - 1 : start] + text[end : end + 1]
    return strict + known + context + ("0" if any(c.isalnum() or c in "_=/" for c in outside) else "1")


def pattern_counts(docs: DataFrame, text: str) -> dict[tuple[str, str], int]:
    """How often each combination of kind and votes occurs in the corpus; there are at most a few hundred."""

    def count(batches):
        seen: dict[tuple[str, str], int] = {}
        for batch in small_batches(batches, text):
            for body in batch.column(text).to_pylist():
                for kind, a, b in all_spans(body or ""):
                    key = (kind, votes(body, kind, a, b))
                    seen[key] = seen.get(key, 0) + 1
        rows = [{"kind": k, "votes": v, "n": n} for (k, v), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("votes", pa.string()), ("n", pa.int64())]))

    found = docs.select(text).mapInArrow(count, "kind string, votes string, n long").groupBy("kind", "votes").agg(F.sum("n").alias("n"))
    return {(r.kind, r.votes): r.n for r in found.collect()}


@dataclass
class SpanModel:
    """Reliability of each labeler and the weights of the span classifier."""

    reliability: np.ndarray  # labeler x (votes 0 on others, votes 1 on personal data)
    weights: np.ndarray

    def accepts(self, kind: str, vote: str) -> bool:
        """Whether the classifier takes a span for personal data."""
        return float(_features(kind, vote) @ self.weights) >= 0


def _features(kind: str, vote: str) -> np.ndarray:
    out = np.zeros(1 + len(KINDS) + 2 * VOTERS)
    out[0] = 1
    out[1 + KINDS.index(kind)] = 1
    for v, value in enumerate(vote):
        if value != "-":
            out[1 + len(KINDS) + 2 * v + int(value)] = 1
    return out


def fit(counts: dict[tuple[str, str], int], rounds: int = 50) -> SpanModel:
    """Estimate the labelers' reliabilities, then train the classifier on the spans' probabilities.

    Starts from labelers that are right three times out of four. Ties and empty
    corpora leave them there.
    """
    keys = sorted(counts)
    n = np.array([counts[k] for k in keys], float)
    vote = np.array([[{"1": 1, "0": 0, "-": -1}[c] for c in v] for _, v in keys]).reshape(len(keys), VOTERS)
    reliability, prior = np.full((VOTERS, 2), 0.75), 0.5
    belief = np.zeros(0)
    for _ in range(rounds):
        yes = np.where(vote == 1, reliability[:, 1], np.where(vote == 0, 1 - reliability[:, 1], 1.0)).prod(1) * prior
        no = np.where(vote == 1, 1 - reliability[:, 0], np.where(vote == 0, reliability[:, 0], 1.0)).prod(1) * (1 - prior)
        belief = yes / (yes + no)
        # Two pseudo-counts per cell keep the labelers better than chance where data are few.
        right = np.stack([((vote == 0) * ((1 - belief) * n)[:, None]).sum(0), ((vote == 1) * (belief * n)[:, None]).sum(0)], 1)
        total = np.stack([((vote >= 0) * ((1 - belief) * n)[:, None]).sum(0), ((vote >= 0) * (belief * n)[:, None]).sum(0)], 1)
        reliability = np.clip((right + 3) / (total + 4), 0.5, 0.99)
        prior = float(np.clip((belief * n).sum() / max(n.sum(), 1), 0.05, 0.95))
    weights = np.zeros(1 + len(KINDS) + 2 * VOTERS)
    x = np.array([_features(*k) for k in keys]).reshape(len(keys), len(weights))
    share = np.sqrt(n) / max(np.sqrt(n).sum(), 1)
    for _ in range(500 if keys else 0):
        error = 1 / (1 + np.exp(-x @ weights)) - belief
        weights -= 2.0 * (x.T @ (share * error) + 1e-3 * weights)
    return SpanModel(reliability, weights)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal", keep_text: bool = True) -> DataFrame:
    """Add ``into``: the personal data of each text as an array of (start, end, kind), by kind, then start.

    Positions count characters; ends are exclusive. A null or empty text has
    none. Repeated rows repeat their result. An existing column ``into`` is
    replaced; the others are kept, without ``text`` if ``keep_text`` is false.
    """
    docs = docs.drop(into)
    model = fit(pattern_counts(docs, text))
    names = [c for c in docs.columns if c != text or keep_text]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches):
        for batch in small_batches(batches, text):
            found = []
            for body in batch.column(text).to_pylist():
                kept = [(KINDS.index(k), a, b) for k, a, b in all_spans(body or "") if k in BASE or model.accepts(k, votes(body, k, a, b))]
                found.append([{"start": a, "end": b, "kind": KINDS[k]} for k, a, b in sorted(kept)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(found, spans)], [*names, into])

    typed = F.lit(None).cast("array<struct<start:int,end:int,kind:string>>")
    return docs.mapInArrow(find, docs.select(*names).withColumn(into, typed).schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per exact pattern, a digest of their spans and all spans.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans and n_more.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_personal_data(docs, keep_text=False)
    found = F.col("personal")
    base = F.filter(found, lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE],
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(found).alias("spans"),
        (F.size(found) - F.size(base)).cast("long").alias("n_more"),
    )
