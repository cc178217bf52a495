"""Find credentials in text with pattern rules and sliding-window entropy.

Three pattern rules (assignments such as ``token = ...``, access-key ids and
long hex strings) are joined by an entropy rule for secrets of unknown shape.
The entropy rule looks at long unbroken strings, sorts each into a character
class and slides a window over it. The Shannon entropy of each window follows
from the previous one through the counts of the character that enters and the
one that leaves. A string is reported when its highest window entropy reaches
the threshold of its class, unless an allow-list pattern explains it.

Everything runs as built-in column expressions; no row leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table, unused_name

#: Kinds in report order: the three pattern rules, then the entropy rule.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run that is too short holds no longer match, so the least length can be part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
LEAST_VALUE = 6

WINDOW = 20
#: Character classes from narrow to wide: name, alphabet, least peak entropy in bits per character.
CLASSES = (
    ("hex", "0123456789abcdef", 3.0),
    ("upper-case hex", "0123456789ABCDEF", 3.0),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", 3.8),
)
#: Strings that look random but are not secrets.
ALLOWED = (
    r"^[A-Za-z_=/+-]+$",  # words, paths and rulers without a digit
    r"^[0-9_=/+-]+$",  # numbers, dates and phone numbers
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)(example|sample|dummy|placeholder|changeme|x{4}|1234567|abcdefg)",
)

SPAN = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, rank: int, matches: Column, keep: Column | None = None) -> Column:
    """Positions of ``matches`` (all matches of ``pattern``) from the lengths of the text between them."""
    kept = keep if keep is not None else F.transform(matches, lambda _: F.lit(True))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
        matches.alias("found"),
        kept.alias("kept"),
    )
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        spans = F.when(part["kept"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(parts, zero, step, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(SPAN))


def peak_entropy(candidate: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    Keeps one count per character of the alphabet and the sum of
    ``count * log2(count)``; a step changes two counts and two terms. Null for
    a candidate shorter than the window.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    symbols = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(alphabet), c))
    steps = F.transform(
        symbols, lambda s, i: F.struct(s.alias("enters"), F.coalesce(F.get(symbols, i - window), F.lit(0)).alias("leaves"), i.alias("at"))
    )
    zero = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("least"),
    )

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        counts = F.transform(
            state["counts"], lambda n, k: n + (k == enters).cast("int") - ((k == leaves) & (leaves > 0)).cast("int")
        )
        before, after = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        total = (
            F.when(enters == leaves, state["total"])
            .when(leaves == 0, state["total"] + F.get(terms, before + 1) - F.get(terms, before))
            .otherwise(
                state["total"]
                + F.get(terms, before + 1) - F.get(terms, before)
                + F.get(terms, after - 1) - F.get(terms, after)
            )
        )
        least = F.when(step["at"] >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    return F.aggregate(steps, zero, slide, lambda state: math.log2(window) - state["least"] / window)


def _random_looking(candidate: Column) -> Column:
    """Whether the entropy rule reports a candidate, by the narrowest character class that holds it."""
    verdict = F.lit(False)
    for _, alphabet, threshold in reversed(CLASSES):
        of_class = F.length(F.translate(candidate, alphabet, "")) == 0
        verdict = F.when(of_class, F.coalesce(peak_entropy(candidate, alphabet) >= threshold, F.lit(False))).otherwise(verdict)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    return F.when(allowed, False).otherwise(verdict)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into``: the secrets of each text as an array of (start, end, kind), ordered by start, then kind.

    Positions count characters (code points); ``end`` is exclusive. The
    pattern rules report every match; the entropy rule adds strings that no
    pattern span covers. A null or empty text has none. Rows are independent,
    so repeated rows repeat their result. An existing column ``into`` is
    replaced; all others are kept.
    """
    docs = docs.drop(into)
    held, value, spans = (unused_name(docs, n) for n in ("_matches", "_text", "_spans"))
    body = F.coalesce(F.col(text), F.lit(""))
    every = lambda pattern, group=0: F.regexp_extract_all(body, F.lit(pattern), F.lit(group))
    # The generator keeps the optimiser from copying the searches into each use of their results.
    matched = docs.select(
        "*",
        F.explode(
            F.array(
                F.struct(
                    every(ASSIGN).alias("assign"),
                    every(ASSIGN, 2).alias("value"),
                    every(ACCESS).alias("access"),
                    every(HEX).alias("hex"),
                    every(CANDIDATE).alias("entropy"),
                )
            )
        ).alias(held),
    )
    body, m = F.coalesce(F.col(text), F.lit("")), F.col(held)
    long_enough = F.transform(m["value"], lambda v: F.length(v) >= LEAST_VALUE)
    suspicious = F.transform(m["entropy"], _random_looking)
    located = matched.select(
        "*",
        F.explode(
            F.array(
                F.struct(
                    F.concat(
                        _spans(body, ASSIGN, 0, m["assign"], long_enough),
                        _spans(body, ACCESS, 1, m["access"]),
                        _spans(body, HEX, 2, m["hex"]),
                    ).alias("base"),
                    F.when(
                        F.exists(suspicious, lambda x: x), _spans(body, CANDIDATE, 3, m["entropy"], suspicious)
                    ).otherwise(F.array().cast(SPAN)).alias("more"),
                )
            )
        ).alias(spans),
    )
    base, more = F.col(spans)["base"], F.col(spans)["more"]
    added = F.filter(
        more, lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"]))
    )
    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.transform(
        F.array_sort(F.concat(base, added)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("kind")),
    )
    return located.withColumn(into, ordered).drop(held, value, spans)


def joined_spans(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas in their given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern rule, a digest of the pattern spans and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_entropy.
    """
    scanned = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(found, lambda s: s["kind"] != "entropy")
    return scanned.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(found).alias("spans"),
        count("entropy").alias("n_entropy"),
    )
