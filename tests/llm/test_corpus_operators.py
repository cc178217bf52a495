"""Training-data operators against brute-force versions, exact round trips and odd rows.

All documents, credentials, personal data and insults below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trackflow.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    personal_data,
    piece_sampling,
    secret_scan,
    tables,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, source string, _text string, label int"


def documents(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "site", "extra", None) for i, t in rows], DOCS)


ODD = [(1, None), (2, ""), (3, "   \n\n "), (4, "word"), (4, "word"), (5, "long " * 40000), (None, "no id")]


# Filters ahead of joins


def test_key_filter_loses_no_row(spark):
    rows = spark.createDataFrame([(i, -i) for i in range(500)] + [(None, 0), (7, 7)], "k int, _word int")
    keys = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    passed = {r.k for r in tables.prefilter(rows, keys, "k").collect()}
    assert passed >= set(range(0, 500, 7)) and len(passed) < 100
    left = tables.without_keys(rows, keys, "k")
    assert left.columns == rows.columns
    assert sorted(r.k for r in left.filter("k IS NOT NULL").collect()) == [i for i in range(500) if i % 7]
    assert left.filter("k IS NULL").count() == 1
    assert tables.without_keys(rows, keys.limit(0), "k").count() == 502


# Secrets


def test_secret_patterns_match_a_plain_search(spark):
    token = "0123456789abcdef0123456789abcdef"
    texts = [
        f'say: token = "{token}" é {token}',
        "Password: abc password=secret1 secret:",
        "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15,
        "api_key='zz+/zz.zz' apikey=1234567 passwd token=token:abcdefgh",
    ]
    rows = documents(spark, list(enumerate(texts)))
    got = {r.doc_id: r.s for r in secret_scan.scan_secrets(rows).select("doc_id", secret_scan.joined_spans(F.col("secrets")).alias("s")).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        named = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(want))
        assert ",".join(s for s in got[i].split(",") if not s.startswith("entropy")) == named


def test_window_entropy_equals_a_recount(spark):
    text = "aZ3kQ9xL0pW7vB2nM5tR8yaaaaaaaaaaaaaaaaaaaaaaaa"
    alphabet = secret_scan.CLASSES[-1][1]
    row = spark.createDataFrame([(text,)], "t string").select(secret_scan.peak_entropy(F.col("t"), alphabet).alias("h")).first()

    def entropy(s):
        return -sum(s.count(c) / len(s) * math.log2(s.count(c) / len(s)) for c in set(s))

    assert row.h == pytest.approx(max(entropy(text[k : k + 20]) for k in range(len(text) - 19)))


def test_entropy_reports_random_strings_and_respects_the_allow_list(spark):
    rows = documents(spark, [(1, "x aZ3kQ9xL0pW7vB2nM5tR8yC4 y"), (2, "123e4567-e89b-12d3-a456-426614174000"), (3, "a-very-long-name-without-digits")])
    got = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.scan_secrets(rows).collect()}
    assert got == {1: ["entropy"], 2: [], 3: []}


def test_entropy_reports_upper_case_hex_keys(spark):
    random = np.random.default_rng(4)
    keys = ["".join(random.choice(list("0123456789ABCDEF"), n)) for n in (32, 40, 64) for _ in range(20)]
    found = secret_scan.scan_secrets(documents(spark, list(enumerate(keys)))).collect()
    assert [[s.kind for s in r.secrets] for r in found] == [["entropy"]] * len(keys)


# Exact duplicates


def test_exact_duplicates_keep_the_largest_id(spark, scratch):
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "b"), (6, "a ")]
    documents(spark, rows).write.parquet(f"{scratch}/d.parquet")
    for digest in (exact_dedup.sha256, lambda t: F.lit(b"same")):  # the second one clashes for all texts
        got = exact_dedup.deduplicate(spark, f"{scratch}/d.parquet", digest=digest).collect()
        assert sorted((r.id, r.keep_id, r.copies, r.kept) for r in got) == [
            (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True),
        ]


def test_exact_duplicates_remember_earlier_files(spark, scratch):
    path = f"{scratch}/d.parquet"
    documents(spark, [(9, "old"), (1, "x")]).write.parquet(path)
    assert exact_dedup.stream_groups(spark, path, f"{scratch}/w", "doc_id", F.col("text")).count() == 0
    documents(spark, [(3, "old")]).write.mode("append").parquet(path)
    again = exact_dedup.stream_groups(spark, path, f"{scratch}/w", "doc_id", F.col("text")).collect()
    assert [(r.keep.id, r.copies) for r in again] == [(9, 2)]


# Lines


def test_boilerplate_is_relative_to_its_host(spark):
    rows = [(f"p{i}", "http://A.com/x" if i < 10 else "http://b.com/", f"menu\n\nown {i}\nmenu ") for i in range(110)]
    rows += [(f"q{i}", "http://b.com/", f"other {i}") for i in range(900)] + [("n", None, None)]
    pages = spark.createDataFrame(rows, "id string, url string, text string")
    got = {r.id: (r.text, r.n) for r in line_dedup.drop_boilerplate(pages, line_dedup.host_of(F.col("url")), ratio=0.2, dropped="n").collect()}
    assert got["p3"] == ("\nown 3", 2)
    assert got["p50"] == ("menu\n\nown 50\nmenu ", 0)
    assert got["n"] == (None, 0)


def test_boilerplate_of_small_hosts_is_cut(spark):
    for n in (3, 9):
        pages = documents(spark, [(i, f"own {i}\nfooter") for i in range(n)])
        assert {r.text for r in line_dedup.drop_boilerplate(pages, F.col("source")).collect()} == {f"own {i}" for i in range(n)}


# Benchmarks


def test_benchmark_spans_are_found_and_cut(spark):
    passage = "Uno dos tres cuatro cinco seis siete ocho nueve diez once"
    items = spark.createDataFrame([(1, passage), (2, "Kurz, ü"), (3, None), (4, "...")], "item_id long, text string")
    rows = documents(spark, [(1, f"é {passage.upper()}! end"), (2, "kurz ü"), (3, passage.rsplit(" ", 2)[0]), *[(i, t) for i, t in ODD if i and i > 3]])
    for most_bytes in (1 << 20, 20):
        found = decontamination.find_contamination(rows, items, most_bytes=most_bytes)
        got = {r.doc_id: (r.n, r.ids) for r in found.select("doc_id", decontamination.words_hit(F.col("contamination.hits")).alias("n"), F.col("contamination.hits.item_id").alias("ids")).collect()}
        assert got[1] == (11, ["1"]) and got[2] == (2, ["2"]) and got[3][0] == 0
        cut = {r.doc_id: r.text for r in decontamination.decontaminate(rows, items, "spans", most_bytes=most_bytes).collect()}
        assert cut[1] == "é ! end" and cut[2] == ""
    assert decontamination.decontaminate(rows, items).columns == rows.columns


# Near duplicates


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    random = np.random.default_rng(1)
    base = [f"w{random.integers(10**6)}" for _ in range(60)]
    texts = []
    for i in range(60):
        words = [w if random.random() > 0.01 * (i % 5) else f"x{i}{k}" for k, w in enumerate(base)]
        texts.append(" ".join(words if i % 7 else words[: 20 + i]))
    # One text that many others contain: similar to each of them, while they are not similar to each other.
    shared = " ".join(f"c{k}" for k in range(20))
    texts += [shared] + [f"{shared} " + " ".join(f"o{i}x{k}" for k in range(4)) for i in range(200)]
    texts += ["a b", "A  b", "a", "", None, texts[0]]
    got = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


# Learned operators


def test_bitmaps_never_separate_similar_sets():
    rng = np.random.default_rng(5)
    share, whole = jaccard_join.THRESHOLD
    for size in (1, 4, 40, 511, 513, 3000):
        base = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        sets = [np.unique(base[a : a + size]) for a in (0, size // 8, size // 7, size // 2, size)]
        sets.append(base[: size * whole // share])
        bitmaps = jaccard_join._same_width([jaccard_join.bitmap(s) for s in sets])
        for i, one in enumerate(sets):
            near = [len(np.intersect1d(one, s)) * whole >= share * len(np.union1d(one, s)) for s in sets]
            for j in range(len(sets)):
                if i != j and near[j]:
                    pair = [i, j]
                    assert jaccard_join.may_link(np.array([0, 1]), np.array([True, False]), np.array([len(sets[k]) for k in pair]), bitmaps[pair]).all()
    unrelated = [rng.integers(0, 2**63, 300, dtype=np.uint64) for _ in range(20)]
    bitmaps = jaccard_join._same_width([jaccard_join.bitmap(s) for s in unrelated])
    assert not jaccard_join.may_link(np.arange(20), np.full(20, True), np.full(20, 300), bitmaps).any()


def test_toxicity_learns_unseen_words():
    random = np.random.default_rng(2)
    text = lambda bad: " ".join([f"w{random.integers(300)}" for _ in range(40)] + ["blargword"] * bad)
    labels = np.array([i % 4 == 0 for i in range(400)], int)
    model = toxicity.train([text(int(y)) for y in labels], labels)
    fresh = model.score(pa.array([text(1) for _ in range(50)] + [text(0) for _ in range(50)] + ["", None]))
    assert (fresh[:50] >= 0.7).all() and (fresh[50:] < 0.7).all()


def test_languages_are_told_apart_on_held_out_text():
    random = np.random.default_rng(3)
    syllables = {"xx": ["ka", "lo", "mi"], "yy": ["sch", "ung", "ei"], "zz": ["é", "eau", "oi"]}
    make = lambda lang: " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(60))
    labels = [lang for lang in syllables for _ in range(60)]
    network = language_id.train([make(lang) for lang in labels], labels)
    found, scores = network.classify(pa.array([make("yy"), make("zz"), make("xx"), None, "", "12 34!"]))
    assert found == ["yy", "zz", "xx", "und", "und", "und"]
    assert ((scores >= 0) & (scores <= 1)).all()


# Personal data


def test_personal_data_patterns_and_classifier(spark):
    text = "mail é.bo@x-y.com a@b 1.2.3.400 10.1.2.3 card 4111 1111 1111 1111 call +1 (555) 010-9999 phone (555) 010-1234 @@ x@y.z"
    found = personal_data.find_personal_data(documents(spark, [(100, text), *ODD]))
    spans = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.personal] for r in found.filter("personal IS NOT NULL").collect()}
    assert [s for s in spans[100] if s[0] in personal_data.BASE] == [
        ("email", ".bo@x-y.com"), ("email", "x@y.z"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert ("national_phone", "(555) 010-1234") in spans[100]
    assert found.count() == len(ODD) + 1


# Pieces


@pytest.fixture(scope="module")
def sampler():
    return piece_sampling.PieceSampler(piece_sampling.default_model())


def test_pieces_decode_to_the_same_bytes(sampler):
    texts = ["", " ", "a  b ", "▁x ▁▁ 日本語 😀\n\n\tend", "x" * 5000, None, "plain words here"]
    ids, begins = sampler.encode(pa.array(texts), np.arange(len(texts)))
    assert sampler.decode(ids, begins) == [(t or "").encode() for t in texts]
    alone, _ = sampler.encode(pa.array(texts[-1:]), np.array([len(texts) - 1]))
    assert alone.tolist() == ids[begins[-2] :].tolist()


def test_pieces_are_drawn_with_their_probability(sampler):
    n = 20000
    ids, begins = sampler.encode(pa.array(["the"] * n), np.arange(n))
    chance = dict(zip(sampler.ids.tolist(), np.exp(sampler.chances)))
    counts: dict[tuple, int] = {}
    for a, b in zip(begins, begins[1:]):
        counts[tuple(ids[a:b].tolist())] = counts.get(tuple(ids[a:b].tolist()), 0) + 1
    (first, n1), (second, n2) = sorted(counts.items(), key=lambda c: -c[1])[:2]
    weight = lambda s: math.prod(chance[i] for i in s)
    assert n1 / (n1 + n2) == pytest.approx(weight(first) / (weight(first) + weight(second)), abs=0.02)


# Archives


def test_archives_round_trip_and_mark_revisits(spark, scratch):
    rows = [(3, "u", "<p>é"), (1, "u\r\nx", "<p>é"), (2, None, None), (4, "u", ""), (5, "u", "z" * 100000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w")
    got = {int(r.record_id): r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert {i: (r.kind, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 4: ("revisit", "2"), 5: ("response", None),
    }
    assert bytes(got[1].payload).decode() == "<p>é" and got[3].payload_length == 5
    assert got[5].digest == warc.payload_digest(b"z" * 100000)


def test_salvage_recovers_records_after_damage():
    records = [warc._record(i, "u", f"page {i}".encode(), None, warc.DEFAULT_DATE) for i in range(4)]
    for pack in (warc._member, lambda r: r):
        parts = [pack(r) for r in records]
        broken = bytearray(parts[1])
        broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
        found = list(warc.salvage(parts[0] + bytes(broken) + b"junk" + parts[2] + parts[3][:-9]))
        assert [r.get("record_id") for r in found if r["kind"] != "gap"] == ["0", "2"]
        gaps = [(r["start"], r["end"]) for r in found if r["kind"] == "gap"]
        assert gaps[0] == (len(parts[0]), len(parts[0]) + len(broken) + 4) and len(gaps) == 2


def test_salvage_reads_on_in_a_member_with_several_records():
    random = np.random.default_rng(5)
    records = [warc._record(i, "u", random.bytes(9000), None, warc.DEFAULT_DATE) for i in range(4)]
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
    kinds = lambda data: [r.get("record_id") or r["kind"] for r in warc.salvage(data)]
    assert kinds(warc._member(records[0] + bytes(broken) + records[2] + records[3])) == ["0", "gap", "2", "3"]


# Odd rows and empty tables, for every operator on documents


def test_odd_and_empty_tables(spark, scratch):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    tox = toxicity.train([], np.zeros(0, int))
    languages = language_id.train(["abc def"], ["xx"])
    model = piece_sampling.default_model()
    steps = {
        "secrets": secret_scan.scan_secrets,
        "lines": lambda d: line_dedup.drop_boilerplate(d, F.col("source")),
        "benchmark": lambda d: decontamination.find_contamination(d, items),
        "no benchmark": lambda d: decontamination.find_contamination(d, items.limit(0)),
        "personal": personal_data.find_personal_data,
        "near": jaccard_join.near_duplicates,
        "toxicity": lambda d: toxicity.score_documents(d, tox),
        "pieces": lambda d: piece_sampling.encode_documents(d, model),
        "language": lambda d: language_id.identify_languages(d, languages),
    }
    for name, step in steps.items():
        for rows in (ODD, []):
            assert len(step(documents(spark, rows)).collect()) == len(rows), name
    for k, rows in enumerate((ODD, [])):
        documents(spark, rows).write.parquet(f"{scratch}/{k}.parquet")
        assert exact_dedup.deduplicate(spark, f"{scratch}/{k}.parquet").count() == len(rows)


def test_digest_of_no_spans_is_that_of_an_empty_text(spark, small_dir):
    row = secret_scan.secret_scan(spark, small_dir).filter("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()


# Cases that once went wrong


def test_blank_lines_of_any_white_space_stay(spark):
    rows = documents(spark, [(i, f"own {i}\r\n\r\n\t\n\u00a0\nmenu \r\nnext {i}") for i in range(9)])
    texts = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(rows, F.col("source")).collect()}
    assert texts == {i: f"own {i}\r\n\r\n\t\n\u00a0\nnext {i}" for i in range(9)}


def test_a_long_list_of_numbers_takes_seconds():
    text = "".join(f"4111 1111 1111 1111, 555-{i % 900 + 100}-{i % 9000 + 1000}; " for i in range(25000))
    started = time.perf_counter()
    spans = personal_data.all_spans(text)
    assert time.perf_counter() - started < 30
    assert sum(kind == "card" for kind, _, _ in spans) == 25000
    ordered = sorted((a, b) for _, a, b in personal_data.all_spans(text[:2000]))
    assert len(ordered) == len(set(ordered))


def test_languages_without_any_label_are_unknown(spark):
    docs = documents(spark, [(1, "some words"), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    network = language_id.train_from_table(docs, F.lit(True))
    got = language_id.identify_languages(docs, network).collect()
    assert {(r.doc_id, r.lang_pred, r.score) for r in got} == {(1, "und", 0.0), (2, "und", 0.0)}


def test_toxicity_learns_from_tables_without_held_out_rows(spark):
    # Made-up insults; the labels of odd ids are wrong on purpose and must not be used.
    bad, good = "you zorgly blimfark", "the river runs slowly"
    rows = [(i, f"{bad if i % 4 < 2 else good} {i}") for i in range(400)]
    labels = spark.createDataFrame([(i, int((i % 4 < 2) == (i % 2 == 0))) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.train_from_tables(documents(spark, rows), labels, F.col("doc_id") % 2 == 0)
    low, high = model.score(pa.array([good, bad]))
    assert low < 0.5 < high
