"""SimHash components, collocations and the Merkle manifest against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trackflow.llm import merkle, phrases, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, pos int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    """Rows of (doc_id, text, lang) with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, "site", None, "extra", 1) for i, t, lang in rows], DOCS)


def odd_rows():
    return [(1, None, None), (2, "", "en"), (3, " \n\t ", "en"), (4, "Word", "en"), (4, "Word", "en"), (5, "long " * 40000, ""), (None, "no id", "en")]


# SimHash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The smallest position reachable from each position by fingerprints at most ``radius`` bits apart."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_simhash_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    text = " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(300)).split()
    rows = []
    for i in range(60):
        own = list(text) if i % 2 else [rng.choice(text) for _ in range(40)]
        for _ in range(i // 6):
            own[rng.randrange(len(own))] = f"word{i}"
        rows.append((i, "\t".join(own).title() if i % 3 else " ".join(own), "en"))
    rows += [(60, "", "en"), (61, None, None)]
    got = {r.id: r for r in simhash.simhash_components(documents(spark, rows)).collect()}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert [int(got[i].fingerprint, 16) for i in range(len(rows))] == prints
    assert [got[i].component_id for i in range(len(rows))] == plain_components(prints, 4)


def test_crowded_fingerprints_are_split_and_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_VARIANTS", 3000)
    rng = random.Random(5)
    prints = {0, 1, 3, 7, 15, 31}
    for centre in (rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(60):
            prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}))
    prints |= {rng.getrandbits(64) for _ in range(40)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    label = {int(np.uint64(p).astype(np.int64)): p for p in prints}
    links = [(label[r.a], label[r.b]) for r in simhash.fingerprint_links(rows).collect()]
    assert all(a in prints and b in prints for a, b in links)
    group = {p: {p} for p in prints}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    want = plain_components(prints, 4)
    assert [prints.index(min(group[p])) for p in prints] == want


def test_simhash_of_odd_rows(spark):
    got = simhash.simhash_components(documents(spark, odd_rows())).collect()
    assert len(got) == 7
    assert {(r.id, r.fingerprint, r.component_id) for r in got if r.id in (1, 2, 3)} == {(i, "0" * 16, 1) for i in (1, 2, 3)}
    assert [r.component_id for r in got if r.id is None] == [None]
    assert simhash.simhash_components(documents(spark, [])).collect() == []


# Collocations


def plain_collocations(rows, least, top):
    counts = {}
    for _, text, lang in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                found.update(zip(*(words[i:] for i in range(size))))
    answer = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        frequent = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        inside = {part for p, v in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * v >= 50 * frequent[part]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        answer += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(answer)


@pytest.mark.parametrize("trie_bytes", [phrases.MOST_BYTES, 60])
def test_collocations_equal_a_plain_count(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(phrases, "MOST_BYTES", trie_bytes)
    monkeypatch.setattr(phrases, "MOST_HASHES", trie_bytes)
    rng = random.Random(11)
    vocabulary = ["New", "York", "city", "é", "naïve", "aa", "aaa", "a", "日本"]
    join = lambda: rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " "])
    rows = [(i, "".join(rng.choice(vocabulary) + join() for _ in range(rng.randrange(40))), rng.choice(["en", "fr", None, "und"])) for i in range(120)]
    rows += [(200 + i, "New York city hall", "en") for i in range(30)] + [(300, "same same same same", "en")] * 5
    got = sorted(tuple(r) for r in phrases.collocations(documents(spark, rows), top=25, least=4).collect())
    assert got == plain_collocations(rows, 4, 25)


def test_collocations_of_odd_rows(spark):
    got = phrases.collocations(documents(spark, odd_rows())).collect()
    assert [(r.lang, r.phrase, r.a, r.n) for r in got] == [("", "long long long", 39998, 40000)]
    assert phrases.collocations(documents(spark, [])).collect() == []


def test_collocations_read_the_texts_three_times_for_any_number_of_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BYTES", 60)
    monkeypatch.setattr(phrases, "MOST_HASHES", 60)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, " ".join(f"w{i % 40}x{j}" for j in range(6)), "en") for i in range(200)]
    docs = documents(spark, rows)
    assert phrases.collocations(docs.mapInArrow(counted, docs.schema), least=4).count() == 160
    assert read.value == 3 * len(rows)


def test_words_with_equal_simple_hashes_are_counted_apart(spark):
    """Made-up words of a and b whose polynomial hashes are equal for every base."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = [(i, f"x {one if i % 3 else other}", "en") for i in range(30)]
    got = sorted(tuple(r) for r in phrases.collocations(documents(spark, rows), least=4).collect())
    assert got == plain_collocations(rows, 4, 2000)


# Merkle manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], "site", row[2], None, text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of ``nodes`` and, for each, the digests before and after it on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        level, held = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for j in range(len(run)):
                for i in under[at + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            level.append(sha(*run))
            held.append(sum(under[at : at + 8], []))
        nodes, under = level, held
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 70, "de": 8, "é": 1, "en": 65}, {f"l{i:02}": 1 for i in range(10)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000, f"Text {i}" if i % 5 else None, lang) for lang, n in sizes.items() for i in range(n)]
    rows = [(i * 1000 + r[0], *r[1:]) for i, r in enumerate(rows)]
    got = {r.doc_id: r for r in merkle.manifest(documents(spark, rows), merkle.lowered(F.col("text"))).collect()}
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(r for r in rows if r[2] == lang) if lang else [r for r in rows if r[2] is None] for lang in langs}
    parts = {lang: plain_tree([leaf(r, r[1]) for r in tree]) for lang, tree in trees.items()}
    root, above = plain_tree([parts[lang][0] for lang in langs])
    assert len(got) == len(rows)
    for lang, up in zip(langs, above):
        for row, path in zip(trees[lang], parts[lang][1]):
            folded = leaf(row, row[1] and row[1].translate(LOWER))
            for before, after in path + up:
                folded = sha(before, folded, after)
            want = (leaf(row, row[1]), parts[lang][0], root, sha(*(a + b for a, b in path + up)), folded, folded == root)
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == want
            assert r.verified == (row[1] is None)


def test_manifest_of_odd_rows(spark):
    got = merkle.manifest(documents(spark, odd_rows())).collect()
    assert len(got) == 7 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert merkle.manifest(documents(spark, [])).collect() == []
