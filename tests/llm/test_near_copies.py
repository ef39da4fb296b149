"""N-gram links and repeated passages against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm import jaccard, repeats
from encore.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int) -> list[tuple]:
    """Invented word lists with near copies, repeats, empty and null texts."""
    rng = random.Random(seed)
    base = [" ".join(rng.choice("ab cd ef gh Éa 日本 ij KL mn\top qr".split(" ")) + str(rng.randint(0, 30)) for _ in range(n)) for n in (1, 2, 3, 12, 60, 200)]
    texts = [*base, *base, None, "", " \n\t", "a", "A", "a b", "A  B"]
    for _ in range(40):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), f"w{rng.randint(0, 50)}")
        texts.append(" ".join(words))
    return list(enumerate(texts))


def linked(rows, n, percent):
    def grams(text):
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in WORDS.findall(text or "")]
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    sets = {k: grams(t) for k, t in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(k, len(s), find(k)) for k, s in sets.items()}


@pytest.mark.parametrize("bundle_sets", [4000, 6])
def test_links_match_brute_force(spark, monkeypatch, bundle_sets):
    monkeypatch.setattr(jaccard, "BUNDLE_SETS", bundle_sets)
    rows = made_up_texts(1)
    docs = spark.createDataFrame([(k, t, 9, "x") for k, t in rows], "doc_id long, text string, component_id int, bundle string")
    got = {tuple(r) for r in jaccard.link_similar(docs, n=3, percent=90).collect()}
    assert got == linked(rows, 3, 90)


def test_copies_without_id_stay_in_their_group(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (5, "A b c  d"), (None, "other words here")], "doc_id long, text string")
    got = Counter(map(tuple, jaccard.link_similar(docs, n=3, percent=90).select("doc_id", "component_id").collect()))
    assert got == Counter([(None, 5), (7, 5), (5, 5), (None, None)])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.link_similar(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(map(tuple, components(edges).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def without_repeats(texts, size):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, np.int8)
        for i in range(len(d) - size + 1):
            if times[d[i : i + size]] > 1:
                gone[i : i + size] = 1
        out.append((len(d), int(gone.sum()), int((np.diff(np.r_[0, gone]) > 0).sum()), bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("crowd", [4000, 2])
def test_repeats_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "ANCHOR_SEGMENTS", crowd)
    rng = random.Random(3)
    texts = [t for _, t in made_up_texts(5)] + ["x" * 300, "ab" * 90, "x" * 49]
    shared = [" ".join(f"{rng.random():.6f}" for _ in range(12)) for _ in range(3)]
    for _ in range(30):
        texts.append(f"{rng.random()} é" + rng.choice(shared)[rng.randint(0, 30) :] + f" {rng.random()}" + rng.choice(["", rng.choice(shared)]))
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, anchor string")
    got = repeats.remove_repeats(docs, min_len=50).collect()
    exp = [(i // 2, *r) for i, r in enumerate(without_repeats(texts, 50))]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter(exp)
