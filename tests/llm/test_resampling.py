"""The weighted draw against plain Python on invented words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from encore.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 500 for w in WORD.findall(lowered)]


def test_draw_equals_plain_python(spark):
    rng = random.Random(8)
    made = ["Alpha", "beta", "ÉTÉ", "été", "x1", "日本", "long" * 30, "gamma", "delta"]
    long_text = "a " * 5000
    texts = [" ".join(rng.choices(made[: 3 + i % 7], k=rng.randrange(60))) + ".\0-" for i in range(700)] + [None, "", "...", long_text]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, long_text, 2)]
    target = [("beta beta, gamma\nété",), (None,)]
    corpus, wanted = Counter(b for _, t, _ in rows for b in words(t)), Counter(b for t, in target for b in words(t))
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500)))) for b in range(500)]
    want = []
    for i, text, _ in rows:
        found = words(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[3], w[0]))
    ranks = {w: k for k, w in enumerate(able[: len(able) * 15 // 100], 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(7)
    got = resampling.resample(docs, spark.createDataFrame(target, "text string"), 15, 20, 500, 9).collect()
    assert Counter(map(tuple, got)) == Counter((*w, ranks.get(w)) for w in want)


@pytest.mark.parametrize("values", [[5], [1, 1, 1, 1], list(range(200)), [x * x % 17 for x in range(300)], [0] * 99 + [7]])
def test_score_of_every_rank(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "score long").repartition(5).cache()
    ordered = sorted(values, reverse=True)
    for rank in {1, len(values) // 3 + 1, len(values)}:
        assert resampling.score_of_rank(rows, rank) == ordered[rank - 1]


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "only a few words"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_features, r.rank) for r in resampling.resample(docs, docs).collect()} == {(1, 4, None), (None, 0, None)}
    assert resampling.resample(docs.limit(0), docs.limit(0)).collect() == []
