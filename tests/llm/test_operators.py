"""Operators on small made-up rows: odd values, clashing column names, brute force and round trips."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from encore.llm import byte_pairs, chat, language, mixing, quality, samples, toxicity, urls, vectors

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["It's  the 2nd day'll\n\n \tOK ", "", None, " ", "naïve 日本語 😀😀 don't''s", "a b c a b c a b", "x\nx\n \nx y", "same", "same", "--==" * 40, "the word and " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, id int")


def test_ids_equal_tiktoken_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks:
        known = byte_pairs.Vocabulary(ranks.read()).ranks
    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    encoded = byte_pairs.encode(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: public.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode(encoded, path).collect()} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_quality_measures(docs):
    for row in quality.judge_quality(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.base_failed and row.kept)


def test_url_rules_and_mined_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.example.net/en/1"), (2, "https://example.net"), (3, None), (4, "no scheme"), (5, "http://bad.org/spam/7?x=1"), (6, "http://good.org/news/7")], "page_id long, url string")
    seen = spark.createDataFrame([(f"http://bad.org/spam/{i}", True) for i in range(30)] + [(f"http://good.org/news/{i}", False) for i in range(60)], "url string, bad boolean")
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules, seen).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("bad.org", "/spam/7", None, "block"), 6: ("good.org", "/news/7", None, "allow")}


def test_rare_bad_site_on_many_subdomains(spark):
    """Invented URLs: 24 of 3,024 are bad, all on subdomains of one site."""
    seen = [(f"http://s{i % 7}.example.com/en/{i}", False) for i in range(3000)] + [(f"http://h{i}.pills.example.com/en/{i}", True) for i in range(24)]
    pages = spark.createDataFrame([(1, "http://new.pills.example.com/en/1"), (2, "http://new.example.com/en/1")], "page_id long, url string")
    got = urls.judge_urls(pages, [], spark.createDataFrame(seen, "url string, bad boolean")).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow"}


def test_mined_rules_equal_all_patterns(spark):
    """Invented URLs, judged by every combination of their tokens."""
    rng = random.Random(4)
    made = [f"{rng.choice(['http', 'https'])}://{rng.choice(['', 'm.', 'www.'])}{rng.choice(['a.x.org', 'b.x.org', 'c.net'])}/{rng.choice(['en', 'de'])}/{i}{rng.choice(['', '?p=1&q=z'])}" for i in range(260)]
    seen = spark.createDataFrame([(u, rng.random() < (0.8 if "b.x" in u else 0.3)) for u in made[:200]], "url string, bad boolean")
    times = Counter()
    for row in seen.select(urls.url_tokens(F.col("url")).alias("tokens"), "bad").collect():
        times.update((p, row.bad) for k in range(1, len(row.tokens) + 1) for p in combinations(sorted(row.tokens), k))
    pages = spark.createDataFrame(list(enumerate(made + ["http://z.c.net/fr/1?q=2", "https://x.org"])), "page_id long, url string")
    got = {r.page_id: (r.verdict, r.confidence) for r in urls.judge_urls(pages, [], seen).collect()}
    for row in pages.select("page_id", urls.url_tokens(F.col("url")).alias("tokens")).collect():
        best = (0, 0, True)
        for k in range(1, len(row.tokens) + 1):
            for p in combinations(sorted(row.tokens), k):
                for bad in (True, False):
                    if times[p, bad] >= 20 and 2 * times[p, bad] >= times[p, True] + times[p, False]:
                        best = max(best, (times[p, bad] / (times[p, True] + times[p, False]), k, not bad))
        assert got[row.page_id] == ("allow" if best[2] else "block", pytest.approx(best[0]))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=5).round(1)]) for i in range(90)] + [(90, None), (91, []), (92, [1.0, None]), (93, [float("nan")]), (94, [2.0]), (95, [2.0])]
    sound = {i: np.floor(64 * np.resize(np.r_[v, np.zeros(5)], 5)).astype(int) for i, v in rows if v and None not in v and not np.isnan(v).any()}
    want = {(q, rank, i, s) for q in sound if q % 5 == 0 for rank, (s, i) in enumerate(sorted(((-int(sound[q] @ v), i) for i, v in sound.items() if i != q))[:7], 1) for s in [-s]}
    got = vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 5 = 0", k=7)
    assert set(map(tuple, got.collect())) == want


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, "w " * (i % 40), "abc"[min(2, i % 5)] if i % 7 else None) for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3.0, 1.0, 2.0]).collect()
    sources, taken, targets = {i: s for i, _, s in rows}, Counter(), {}
    for r in got:
        taken[sources[r.doc_id]] += r.taken
        targets[sources[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS for s, t in targets.items())
    assert mixing.mix_sources(docs, [1.0]).count() == len(TEXTS) and mixing.mix_sources(docs.limit(0), [1.0]).count() == 0


def test_chats_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "</turn>\n<turn assistant>hi"), (1, 1, "assistant", "\\<\\/turn \\\\"), (1, 2, "us>er%3E", None), (1, 3, "assistant", ""), (1, 4, "user", "bye"), (None, 0, "user", "x")]
    examples = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.select("conv_id", "example", chat.read_turns(examples.text).alias("turns"), chat.loss_text(examples.text, examples.loss_start, examples.loss_length).alias("loss")).collect()
    told = [(r, t or "") for _, _, r, t in turns]
    assert {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.loss) for r in rows} == {
        (1, 1): (told[:2], told[1][1]), (1, 2): (told[:4], ""), (1, 3): (told[:5], ""), (None, 1): (told[5:], "")}


def test_toxicity_finds_a_phrase_in_new_texts(spark, docs):
    rng = np.random.default_rng(4)
    def made_up(i, bad):
        words = [f"w{x}" for x in rng.integers(0, 400, 60)]
        return (i, " ".join(words[:30] + ["awful", "fools"] * bad + words[30:]), int(bad))
    rows = spark.createDataFrame([made_up(i, i % 3 == 0) for i in range(900)], "doc_id long, text string, label int")
    weights = toxicity.fit(toxicity.labelled_sample(rows.where("doc_id < 600"), rows.drop("text")))
    wrong = toxicity.score(rows.where("doc_id >= 600"), weights).where("(score >= 0.5) != (doc_id % 3 = 0)").count()
    assert wrong < 10 and toxicity.score(docs, weights).where("score between 0 and 1").count() == len(TEXTS)


def test_sample_takes_equal_texts_once(spark):
    rows = spark.range(9000).selectExpr("if(id < 6000, concat('copy', id % 3), concat('text', id)) as text", "'x' as lang")
    drawn = samples.distinct_sample(rows, "text", 1000)
    assert drawn.distinct().count() == drawn.count() and 850 < drawn.count() < 1150
    assert samples.distinct_sample(rows, "text", 5000).count() == 3003


def test_language_slopes_and_odd_texts(docs):
    network = language.Network(["a", "b"])
    network.weights = [w.astype(np.float64) for w in network.weights]
    text, labels = np.random.default_rng(0).integers(0, 4, (5, 6)), np.array([0, 1, 1, 0, 1, 0])

    def loss():
        return -np.log(network.label(network.states(text))[:, np.arange(6), labels]).mean()
    for weights, slopes in zip(network.weights, network.slopes(text, labels)):
        at = tuple(min(1, n - 1) for n in weights.shape)
        here = weights[at]
        weights[at] = here + 1e-3
        above = loss()
        weights[at] = here - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(slopes[at], rel=1e-2, abs=1e-6)
        weights[at] = here
    plain = language.Network(["a", "b"])
    assert plain.pool(pa.array(["abc", "", None])).sum(1).tolist() == pytest.approx([1, 0, 0])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, plain).collect()}
    assert all((got[i] == ("und", 0)) == (not re.search(r"[^\W\d_]", t or "")) for i, t in enumerate(TEXTS))
