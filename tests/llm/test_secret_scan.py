"""The combined automaton against `re`, on invented texts and keys."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import arrays, secret_scan
from encore.llm.automata import Automaton

# All of these credentials are made up for the tests.
PIECES = ["token", "Password", "api_key", "APIKEY", "secret", ":", "=", " ", '"', "'", "é", "\n", "😀", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "ab12",
          "aB3+/x", "-", "ghp_", "a1B2" * 9, "xoxb-", "word ", "-----BEGIN RSA PRIVATE KEY-----", "\t", "eyJ", "."]


def by_regex(text: str) -> list[tuple]:
    """What `re` finds: for each rule the matches in order, the short ones dropped."""
    found = []
    for k, rule in enumerate(secret_scan.RULES):
        pattern = re.compile(f"(?:{rule.head.decode()})((?:{rule.tail.decode()})*)", rule.flags | re.ASCII)
        found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if len(m[m.lastindex]) >= rule.least]
    return sorted(found)


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.Scanner(secret_scan.RULES)


def test_spans_equal_regex(scanner):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(0, 40))) for _ in range(3000)] + ["", None, "token=" + " " * 3000, "f" * 5000, "token =" + " " * 700 + "x" * 12]
    got = [tuple(r) for r in scanner.spans(*arrays.text_bytes(pa.array(texts, pa.string()))).tolist()]
    want = [(row, *span) for row, text in enumerate(texts) for span in by_regex(text or "")]
    assert got == want and len({k for _, _, k, _ in want}) >= 7


def test_named_value_needs_twelve_characters(scanner):
    """A short value still uses up what it covers."""
    texts = ["token=abcdefghijk", "token=abcdefghijkl", "token=password: abcdefghijklmnop", "TOKEN : 'abcdefghijkl'"]
    assert scanner.spans(*arrays.text_bytes(pa.array(texts))).tolist() == [[1, 0, 0, 18], [3, 0, 0, 21]]


@pytest.mark.parametrize("pattern", [rb"a(b|cd)*e?", rb"[a-c]{2,3}d|x+", rb"(ab?){2}c{2,}", rb"\x61[^a]\."])
def test_automaton_matches_like_regex(pattern):
    rng = random.Random(1)
    one, everywhere = Automaton([(pattern, 0)], anywhere=False), Automaton([(pattern, 0)], anywhere=True)
    for _ in range(300):
        text = bytes(rng.choices(b"aabbccdex.", k=12))
        ends = [e for e in range(13) if re.fullmatch(pattern, text[:e])]
        assert one.longest(text, 0)[0] == max([e for e in ends if e], default=0)
        hits = (everywhere.fits != 0)[everywhere.states(np.frombuffer(text, np.uint8))]
        assert hits.tolist() == [any(re.fullmatch(pattern, text[s : e + 1]) for s in range(e + 1)) for e in range(12)]


def test_rows_of_a_table(spark):
    rows = [(1, "key AKIAABCDEFGHIJKLMN", "x"), (2, None, "y"), (None, "", "z"), (2, "é token=0123456789abcdef", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in secret_scan.find_secrets(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, [("access", 4, 22)]), (2, []), (None, []), (2, [("assign", 2, 24), ("hex", 8, 24)])], key=str)
    assert secret_scan.find_secrets(docs.limit(0)).collect() == []
