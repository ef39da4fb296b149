"""Jobs on a small folder of invented documents: what they report, against plain Python."""

import hashlib
import zlib

import pytest

from encore.llm import jobs

# Invented texts; the keys in them are made up.
DOCS = [(1, "AKIAABCDEFGHIJKLMN\nsecret: 'abcdef012345'", None, "en", 9), (2, "a\nb", "web", None, None), (3, None, "web", "fr", 0), (4, "", "books", "en", 1),
        (5, "é\n\n", "web", "en", 3), (6, "plain", "web", "en", 5), (7, "x\ny", "web", "en", 3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCS, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, source, lang, n_chars) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest_digests(spark, folder):
    leaves = {d[0]: leaf(*d) for d in DOCS}
    web = [leaves[i] for i in (2, 3, 5, 6, 7)]
    pair = [h("".join(web[:3])), h("".join(web[3:]))]
    subroots = {None: leaves[1], "books": leaves[4], "web": h("".join(pair))}
    root = h("".join(subroots.values()))
    rows = {r.doc_id: r for r in jobs.verify_documents(spark, folder).collect()}
    assert {(r.leaf, r.subroot, r.root) for r in rows.values()} == {(leaves[d[0]], subroots[d[2]], root) for d in DOCS}
    assert rows[1].proof_sha256 == h(subroots["books"] + subroots["web"])
    assert rows[5].proof_sha256 == h(web[0] + web[1] + pair[1] + subroots[None] + subroots["books"])
    for doc_id, text, *_ in DOCS:
        cut = zlib.crc32(str(doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert rows[doc_id].verified == (not cut) == (rows[doc_id].folded_root == root)
    assert {r.verified for r in rows.values()} == {True, False}


def test_secret_digests(spark, folder):
    rows = {r.doc_id: r for r in jobs.find_secrets(spark, folder).collect()}
    assert len(rows) == len(DOCS) and (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 1, 0)
    assert rows[1].spans == "access:0:18,assign:19:40" and rows[1].base_sha256 == h(rows[1].spans)
    assert rows[3].spans == "" and rows[3].base_sha256 == h("")
