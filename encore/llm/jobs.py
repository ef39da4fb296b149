"""Jobs of this package: each reads its tables, applies one operator and reports per row what came out."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import byte_pairs, chat, jaccard, language, manifest, mixing, quality, repeats, resampling, secret_scan, toxicity, urls, vectors

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
MIX_WEIGHTS = [3.0, 1.0, 2.0]


def ranks_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the number of ids and both digests."""
    return token_digests(_documents(spark, sf_dir), ranks_file())


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ids as little-endian unsigned 32-bit integers."""
    content = byte_pairs.shared_ranks(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_pairs.encode_batches(batches, content.value):
            lists = batch.column("ids")
            ids, ends = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            decoded = byte_pairs.vocabulary(content.value).decode(lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array([hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                 pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(_documents(spark, sf_dir))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL. A page is a bad example if the document that its URL numbers is labelled low in quality or toxic."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(urls.path_of(F.col("url")), r"(\d{1,18})[^/\d]*/?$", 1)
    labelled = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id")
    return urls.judge_urls(pages, URL_RULES, labelled)


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others."""
    return vectors.search(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(_documents(spark, sf_dir), MIX_WEIGHTS).drop("text_hash")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation say, read back from their texts and loss masks."""
    examples = chat.format_chats(turns).withColumn("loss", chat.loss_text(F.col("text"), F.col("loss_start"), F.col("loss_length")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda e: e.loss), "").alias("loss"))
    shown = F.array_join(F.transform(chat.read_turns(F.col("text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size(chat.read_turns(F.col("text"))).cast("long").alias("n_turns"), F.sha2(shown, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut every stretch of 200 bytes that occurs more than once, and return what is left as a digest."""
    cut = repeats.remove_repeats(_documents(spark, sf_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 % alike."""
    return jaccard.link_similar(_documents(spark, sf_dir), n=3, percent=90)


def _fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three folds in four."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.fit(toxicity.labelled_sample(docs, labels.where(_fold(4) != 2)))
    return toxicity.score(docs, weights).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_network(docs: DataFrame) -> language.Network | None:
    """A network that has learned from four folds in five of the documents."""
    return language.fit(docs.where(_fold(5) != 0))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang")
    return language.identify(docs, language_network(docs)).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: how many of the three general kinds there are, and where all of them stand."""
    found = secret_scan.find_secrets(_documents(spark, sf_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))
    general = [r.kind for r in secret_scan.RULES[:3]]
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in general],
                        F.sha2(listed(of(*general)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def verify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of all documents, and whether it notices that half of them have lost their line breaks."""
    docs = _documents(spark, sf_dir)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, manifest.leaf_hash([*fields, F.replace("text", F.lit("\n"), F.lit(""))]))
    proofs = manifest.build_manifest(docs.select("source", F.col("doc_id").alias("id"), manifest.leaf_hash([*fields, F.col("text")]).alias("leaf"), changed.alias("claimed")))
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
