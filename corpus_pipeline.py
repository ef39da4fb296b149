"""From raw documents to training tokens, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns what it keeps of `docs`, with the same
columns; the last one returns token ids. `run` writes each stage's result as
Parquet before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import byte_pairs, jaccard, jobs, language, mixing, repeats
from encore.sources.workspace import shared_dir

#: How far from chance among the languages (0) to certainty (1) the mean probability of a text in one of them is at least.
LEAST_CERTAINTY = 0.33


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null and empty texts among them, and those that look like no language."""
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    network = jobs.language_network(docs)
    chance = 1 / len(network.labels) if network else 1
    named = language.identify(rows, network, id_col="row", keep_text=True)
    sure = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= chance + LEAST_CERTAINTY * (1 - chance))
    return named.where(sure).select("row.*", "text").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Null and texts without words are like no other. Of rows with equal id and text one stays.
    """
    # An id can have several texts or be missing, so the text's hash is part of the key; missing ids come last.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    copies = jaccard.link_similar(rows, id_col="key", n=5, percent=80).where("key != component_id").select("key").distinct()
    return rows.drop("text").join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur again, with characters that a cut has split.

    Texts that this empties go; those that were empty or null before stay, as empty ones.
    """
    cut = repeats.remove_repeats(docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text"), id_col="row")
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("�"), F.lit("")))
    left = cut.where("n_removed = 0 or n_removed < n_bytes").select("row.*", text.alias("text"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its share of the mix; those without words go."""
    mixed = mixing.mix_sources(docs, jobs.MIX_WEIGHTS)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    copies = (mixed.groupBy(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"))
              .agg(F.max(times).alias("times")).where("times > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    return (rows.join(copies, F.col("row_id").eqNullSafe(F.col("taken_id")) & (F.col("row_hash") == F.col("taken_hash")))
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; an empty text has none."""
    return byte_pairs.encode(docs, jobs.ranks_file())


STAGES = [
    ("identify languages", identify_languages),
    ("keep one of similar documents", keep_one_of_similar),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; results stay in the shared checkpoint folder."""
    out, docs = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}", spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
