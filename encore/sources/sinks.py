"""Writers: day-partitioned snapshots, serving text, training exports, models.

Every writer overwrites only what it owns: day-partitioned tables use dynamic
partition overwrite so rewriting one day leaves the other days untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet; with `partition_by`, replace only the partitions present
    in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


#: Writer options by codec. Gzip looks back 32 KB only; Zstandard at this level looks back 4 MB, so it also
#: finds what long lines have in common. Spark reads both by the file name.
TEXT_CODECS = {
    "gzip": {"compression": "gzip"},
    "zstd": {"compression": "org.apache.parquet.hadoop.codec.ZstandardCodec", "parquet.compression.codec.zstd.level": "9"},
}


def write_serving_text(df: DataFrame, key: Column | str, payload: Column | str, path: str,
                       gzip: bool = True, files: int | None = None, codec: str = "gzip") -> None:
    """Key, tab, payload per line. `files` bounds the number of output files
    (a coalesce, not a shuffle). `codec` is one of TEXT_CODECS; with `gzip` false the text is plain."""
    key = F.col(key) if isinstance(key, str) else key
    payload = F.col(payload) if isinstance(payload, str) else payload
    out = df.select(F.concat_ws("\t", key.cast("string"), F.coalesce(payload.cast("string"), F.lit(""))).alias("value"))
    if files is not None:
        out = out.coalesce(files)
    writer = out.write.mode("overwrite")
    if gzip:
        writer = writer.options(**TEXT_CODECS[codec])
    writer.text(path)


def write_tsv(df: DataFrame, cols: list[str], path: str, gzip: bool = False) -> None:
    """Tab-separated text in the given column order; nulls become empty fields
    so no field shifts."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    writer = df.select(line.alias("value")).write.mode("overwrite")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)


def export_training_tsv(df: DataFrame, cols: list[str], label: str, path: str) -> None:
    """Flatten scalars and array/vector columns into one tab-separated matrix
    row per sample, label last."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType.typeName()
        if dtype == "array":
            parts.append(F.array_join(F.transform(F.col(c), lambda x: x.cast("string")), "\t"))
        elif dtype == "vector" or dtype == "udt":
            from pyspark.ml.functions import vector_to_array

            parts.append(F.array_join(F.transform(vector_to_array(F.col(c)), lambda x: x.cast("string")), "\t"))
        else:
            parts.append(F.coalesce(F.col(c).cast("string"), F.lit("0")))
    parts.append(F.col(label).cast("string"))
    df.select(F.concat_ws("\t", *parts).alias("value")).write.mode("overwrite").text(path)


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_pipeline_model(path: str):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)


def _listing(spark: SparkSession, path: str):
    """First file under a path (or the path itself when it is a file), via
    the file-listing reader; None when nothing exists there."""
    from pyspark.errors import AnalysisException

    try:
        row = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
            "path").limit(1).first()
    except AnalysisException:
        return None
    return "" if row is None else row.path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    return _listing(spark, path) is not None


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder (holding files) rather than a single file."""
    first = _listing(spark, path)
    if first is None:
        return False
    return first == "" or first.rstrip("/").split("/")[-1] != path.rstrip("/").split("/")[-1]

def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a frame that several actions will read (a training set, say) to
    shared storage and read it back: later actions start from the files
    instead of recomputing the plan, and a lost executor costs a re-read, not
    a recomputation of the whole lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
