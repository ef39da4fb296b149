"""Readers for text dumps: delimited files, JSON lines and ragged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Headerless delimited text with a declared schema (tab, \\001, '#' or '|'
    separated); a bad field becomes null instead of failing the read."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_json_dump(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines table dump; declare the schema for production reads."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines as a single `value` column."""
    return spark.read.text(path)


def ragged_fields(lines: DataFrame, text: str = "value", sep: str = "\t") -> DataFrame:
    """Split each line into its first field and the 1-based list of the rest."""
    parts = F.split(F.col(text), sep)
    return lines.select(
        parts[0].alias("head"),
        F.posexplode(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))).alias("_p", "field"),
    ).withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")
