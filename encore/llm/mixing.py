"""Mix sources to target weights: blocks of equal word count, apportioned by highest quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.joins import broadcast_if_small

BLOCK_WORDS = 32
#: Words in one shard of a source; a window orders the documents of one shard.
SHARD_WORDS = 1_000_000
BEFORE = (Window.unboundedPreceding, -1)


def apportion(rows: DataFrame, group: list[str], weight: str, seats: str, to: str) -> DataFrame:
    """Add `to`: the Sainte-Laguë share of each row in its group's `seats`, by `weight`.

    Seat k of a row has the quotient weight / (2k - 1), and the highest
    quotients win. A fair share of f seats can shift by f * rows / seats at most,
    so only the seats around it are compared. These are about four per row.
    """
    whole = Window.partitionBy(*group)
    n = F.count(F.lit(1)).over(whole)
    fair = F.col(seats) * F.col(weight) / F.sum(weight).over(whole)
    room = F.col("_fair") * F.col("_n") / F.greatest(F.col(seats), F.lit(1)) + 1
    bounds = (rows.withColumns({"_n": n, "_fair": F.coalesce(F.when(F.sum(weight).over(whole) > 0, fair), F.lit(0.0))})
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_fair") - room)))
              .withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
              .withColumn("_row", F.row_number().over(whole.orderBy(F.col(weight).desc(), F.xxhash64(*rows.columns)))))
    rivals = bounds.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.ceil(F.col("_fair") + room) + 1)))
    order = whole.orderBy((F.col(weight) / (2 * F.col("_seat") - 1)).desc(), "_row", "_seat")
    won = F.row_number().over(order) <= F.col("_left")
    return (rivals.withColumn("_won", won.cast("long"))
            .groupBy(*rows.columns, "_row", "_sure").agg(F.sum("_won").alias("_won"))
            .withColumn(to, F.when(F.col(weight) > 0, F.col("_sure") + F.col("_won")).otherwise(0)).drop("_row", "_sure", "_won"))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add `target` to (source, source_size): words by weight, at most `most` times the source's size.

    `weights` repeat over the sources in code point order, null last. What a
    full source leaves goes to the others by weight: all get the same level per
    weight, the highest that any split into full and open sources gives.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    full = most * F.col("source_size")
    by_fill = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source"))
    taken = F.coalesce(F.sum(full).over(by_fill.rowsBetween(*BEFORE)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - taken) / open_weight
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(full, F.max("level").over(everything) * F.col("weight"))).drop("weight", "level"))


def _overlap(low: Column, high: Column) -> Column:
    """Words of a document between two places of its shard."""
    return F.greatest(F.lit(0), F.least(F.col("end"), high) - F.greatest(F.col("end") - F.col("size"), low))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix of `share` times all words takes.

    Returns id_col, text_hash, size, source_size, target and taken, one row per row
    of `docs`. Sources are cut into shards of seeded order, and shards into blocks. Each
    source and then each shard gets a whole number of blocks. A shard gives
    whole passes and then a run of blocks from a seeded start. A null text has
    no words; a null source is a source.
    """
    words = F.size(F.array_remove(F.split(F.translate(F.coalesce(text_col, F.lit("")), "\t\n\x0b\f\r", "     "), " "), ""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.cast("long").alias("size"), F.xxhash64(text_col).alias("text_hash")).checkpoint()
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    seats = sources.withColumn("all_blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long"))
    sources = (apportion(seats, [], "target", "all_blocks", "source_blocks").drop("all_blocks")
               .withColumn("shards", F.ceil((F.col("source_size") + 1) / SHARD_WORDS)).checkpoint())
    sources = sources.withColumnRenamed("source", "name")

    draw = F.xxhash64(F.lit(seed), "id", "text_hash")
    placed = rows.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("shard", F.pmod(draw, "shards"))
    key = ["source", "shard"]
    shards = placed.groupBy(*key).agg(F.sum("size").cast("double").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    quotas = apportion(shards, ["source"], "shard_size", "source_blocks", "blocks").select(
        F.col("source").alias("name"), F.col("shard").alias("part"), F.col("shard_size").cast("long").alias("shard_size"), "blocks")

    in_order = Window.partitionBy(*key).orderBy(F.xxhash64(F.lit(seed + 1), "id", "text_hash"), "id", "size")
    words_due = F.least(F.col("blocks") * BLOCK_WORDS, (most * F.col("shard_size")).cast("long"))
    length = F.greatest("shard_size", F.lit(1))
    passes = F.floor(F.col("due") / length)
    start = F.pmod(F.xxhash64(F.lit(seed), "name", "part") * 1, F.ceil(length / BLOCK_WORDS)) * BLOCK_WORDS
    stop = F.col("start") + F.col("due") - F.col("passes") * length
    return (placed.withColumn("end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .join(broadcast_if_small(quotas), F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))
            .withColumn("due", words_due).withColumn("passes", passes).withColumn("start", start)
            .select(F.col("id").alias(id_col), "text_hash", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + _overlap(F.col("start"), F.least(stop, length)) + _overlap(F.lit(0), stop - length)).cast("long").alias("taken")))
