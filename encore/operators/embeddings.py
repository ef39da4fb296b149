"""Account vectors from follow sequences, and the nearest accounts by them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import rank_per_user

#: A user's follows are read in parts of so many, so that nobody's whole list is in one row.
PART_FOLLOWS = 1_000
#: Sequences that one task trains on; each further so many get a task of their own.
TASK_SEQUENCES = 200_000
#: Accounts of a block; two blocks are compared in one matrix product.
BLOCK_ACCOUNTS = 2_000


def account_vectors(follows: DataFrame, size: int = 32, window: int = 5, rounds: int = 5, seed: int = 7) -> DataFrame:
    """(userid, vector) for every account in `follows` (userid, seq_pos, friendid).

    Accounts that stand near each other in many users' sequences get similar vectors. No follows give no vectors.
    """
    part = F.floor((F.col("seq_pos") - 1) / PART_FOLLOWS)
    ordered = F.sort_array(F.collect_list(F.struct("seq_pos", F.col("friendid").cast("string").alias("account"))))
    sequences = follows.groupBy("userid", part.alias("part")).agg(ordered.account.alias("accounts")).select("accounts").checkpoint()
    n = sequences.count()
    if not n:
        return follows.select(F.col("friendid").alias("userid"), F.array().cast("array<double>").alias("vector"))
    model = Word2Vec(vectorSize=size, windowSize=window, minCount=0, maxIter=rounds, seed=seed, numPartitions=1 + n // TASK_SEQUENCES,
                     maxSentenceLength=PART_FOLLOWS, inputCol="accounts", outputCol="vector").fit(sequences)
    return model.getVectors().select(F.col("word").cast("bigint").alias("userid"), vector_to_array("vector").alias("vector"))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


def nearest_accounts(vectors: DataFrame, k: int = 20, block: int = BLOCK_ACCOUNTS) -> DataFrame:
    """(userid, pos, friendid, score): each account's `k` others with the highest cosine similarity, ties by id.

    Accounts are dealt over blocks. Every pair of blocks is one matrix product,
    and only the `k` best of a block leave it.
    """
    blocks = 1 + vectors.count() // block
    rows = vectors.withColumn("own", F.pmod(F.xxhash64("userid"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def best(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"userid": [], "friendid": [], "score": []})
        offered = offered.sort_values("userid")
        ids = offered.userid.to_numpy()
        scores = np.clip(_unit(asked.vector) @ _unit(offered.vector).T, -1, 1)
        scores[asked.userid.to_numpy()[:, None] == ids] = -2
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # equal scores stay in the order of ids
        found = pd.DataFrame({"userid": np.repeat(asked.userid.to_numpy(), order.shape[1]), "friendid": ids[order].ravel(),
                              "score": np.take_along_axis(scores, order, 1).ravel()})
        return found[found.score > -2]

    asked = rows.withColumn("other", every).groupBy("own", "other")
    offered = rows.withColumnRenamed("own", "other").withColumn("own", every).groupBy("own", "other")
    pairs = asked.cogroup(offered).applyInPandas(best, "userid long, friendid long, score double")
    return rank_per_user(pairs, [F.col("score").desc(), F.col("friendid")], k=k).select("userid", "pos", "friendid", "score")
