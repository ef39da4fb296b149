"""Property tests on random small inputs (generated, not real data)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions.lists import pack, unpack
from encore.operators import ranking

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

lists_st = st.dictionaries(st.integers(1, 6), st.lists(st.integers(1, 30), min_size=1, max_size=9, unique=True),
                           min_size=1, max_size=4)


def _frame(spark, lists):
    rows = [(u, i + 1, f) for u, fs in lists.items() for i, f in enumerate(fs)]
    return spark.createDataFrame(rows, "userid long, pos int, friendid long")


@SETTINGS
@given(lists=lists_st, seen=st.sets(st.tuples(st.integers(1, 6), st.integers(1, 30)), max_size=20))
def test_demotion_is_a_permutation_that_moves_only_seen_heads(spark, lists, seen):
    lst = _frame(spark, lists)
    seen_df = spark.createDataFrame(sorted(seen) or [(0, 0)], "userid long, friendid long")
    out = {}
    for r in ranking.demote_seen_head(lst, seen_df).collect():
        out.setdefault(r.userid, {})[r.pos] = r.friendid
    for u, fs in lists.items():
        got = [out[u][p] for p in sorted(out[u])]
        assert sorted(got) == sorted(fs) and sorted(out[u]) == list(range(1, len(fs) + 1))
        moved = [f for i, f in enumerate(fs) if len(fs) >= 3 and i < 2 and (u, f) in seen]
        assert got == [f for f in fs if f not in moved] + moved


@SETTINGS
@given(lists=lists_st, counts=st.dictionaries(st.tuples(st.integers(1, 6), st.integers(1, 30)),
                                               st.tuples(st.integers(0, 20), st.integers(0, 20)), max_size=15))
def test_ctr_rerank_keeps_good_entries_in_score_order(spark, lists, counts):
    lst = _frame(spark, lists)
    rows = [(u, f, i, c) for (u, f), (i, c) in counts.items()] or [(99, 99, 1, 1)]
    cdf = spark.createDataFrame(rows, "userid long, friendid long, impress long, click long")
    got = {}
    for r in ranking.rerank_by_ctr(lst, cdf).collect():
        got.setdefault(r.userid, []).append((r.pos, r.friendid))
    touched = {u for u, _, _, _ in rows}
    for u, fs in lists.items():
        if u not in touched:
            assert u not in got
            continue
        def score(f):
            i, c = counts.get((u, f), (0, 0))
            return c / i if i > 0 else 0.1
        want = [f for _, _, f in sorted((-score(f), p, f) for p, f in enumerate(fs) if score(f) > 0.05)]
        assert [f for _, f in sorted(got.get(u, []))] == want


@SETTINGS
@given(lists=lists_st)
def test_pack_then_unpack_round_trip(spark, lists):
    rows = _frame(spark, lists)
    packed = pack(rows, "userid", "pos", F.col("friendid")).select(
        F.col("userid").cast("string").alias("owner_id"), F.lit("follow_rank").alias("list_kind"), "payload")
    back = unpack(packed, keep=("owner_id",)).select(
        F.col("owner_id").cast("long").alias("userid"), "pos", F.col("item_id").alias("friendid"))
    assert sorted(back.collect()) == sorted(rows.collect())
