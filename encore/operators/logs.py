"""Row families lifted out of the action log's string map.

The action log is the largest input; every extractor here is a filter plus a
projection, so each runs as one scan stage and, when aggregated, uses a
partial (map-side) aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.parse import decimal_int, has_prop, prop

# Card sources of the creator-recommendation module.
CARD_RESOURCES = ["rcmmd_user", "singer", "taste", "acquaintance", "publisher"]
# Targets of a creator card besides the card sources themselves.
CARD_TARGETS = ["not_interested", "user_card", "userphoto", "follow"]
# Pages whose view time counts as feed dwell time.
DWELL_PAGES = ["NMFriendsViewController", "tracktimeline"]
# Post actions that mark an exposure as a success for the post ranker.
POSITIVE_ACTIONS = ["intoPersonalPage", "follow", "comment"]


def follow_page_impressions(action_log: DataFrame) -> DataFrame:
    """Accounts shown on the follow-recommendation page, one row per log row:
    (userid, friendid, alg, type, ds)."""
    return action_log.where(
        (F.col("action") == "impress") & (prop("page") == "addfollow")
    ).select(
        "userid",
        decimal_int(prop("resourceid")).alias("friendid"),
        prop("alg").alias("alg"),
        prop("type").alias("type"),
        "ds",
    ).where(F.col("friendid").isNotNull())


def avatar_rows(action_log: DataFrame, need_alg: bool = True) -> DataFrame:
    """Feed avatar impressions and clicks: target userphoto on the post feed,
    with an is_update key (and an alg key when asked), a user and a numeric
    shown account."""
    cond = (
        (prop("target") == "userphoto")
        & (prop("page") == "eventpage")
        & has_prop("is_update")
        & F.col("userid").isNotNull()
    )
    if need_alg:
        cond = cond & has_prop("alg")
    return action_log.where(cond).select(
        "userid",
        decimal_int(prop("id")).alias("friendid"),
        prop("alg").alias("alg"),
        "action",
        "logtime",
        "ds",
    ).where(F.col("friendid").isNotNull())


def pair_click_counts(action_log: DataFrame) -> DataFrame:
    """Daily avatar impressions and clicks per (userid, friendid, alg, ds)."""
    return avatar_rows(action_log).groupBy("userid", "friendid", "alg", "ds").agg(
        F.count_if(F.col("action") == "impress").alias("impress"),
        F.count_if(F.col("action") == "click").alias("click"),
    )


def card_feedback(action_log: DataFrame) -> DataFrame:
    """Daily reactions to creator cards per (userid, puid, ds): dislike,
    impress, click_photo, follow. puid stays text as logged."""
    target, resource = prop("target"), prop("resource")
    rows = action_log.where(
        (prop("page") == "eventpage")
        & F.col("action").isin("impress", "click")
        & target.isin(CARD_RESOURCES + CARD_TARGETS)
        & F.col("userid").isNotNull()
    ).select(
        "userid",
        "ds",
        "action",
        target.alias("target"),
        resource.alias("resource"),
        prop("targetid").alias("targetid"),
        prop("type").alias("type"),
        F.when(target == "follow", prop("resourceid")).otherwise(prop("targetid")).alias("puid"),
    ).where(F.col("puid").isNotNull() & (F.col("puid") != "module"))
    click, impress = F.col("action") == "click", F.col("action") == "impress"
    return rows.groupBy("userid", "puid", "ds").agg(
        F.count_if(click & (F.col("target") == "not_interested") & (F.col("resource") == "rcmmd_user")).alias("dislike"),
        F.count_if(impress & (F.col("target") == "user_card") & F.col("resource").isin(CARD_RESOURCES)).alias("impress"),
        F.count_if(click & (F.col("target") == "userphoto") & F.col("resource").isin(CARD_RESOURCES)).alias("click_photo"),
        F.count_if(
            click & (F.col("target") == "follow") & (F.col("targetid") == "button")
            & (F.col("resource") == "user_card") & F.col("type").isin(CARD_RESOURCES)
        ).alias("follow"),
    )


def daily_dwell(action_log: DataFrame, pages=DWELL_PAGES, max_seconds: int = 18000) -> DataFrame:
    """Seconds per (userid, ds) on the given pages, from page-view end rows
    whose time is a whole number of seconds in [0, max_seconds]."""
    secs = decimal_int(prop("time"))
    return action_log.where(
        (F.col("action") == "view")
        & (prop("type") == "end")
        & prop("id").isin(list(pages))
        & F.col("userid").isNotNull()
    ).select("userid", "ds", secs.alias("secs")).where(
        F.col("secs").between(0, max_seconds)
    ).groupBy("userid", "ds").agg(F.sum("secs").cast("bigint").alias("duration"))


def positive_post_actions(action_log: DataFrame, actions=POSITIVE_ACTIONS) -> DataFrame:
    """Distinct (userid, eventid, ds) where the user went to the creator's
    page, followed or commented from a post."""
    return action_log.where(prop("actionType").isin(list(actions)) & F.col("userid").isNotNull()).select(
        "userid", decimal_int(prop("id")).alias("eventid"), "ds"
    ).where(F.col("eventid").isNotNull()).distinct()


def extract_log_fields(action_log: DataFrame, where: dict[str, str], fields: dict[str, str],
                       actions: list[str] | None = None, keep=("userid", "ds")) -> DataFrame:
    """Rows whose map entries equal the given values (and, optionally, whose
    action is one of `actions`), with chosen map entries lifted to columns:
    fields maps output column -> map key."""
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (prop(k) == v)
    if actions is not None:
        cond = cond & F.col("action").isin(actions)
    return action_log.where(cond).select(*keep, *[prop(k).alias(name) for name, k in fields.items()])
