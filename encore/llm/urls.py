"""Filter URLs by fixed rules and by associations between URL tokens and bad pages.

Frequent pattern growth finds token combinations that go with one verdict in
labelled URLs. Rules with enough support and confidence are stored by their
rarest tokens, so a URL meets only the rules that its own tokens name.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.joins import broadcast_if_small

VERDICTS = ("allow", "block")
#: Up to so many judged sets of tokens are sent to every task.
JUDGED_SETS = 200_000


def host_of(url: Column) -> Column:
    """From the first `://` to the next `/`, `?`, `#` or end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Scheme, host with all its parent domains, words of path and query, and the names in the query together; numbers are left out."""
    host, rest = host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.transform(F.filter(F.split(F.lower(rest), "[^a-z]+"), lambda w: w != ""), lambda w: F.concat(F.lit("word:"), w))
    query = F.concat(F.lit("query:"), F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "=[^&]*", ""))
    scheme = F.concat(F.lit("scheme:"), F.lower(F.substring_index(url, "://", 1)))
    return F.array_distinct(F.concat(F.array(scheme, query), domains, words))


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest fitting rule, else null. `example.net/en/` fits that host, its subdomains and paths below /en/."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, below = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + below))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def token_groups(baskets: DataFrame, least: float) -> DataFrame:
    """(name, times, tokens) from rows (tokens): tokens in at least `least` rows, those that occur in the same rows together."""
    alike = baskets.groupBy("tokens").agg(F.count(F.lit(1)).alias("rows"))
    seen = (alike.select(F.explode("tokens").alias("token"), "rows", F.xxhash64("tokens").alias("basket")).groupBy("token")
            .agg(F.sum("rows").alias("times"), F.bit_xor("basket").alias("where")).where(F.col("times") >= least))
    return seen.groupBy("times", "where").agg(F.min("token").alias("name"), F.collect_list("token").alias("tokens")).drop("where")


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.5, min_rows: int = 20) -> DataFrame:
    """(groups, verdict, confidence) from rows (url, bad): a URL with a token of each group, rarest group first, has this verdict.

    Patterns in less than `min_support` of the rows or fewer than `min_rows`, and rules
    below `min_confidence`, are pruned. No labelled rows give no rules. The patterns of
    a URL double with each item, so tokens that always occur together are one item:
    any choice of them would give the same rule.
    """
    outcome = F.concat(F.lit("verdict:"), F.when(F.col("bad"), VERDICTS[1]).otherwise(VERDICTS[0]))
    baskets = labelled.where("url is not null and bad is not null").select(
        F.monotonically_increasing_id().alias("basket"), url_tokens(F.col("url")).alias("tokens"), outcome.alias("outcome")).checkpoint()
    n = max(1, baskets.count())
    min_support = min(1.0, max(min_support, min_rows / n))
    groups = token_groups(baskets, min_support * n).checkpoint()
    items = (baskets.select("basket", "outcome", F.explode("tokens").alias("token"))
             .join(broadcast_if_small(groups.select("name", F.explode("tokens").alias("token"))), "token", "left")
             .groupBy("basket").agg(F.concat(F.collect_set("name"), F.array(F.first("outcome"))).alias("items")))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    return (rules.where(F.startswith(F.element_at("consequent", 1), F.lit("verdict:")))
            .select(F.array_sort("antecedent").alias("pattern"), F.substring_index(F.element_at("consequent", 1), ":", -1).alias("verdict"), "confidence")
            .withColumn("name", F.explode("pattern")).join(broadcast_if_small(groups), "name")
            .groupBy("pattern", "verdict", "confidence").agg(F.sort_array(F.collect_list(F.struct("times", "tokens"))).alias("groups"))
            .select(F.col("groups.tokens").alias("groups"), "verdict", "confidence"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
               min_support: float = 0.002, min_confidence: float = 0.5) -> DataFrame:
    """(id_col, host, path, rule, verdict, confidence) for each row of `pages`.

    `rules` are (verdict, host/path) pairs, and the longest that fits decides. Other
    URLs take the verdict of the mined rule with the highest confidence among those
    whose tokens they all have; ties go to more tokens, then to "allow". A URL that no
    rule fits is allowed, as is a null one.
    """
    mined = mine_rules(labelled, min_support, min_confidence).checkpoint()
    by_token = mined.select(F.explode(F.element_at("groups", 1)).alias("token"), "groups", "verdict", "confidence")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rows = rows.withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", F.when(F.col("fixed").isNull(), url_tokens(F.col("url"))))
    # URLs with the same tokens meet the same rules, so each set of tokens is judged once.
    hits = (rows.where("tokens is not null").select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
            .join(broadcast_if_small(by_token), "token").where(F.forall("groups", lambda g: F.arrays_overlap(g, F.col("tokens")))))
    had = F.size(F.array_intersect("tokens", F.flatten("groups")))
    best = F.max(F.struct("confidence", had.alias("had"), (F.col("verdict") == VERDICTS[0]).alias("allow"), "verdict"))
    learned = hits.groupBy("tokens").agg(best.alias("best")).checkpoint()
    return rows.join(broadcast_if_small(learned, JUDGED_SETS), "tokens", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "best.verdict", F.lit(VERDICTS[0])).alias("verdict"), "best.confidence")
