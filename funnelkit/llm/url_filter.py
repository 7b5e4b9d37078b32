"""URL filters: a list of rules first, and mined combinations of url tokens for the rest.

Listed rules name a host and a path prefix; a rule fits its host and all
subdomains, and the longest that fits decides.

The method for all other urls learns from labelled urls. FP-growth finds sets of
tokens (host labels, path parts) that occur together with a bad label; a set
becomes a rule when it is frequent enough (``MIN_SUPPORT`` of all labelled urls)
and almost always bad (``MIN_CONFIDENCE``). A longer set is pruned when a shorter
one inside it is already a rule. An inverted index lists each rule under its
rarest token, so a url is compared only with rules that share that token. A url
with any matching rule is blocked.

Sets may have any length. So that a long path shared by many urls does not give every
combination of its parts, tokens that always occur together are mined as one: the first
of them stands for all, and when it is a rule alone, so is each of the others.

Rules for unusual input: host and path of a null url, or one without ``://``, are
empty and no listed rule fits; its verdict is allow. Equal urls get equal
verdicts; repeated rows each get a row. Without labelled urls there are no mined
rules. Other columns are not read.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize
from funnelkit.llm.main_text import host_of

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.0005
MIN_CONFIDENCE = 0.8
BAD = "label=bad"


def path_of(url: Column) -> Column:
    """The path of a url, up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """The distinct tokens of a url: labels of its host, parts of its path, and neither scheme nor query."""
    host = F.transform(F.split(host_of(url), r"\."), lambda t: F.concat(F.lit("host="), t))
    path = F.transform(F.split(path_of(url), r"[/.]"), lambda t: F.concat(F.lit("path="), t))
    return F.array_distinct(F.filter(F.concat(host, path), lambda t: F.length(t) > 5))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rule_tokens, support, confidence`` of the token sets that tell bad urls, from ``url, bad``."""
    known = labelled.where("url is not null and bad is not null")
    rows = materialize(known.select(F.monotonically_increasing_id().alias("row"), "bad", tokens(F.col("url")).alias("tokens")), "url_baskets")
    total = max(1, rows.count())
    # Sets below the support cannot be rules; at least three urls must agree.
    support = max(min_support, min(1.0, 3 / total))
    single = rows.select("row", "bad", F.explode("tokens").alias("token"))
    places = single.groupBy("token").agg(F.count("*").alias("urls"), F.bit_xor(F.xxhash64("row")).alias("where"))
    together = materialize(
        places.where(F.col("urls") >= support * total).groupBy("urls", "where").agg(F.array_sort(F.collect_list("token")).alias("same")), "url_tokens"
    )
    used = single.join(together.select(F.col("same")[0].alias("token")), "token")
    baskets = used.groupBy("row", "bad").agg(F.collect_list("token").alias("items")).select(
        F.when(F.col("bad"), F.array_append("items", BAD)).otherwise(F.col("items")).alias("items")
    )
    # The support is a share of the urls that are left, so that it stays the same number of urls.
    left = max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support * total / left), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.array_sort("antecedent").alias("rule_tokens"), "support", "confidence")
    same = rules.where(F.size("rule_tokens") == 1).join(together, F.col("rule_tokens")[0] == F.col("same")[0])
    others = same.select(F.explode(F.slice("same", 2, 2**31 - 1)).alias("token"), "support", "confidence")
    found = materialize(rules.unionByName(others.select(F.array("token").alias("rule_tokens"), "support", "confidence")), "url_rules")
    # Drop a rule when a part of its tokens is a rule already.
    shorter = found.select(F.col("rule_tokens").alias("short"), F.col("rule_tokens")[0].alias("token"))
    inside = found.select("rule_tokens", F.explode("rule_tokens").alias("token")).join(shorter, "token")
    longer = inside.where((F.size("short") < F.size("rule_tokens")) & (F.size(F.array_except("short", "rule_tokens")) == 0))
    return found.join(longer.select("rule_tokens").distinct(), "rule_tokens", "left_anti")


def _index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """``token, rule_tokens``: each rule under the one of its tokens that fewest urls have."""
    single = rules.select("rule_tokens", F.explode("rule_tokens").alias("token"))
    counts = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    known = single.join(counts, "token")
    return known.groupBy("rule_tokens").agg(F.min(F.struct("count", "token"))["token"].alias("token"))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule of ``(host, path, verdict)`` as text, and its verdict; null if none fits."""
    text = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule_verdict)).otherwise(verdict)
    return text, verdict


def judge_urls(
    pages: DataFrame, listed: list[tuple[str, str, str]], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``id_col, host, path, rule, verdict, mined_rule`` of every row."""
    url = F.col("url")
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    urls = read.where("url is not null").select("url").distinct().withColumn("tokens", tokens(url))
    index = materialize(_index(mine_rules(labelled), urls), "url_rule_index")
    near = urls.withColumn("token", F.explode("tokens")).join(index, "token")
    hits = near.where(F.size(F.array_except("rule_tokens", "tokens")) == 0).groupBy("url").agg(
        F.min(F.array_join("rule_tokens", " ")).alias("mined_rule")
    )
    rule, verdict = listed_rule(F.col("host"), F.col("path"), listed)
    return (
        read.join(hits, "url", "left")
        .withColumns({"host": host_of(url), "path": path_of(url)})
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            rule.alias("rule"),
            F.coalesce(verdict, F.when(F.col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"),
            "mined_rule",
        )
    )
