"""URL filtering by rules and by the reputation of hosts.

A host with few labelled pages says little by itself.  So its share of blocked
pages is shrunk towards that of its registered domain, which is shrunk towards that
of its suffix, by beta-binomial priors whose strength is estimated from the data.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOUND_DEVIATIONS = 1.64  # how far below the mean the lower bound lies
BLOCK_SHARE = 0.5  # a host is blocked when at least this share of its pages is surely bad


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    known = F.coalesce(rest, F.lit("")) != ""
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/`` -> verdict) that fits a host, its parents and the start of a path."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of bad pages of each host of ``pages`` (host, bad boolean or null for unlabelled).

    Returns ``host, labelled, bad_share, bad_share_low``.  Hosts without labelled pages
    have the share of their registered domain, or of their suffix.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("k"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("dn"), F.sum("k").alias("dk"))
    suffixes = domains.groupBy("suffix").agg(F.sum("dn").alias("sn"), F.sum("dk").alias("sk"))
    total = suffixes.agg(F.sum("sn").alias("tn"), F.sum("sk").alias("tk"))

    # Strength of the priors by moments: how much the shares of hosts differ beyond chance.
    share = F.col("tk") / F.greatest("tn", F.lit(1))
    spread = hosts.where("n > 0").crossJoin(F.broadcast(total)).agg(
        F.max(share).alias("mean"), (F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - share, 2)) / F.sum("n")).alias("var"), F.avg("n").alias("size")
    )
    m, v, size = F.coalesce("mean", F.lit(0.5)), F.coalesce("var", F.lit(0.0)), F.coalesce("size", F.lit(1.0))
    beyond = F.greatest(v - m * (1 - m) / size, F.lit(1e-6))
    prior = spread.select(m.alias("mean"), F.least(F.greatest(m * (1 - m) / beyond - 1, F.lit(1.0)), F.lit(100.0)).alias("strength"))

    suffixes = suffixes.crossJoin(F.broadcast(prior)).select("suffix", "strength", ((F.col("sk") + F.col("strength") * F.col("mean")) / (F.col("sn") + F.col("strength"))).alias("s_share"))
    domains = domains.join(suffixes, "suffix").select("domain", "strength", ((F.col("dk") + F.col("strength") * F.col("s_share")) / (F.col("dn") + F.col("strength"))).alias("d_share"))
    a = F.col("k") + F.col("strength") * F.col("d_share")
    all_ = F.col("n") + F.col("strength")
    mean = a / all_
    low = mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (all_ + 1))
    return hosts.join(domains, "domain").select("host", F.col("n").alias("labelled"), mean.alias("bad_share"), F.greatest(low, F.lit(0.0)).alias("bad_share_low"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url): by the longest rule that fits, else by the reputation of its host.

    Hosts get their reputation from the column ``bad`` of ``pages`` (boolean, null for unlabelled pages).  Without
    that column the rules label the pages: one that a rule blocks counts as bad, any other as good.  Returns ``page_id, host, path, rule, verdict, bad_share, bad_share_low``, one row per
    input row.  Null urls and those without ``://`` have an empty host and path and are
    judged by the share of all pages without a host.  An empty table gives an empty result.
    """
    host, path = url_parts(F.col("url").cast("string"))
    labelled = "bad" in pages.columns
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), *["bad"] * labelled)
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = judged.withColumn("ruled", verdicts[F.col("rule")])
    bad = F.col("bad") if labelled else F.coalesce("ruled", F.lit("allow")) == "block"
    known = host_reputation(judged.select("host", bad.alias("bad")))
    judged = judged.join(known, "host", "left")
    own = F.when(F.col("bad_share_low") >= BLOCK_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "bad_share", "bad_share_low")
