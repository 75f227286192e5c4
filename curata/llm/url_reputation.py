"""URL filtering: explicit rules first, then the reputation of a page's host.

Pages that a rule decides are labelled outcomes. A host's share of blocked pages
is estimated from its own outcomes and, as far as those are few, from its
registered domain's, then its suffix's: each level is the beta prior of the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.hot_keys import with_values
from curata.llm.stored import stored
from curata.sources.tables import read_table

# Host and path, and what to do with pages there. A rule covers its host's subdomains; the longest one that fits wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Public suffixes of two labels; of other hosts the last label is the suffix.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
BLOCKED_SHARE = 0.5  # a host is blocked if its share of blocked pages is surely above
DEVIATIONS = 2.33  # standard deviations that the bound lies below the estimate: 99 % of a normal distribution
STRENGTHS = (0.5, 1000.0)  # least and greatest weight of a prior, in pages


def lowered(text: Column) -> Column:
    """`text` with only A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty if the URL is NULL or has no `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return lowered(part(1)), part(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of `rules` that fits, or NULL. Made for a short list: each rule is one more condition."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _judged(groups: DataFrame) -> DataFrame:
    """Add share, weight and bound to `groups` (n, blocked; prior, certainty: the parent's share and weight).

    How far groups scatter around their priors says how many pages a prior is
    worth (method of moments); it is never worth more than what the parent knows.
    """
    groups = stored(groups, "groups")
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum((F.col("blocked") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * chance)
    overlap, most = groups.agg(excess, F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    likeness = round(overlap / most, 9) if most else 0.0
    least, greatest = STRENGTHS
    strength = greatest if likeness <= 0 else min(max(1 / likeness - 1, least), greatest)
    worth = 1 / (1 / F.lit(strength) + 1 / F.col("certainty"))
    weight = worth + F.col("n")
    share = (worth * F.col("prior") + F.col("blocked")) / weight
    bound = share - DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1))
    return groups.withColumns({"share": share, "weight": weight, "bound": bound}).drop("prior", "certainty")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Estimate every host's share of blocked pages from `outcomes` (host, blocked: NULL where unknown).

    Returns host, size (its rows), n (its known outcomes), share (posterior mean) and
    bound, which the share exceeds almost surely. Hosts without known outcomes get
    what their domain or suffix suggests. Rows without a host are left out; an empty
    one counts as a host of its own.
    """
    suffix = F.regexp_extract("host", r"(?:^|\.)((?:%s)|[^.]*)$" % "|".join(LONG_SUFFIXES).replace(".", r"\."), 1)
    label = F.substring_index(F.expr("substring(host, 1, greatest(length(host) - length(suffix) - 1, 0))"), ".", -1)
    sums = [F.sum(c).alias(c) for c in ("pages", "n", "blocked")]
    hosts = outcomes.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("pages"), F.count("blocked").alias("n"), F.count_if("blocked").alias("blocked"))
    hosts = stored(hosts.withColumn("suffix", suffix).withColumn("domain", F.concat_ws(".", label, "suffix")), "hosts")
    domains = stored(hosts.groupBy("suffix", "domain").agg(F.count("*").alias("hosts"), *sums), "domains")
    suffixes = domains.groupBy("suffix").agg(F.count("*").alias("domains"), F.sum("hosts").alias("hosts"), *sums)
    known, blocked, n_hosts, n_domains = (x or 0 for x in suffixes.agg(*[F.sum(c) for c in ("n", "blocked", "hosts", "domains")]).first())

    prior = lambda parents, key, size: parents.select(key, F.col(size).alias("size"), F.col("share").alias("prior"), F.col("weight").alias("certainty"))
    suffixes = _judged(suffixes.withColumns({"prior": F.lit((blocked + 1) / (known + 2)), "certainty": F.lit(known + 2)}))
    domains = _judged(with_values(domains, prior(suffixes, "suffix", "domains"), "suffix", n_domains))
    hosts = _judged(with_values(hosts, prior(domains, "domain", "hosts"), "domain", n_hosts))
    return hosts.select("host", F.col("pages").alias("size"), "n", "share", "bound")


def with_verdicts(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and bound to the columns of `pages`, judging each by its url.

    Where no rule fits, rule and bound tell why: rule is NULL, and the page is
    blocked if its host's bound is above BLOCKED_SHARE. A url that is NULL or has no
    `://` has an empty host and path, and is judged with all others of that kind.
    Columns of `pages` with one of these names are replaced; repeated rows stay, and
    an empty table gives an empty one.
    """
    host, path = host_and_path(F.col("url"))
    new = {"host", "path", "rule", "verdict", "bound"}
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in new]).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda found, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(found), rules, F.lit(None).cast("string"))
    rows = stored(rows.withColumn("verdict", verdict), "pages")
    reputation = host_reputation(rows.select("host", (F.col("verdict") == "block").alias("blocked"))).select("host", "size", "bound")
    open_ = with_values(rows.where("rule IS NULL"), reputation, "host", rows.count())
    open_ = open_.withColumn("verdict", F.when(F.col("bound") > BLOCKED_SHARE, "block").otherwise("allow"))
    columns = ["row.*", "host", "path", "rule", "verdict", "bound"]
    return rows.where("rule IS NOT NULL").withColumn("bound", F.lit(None).cast("double")).select(columns).union(open_.select(columns))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return with_verdicts(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES).drop("url")
