"""URL filter: fixed rules first, then the reputation of hosts.

A host's rate of bad pages is estimated from labelled pages. Few hosts have many,
so each estimate is drawn towards that of the registered domain, which is drawn
towards that of the suffix, which is drawn towards the overall rate: beta priors
whose weight follows from how much the rates differ between hosts. A host is
blocked only if its rate is high even at the lower end of what the labels allow.
All of it is DataFrame functions.
"""

from __future__ import annotations

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import materialize

# host/path: verdict. A rule holds for its host and all subdomains, where the path starts with the rule's.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
MOST_LABELS = 8  # more than any name in the public suffix list has
MAX_BAD_RATE = 0.5
DEVIATIONS = 1.645  # of the posterior: one-sided 95 percent
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for null and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def suffix_rules() -> pa.Table:
    """The public suffix list: for hosts that end in ``name``, how many labels the suffix has.

    ``*.ck`` makes it one label longer than ``ck``; ``!www.ck`` is an exception to
    that, one label shorter than itself. Names in other scripts come in both spellings.
    """
    text = resources.files(__package__).joinpath("public_suffix_list.dat").read_text(encoding="utf-8")
    rows = []
    for rule in (line.split()[0] for line in text.splitlines() if line.strip() and not line.startswith("//")):
        name = rule.removeprefix("*.").removeprefix("!")
        length = name.count(".") + 1 + rule.startswith("*.") - rule.startswith("!")
        rows += [(spelling, rule.startswith("!"), length) for spelling in {name, name.encode("idna").decode()}]
    names, exceptions, lengths = zip(*rows)
    return pa.table({"name": names, "exception": exceptions, "length": pa.array(lengths, pa.int32())})


def with_domains(hosts: DataFrame) -> DataFrame:
    """Add to each ``host`` (with ``n`` and ``bad``) its registered ``domain`` and the ``suffix`` that is registered under.

    An exception to the list's rules comes first, then the longest rule; without any, the suffix is the last label.
    """
    rules = hosts.sparkSession.createDataFrame(suffix_rules())
    ends = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {MOST_LABELS})), k -> substring_index(host, '.', -k))")
    fits = F.col("length") <= F.size(F.split("host", "[.]"))
    return (
        hosts.withColumn("name", F.explode(ends))
        .join(F.broadcast(rules), "name", "left")
        .groupBy("host", "n", "bad")
        .agg(F.max(F.when(fits, F.struct("exception", "length"))).alias("rule"))
        .withColumn("labels", F.coalesce("rule.length", F.lit(1)))
        .select(
            "host",
            "n",
            "bad",
            F.expr("substring_index(host, '.', -labels - 1)").alias("domain"),
            F.expr("substring_index(host, '.', -labels)").alias("suffix"),
        )
    )


def _prior_weight(groups: DataFrame, rate: float) -> float:
    """How many labelled pages the prior counts for, from the spread of rates between groups.

    By moments: rates that differ no more than chance explains give a heavy prior,
    rates that differ much a light one. Only sums reach the driver.
    """
    sums = groups.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.expr(f"n * pow(bad / n - {rate!r}, 2)"))).first()
    count, total, spread = (float(x or 0) for x in sums)
    chance = rate * (1 - rate)
    if count < 2 or chance == 0:
        return 10.0
    excess = (spread - (count - 1) * chance) / max(total - count, 1.0)
    return min(max(chance / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0


def host_reputations(pages: DataFrame) -> DataFrame:
    """Per ``host``, the mean and the lower bound of its rate of bad pages.

    ``pages`` has a row per page with ``host`` and ``bad``: 1, 0, or null where
    the page has no label. Hosts without labels take the estimate of their domain.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = materialize(with_domains(hosts), "host-labels")
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    rate = (total[1] or 0) / total[0] if total[0] else 0.0

    prior, estimates = F.lit(rate), None
    for level, keys in (("suffix", ["suffix"]), ("domain", ["suffix", "domain"]), ("host", ["suffix", "domain", "host"])):
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        weight = _prior_weight(groups, rate)
        if estimates is not None:
            groups = groups.join(estimates, keys[:-1])
            prior = F.col("mean")
        mean = (F.col("bad") + weight * prior) / (F.col("n") + weight)
        groups = groups.select(*keys, mean.alias("mean"), (F.col("n") + weight).alias("evidence"))
        estimates = groups if level == "host" else groups.drop("evidence")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("evidence") + 1))
    return estimates.select(
        "host", F.col("mean").alias("bad_rate"), (F.col("mean") - DEVIATIONS * deviation).alias("bad_rate_bound")
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for every page: that of the longest fitting rule, else that of its host's reputation.

    ``labels`` has ``page_id`` and ``bad`` (0 or 1), at most one row per page. Pages
    without a host are judged by the overall rate.
    """
    host, path = split_url(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    reputations = host_reputations(placed.join(labels, "page_id", "left"))
    reputations = materialize(reputations, "host-reputations")
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    by_host = F.when(F.col("bad_rate_bound") > MAX_BAD_RATE, "block").otherwise("allow")
    return (
        placed.withColumn("rule", rule)
        .join(reputations, "host", "left")
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_rate", "bad_rate_bound")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page is bad if the document made from it, whose number ends the URL's path,
    is labelled as toxic or of low quality.
    """
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    number = F.regexp_extract(split_url(F.col("url"))[1], r"/(\d{1,18})(?:\.html|/)?$", 1)
    documents = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id"))
    bad = ((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).cast("int")
    return judge_urls(pages, documents.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("page_id", "bad"))
