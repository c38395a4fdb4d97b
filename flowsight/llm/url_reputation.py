"""Filtering pages by URL rules and, where no rule fits, by the reputation of their host.

Pages whose outcome is known are counted per host, registered domain and suffix.
A host seen a few times says little by itself, so its share of good pages is
shrunk: the suffix starts from a beta prior around the overall share, the domain
from one around its suffix, the host from one around its domain.  How strong the
priors are is estimated from the counts of the same level (empirical Bayes): the
more alike its members are, the stronger.  A host is blocked only if even the
upper bound of its posterior stays below the share of good pages asked for.

Outcomes come from a table of judged urls (reviewers, a content filter, complaints)
or, without one, from the pages that the rules decide.

Everything runs as DataFrame expressions; the driver sees four numbers a level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.graphs import written
from flowsight.session import table_path

#: (host and path, verdict); a rule fits its host and all subdomains.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
#: Second-level suffixes under which names are registered.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]
LEAST_GOOD, DEVIATIONS = 0.5, 1.645

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, start = text[:text.index("/")], text[text.index("/"):]
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _suffix_labels(host: Column) -> Column:
    """How many labels the suffix has: two for names like co.uk, none for addresses and single labels."""
    labels = F.split(host, r"\.")
    second = F.try_element_at(labels, F.lit(-2)).isin(SECOND_LEVEL) & (F.length(F.element_at(labels, -1)) == 2)
    return (F.when((F.size(labels) < 2) | host.rlike(r"^[0-9.:\[\]]*$"), 0)
            .when((F.size(labels) > 2) & second, 2).otherwise(1))


def _strength(units: DataFrame) -> float:
    """Pseudo-counts of the prior at one level, by moments, from good, n and prior of its units."""
    seen = units.where("n > 0 AND prior > 0 AND prior < 1")
    r = seen.agg(F.count("*").alias("k"), F.sum("n").alias("n"),
                 F.sum(F.expr("n * pow(good / n - prior, 2) / (prior * (1 - prior))")).alias("spread")).first()
    if not r.k or r.n == r.k:
        return 2.0
    alike = min(max((r.spread - r.k) / (r.n - r.k), 1e-3), 0.5)
    return 1 / alike - 1


def _posterior(units: DataFrame) -> DataFrame:
    """Add the posterior mean ``mean`` and the pseudo-counts ``weight`` behind it."""
    strength = _strength(units)
    return (units.withColumn("weight", F.col("n") + strength)
            .withColumn("mean", (F.col("good") + strength * F.col("prior")) / F.col("weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host: host, n, mean and its upper bound.

    ``outcomes`` has a host and ``good``, 1 or 0, or null for pages whose
    outcome isn't known; hosts that have only those are judged by what stands
    above them.  Without any known outcome every host has a mean of one half.
    """
    hosts = written(outcomes.groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n")), "reputation")
    hosts = hosts.withColumn("labels", _suffix_labels(F.col("host"))).withColumns({
        "domain": F.expr("if(labels > 0, substring_index(host, '.', -(labels + 1)), host)"),
        "suffix": F.expr("if(labels > 0, substring_index(host, '.', -labels), '')")})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = suffixes.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    suffixes = _posterior(suffixes.withColumn("prior", F.lit(overall)))
    domains = _posterior(domains.join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    hosts = _posterior(hosts.join(domains.select("domain", F.col("mean").alias("prior")), "domain"))
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return hosts.select("host", "n", "mean", (F.col("mean") + DEVIATIONS * error).alias("upper"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES, outcomes: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): host, path, rule, verdict, good_share.

    ``outcomes`` has a ``url`` and ``good`` (1 or 0, null counts for nothing) per
    judged page, of these pages or others.  Without it, pages that a rule decides
    are the known outcomes that reputations are learned from.  A null url, or one without ``://``, has an empty host, which
    is a host like others.  Repeated rows count and are returned each.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    read = read.select("*", rule.alias("rule"), verdict.alias("ruled"))
    known = read.select("host", F.lit(None).cast("int").alias("good")).distinct().unionByName(
        outcomes.select(url_host(F.col("url")).alias("host"), F.col("good").cast("int").alias("good"))
    ) if outcomes is not None else read.select("host", F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "allow").cast("int")).alias("good"))
    return read.join(host_reputation(known), "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("upper") < LEAST_GOOD, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("good_share"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_pages(spark.read.parquet(table_path(data_dir, "pages")))
