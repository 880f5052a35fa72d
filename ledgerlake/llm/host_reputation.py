"""Judging urls by rules and by the reputation of their hosts.

A host's reputation is the share of good pages among its labelled ones.  Few
labels say little, so the share is shrunk towards that of the registered domain,
which in turn is shrunk towards its suffix and the whole web (empirical Bayes with
beta-binomial levels).  How strongly is estimated from how much the members of
each level differ.  A url is blocked when even the upper bound of the posterior is
too low.  Everything is written as DataFrame expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location

LEVELS = ("suffix", "domain", "host")
# Under a country's two letters, these parts belong to the suffix, as in co.uk.
GENERIC_PARTS = ("ac", "co", "com", "edu", "gob", "gov", "gouv", "govt", "mil", "ne", "net", "or", "org")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, for paths that start alike."""

    pattern: str  # host and beginning of the path, such as ``example.org/shop/``
    allow: bool


def url_host(url: str | Column) -> Column:
    """Host in lower case (A to Z); empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Path without query and fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def read_suffixes(spark: SparkSession, location: str) -> list[str]:
    """Suffixes from a file in the format of the Public Suffix List: one a line, with
    ``*.`` for any name, ``!`` for exceptions and ``//`` before comments."""
    lines = spark.read.text(location).select(F.regexp_extract("value", r"^\s*(\S*)", 1).alias("suffix"))
    return [row.suffix for row in lines.filter("suffix != '' AND NOT startswith(suffix, '//')").distinct().collect()]


def machine_name(host: Column) -> Column:
    """A host without user name, port and final dot."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def _levels(name: Column, suffixes: Sequence[str] = ()) -> dict[str, Column]:
    """Suffix, registered domain and host of a machine; numeric addresses have no parts."""
    last = lambda n: F.substring_index(name, ".", -n)
    if suffixes:
        plain = [suffix for suffix in suffixes if suffix[0] not in "*!"]
        open_to_all = [suffix[2:] for suffix in suffixes if suffix.startswith("*.")]
        exceptions = [suffix[1:] for suffix in suffixes if suffix.startswith("!")]
        longest = max(suffix.count(".") + 1 for suffix in suffixes)
        parts = F.lit(1)
        for n in range(2, longest + 1):
            wild = last(n - 1).isin(open_to_all) & (last(n) != last(n - 1)) & ~last(n).isin(exceptions)
            parts = F.when(last(n).isin(plain) & (last(n) != last(n - 1)) | wild, n).otherwise(parts)
    else:
        longest = 2
        parts = F.when(last(2).rlike(rf"^({'|'.join(GENERIC_PARTS)})\.[a-z]{{2}}$"), 2).otherwise(1)

    def cut(more: int) -> Column:
        lengths = (F.when(parts == n, last(n + more)) for n in range(1, longest + 1))
        return F.when(name.rlike(r"^[0-9.]+$|^\["), name).otherwise(F.coalesce(*lengths))

    return {"suffix": cut(0), "domain": cut(1), "host": name}


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as its pattern; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern)):
        name, slash, rest = rule.pattern.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith(slash + rest), F.lit(rule.pattern)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def reputations(outcomes: DataFrame, certainty: float = 1.64, suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior of the share of good pages for every suffix, domain and host.

    ``outcomes`` has ``url`` and ``good`` (boolean); rows with a null in either, or
    without a host, teach nothing.  Ports and user names do not matter.  Returns ``level``, ``name``, ``mean`` and
    ``upper``.
    """
    levels = _levels(machine_name(url_host("url")), suffixes)
    counts = _stored(
        outcomes.filter("url IS NOT NULL AND good IS NOT NULL")
        .select(F.col("good").cast("int").alias("good"), *(column.alias(name) for name, column in levels.items()))
        .filter("host != ''")
        .groupBy(*LEVELS)
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    )
    whole = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (whole.good + 1.0) / (whole.n + 2.0) if whole.n else 0.5
    result, above = None, None
    for level in LEVELS:
        keys = [level] if above is None else [level, above]
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            known = result.filter(F.col("level") == above).select(F.col("name").alias(above), F.col("mean").alias("prior"))
            groups = groups.join(known, above)
        strength = _prior_strength(groups)
        weight = F.col("n") + strength
        mean = (F.col("good") + strength * F.col("prior")) / weight
        posterior = _stored(groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), mean.alias("mean"), weight.alias("weight")))
        upper = F.least(F.col("mean") + certainty * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1)), F.lit(1.0))
        judged = posterior.select("level", "name", "mean", upper.alias("upper"))
        result = judged if result is None else result.union(judged)
        above = level
    return result


def _stored(df: DataFrame) -> DataFrame:
    """The same rows from shared storage, one per host at most."""
    location = new_location(df.sparkSession, "host_reputation")
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


def _prior_strength(groups: DataFrame) -> float:
    """How many labels the prior counts for, from the excess of the differences
    between groups over what chance alone gives (method of moments)."""
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) / spread - 1
    row = groups.agg(F.sum(excess).alias("excess"), F.sum(F.col("n") - 1).alias("free")).first()
    correlation = min(max((row.excess or 0.0) / row.free if row.free else 0.0, 0.001), 0.999)
    return 1 / correlation - 1


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[Rule],
    url: str = "url",
    min_good: float = 0.5,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``upper``.

    The longest fitting rule decides; without one, a url is blocked if the upper
    bound for its host, or else for its domain or suffix, is below ``min_good``.
    Urls without a host or with an unknown suffix are allowed.  Existing columns of these
    names are replaced; repeated rows stay.  ``suffixes``, as :func:`read_suffixes` gives
    them, tell under which names domains are registered; without them, common second
    parts such as ``co`` and ``com`` count under the suffixes of countries.
    """
    new = ("host", "path", "rule", "verdict", "upper")
    rows = pages.select(F.struct(*(pages[name] for name in pages.columns if name not in new)).alias("row"), pages[url].alias("url"))
    rows = rows.select("row", url_host("url").alias("host"), url_path("url").alias("path"))
    rows = rows.withColumn("machine", machine_name(F.col("host")))
    known = reputations(outcomes, suffixes=suffixes)
    # One row per host: the most specific level with labels decides.
    hosts = rows.select("machine").distinct()
    for level, column in _levels(F.col("machine"), suffixes).items():
        named = known.filter(F.col("level") == level).select(F.col("name").alias(f"{level}_name"), F.col("upper").alias(f"{level}_upper"))
        hosts = hosts.join(named, column == F.col(f"{level}_name"), "left")
    hosts = hosts.select(F.col("machine").alias("known_machine"), F.coalesce("host_upper", "domain_upper", "suffix_upper", F.lit(1.0)).alias("upper"))
    judged = rows.join(hosts, rows["machine"] == hosts["known_machine"], "left").withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    allowed = [rule.pattern for rule in rules if rule.allow]
    allow = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allowed)).otherwise(F.col("upper") >= min_good)
    return judged.select("row.*", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "upper")
