"""URL filtering by explicit rules and empirical-Bayes host reputation, using only built-in Spark functions.

The bad-page rate varies between suffixes, between the registered domains of a suffix, and between the hosts of a
domain. Each level has a beta-binomial prior whose strength is estimated from the labelled pages, so a host with few
labels is scored mostly from related hosts, and one with many labels from its own counts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from filingscope.functions.columns import literal, coalesce_zero
from filingscope.llm.beta import beta_quantile
from filingscope.llm.steps import stored
from filingscope.llm.text import coalesce_empty
from filingscope.operators.skew import salted_join
from filingscope.sources.files import read_json, write_json

ALLOW, BLOCK = "allow", "block"
# Second-level labels commonly used under country-code TLDs, as in com.sg or gov.au.
_COUNTRY_REGISTRIES = "ac co com edu go gob gouv gov govt mil ne net or org sch".split()
_LEVELS = ("suffix", "domain", "site")
# A prior's strength is its effective sample size, in labelled pages.
_WEAKEST_PRIOR = 1.0
_UNMEASURED_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """Matches a lower-case host and all its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def host_of(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z. Empty if absent."""
    host = regexp_extract(coalesce_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce_empty(url), "://[^/?#]*([^?#]*)", 1)


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    candidates = [
        when(
            rule.fits(host, path), struct(lit(rule.host + rule.path), lit(rule.verdict))
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*candidates, lit(None)).cast("struct<rule string, verdict string>")


@dataclass(frozen=True)
class Suffixes:
    """Public suffixes, defined by ``rules`` of any depth in Public Suffix List syntax: ``a.b``, ``*.b``, ``!c.a.b``.

    Exception rules take precedence, followed by the longest matching rule. If none matches, the suffix is the last
    label, or the last two if they are a common second-level label and a country code.
    """

    rules: tuple[str, ...] = ()

    @classmethod
    def parse(cls, text: str) -> "Suffixes":
        lines = (line.split() for line in text.lower().splitlines())
        return cls(
            tuple(
                words[0] for words in lines if words and not words[0].startswith("//")
            )
        )

    def _depth_of(self, site: Column, rule_prefix: str) -> Column:
        """Return the label count of the longest matching suffix listed with ``rule_prefix``, or null."""
        suffixes = [
            rule.removeprefix(rule_prefix)
            for rule in self.rules
            if rule.startswith(rule_prefix)
        ]
        depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)

        def matches_at_depth(depth: int) -> Column:
            candidates = literal(
                [suffix for suffix in suffixes if suffix.count(".") + 1 == depth],
                "array<string>",
            )
            return array_contains(candidates, substring_index(site, ".", -depth))

        return coalesce(
            *[when(matches_at_depth(depth), depth) for depth in depths],
            lit(None).cast("int"),
        )

    def labels_of(self, site: Column) -> Column:
        """Return the number of labels in a host's public suffix."""
        fallback = when(
            site.rlike(rf"(^|\.)({'|'.join(_COUNTRY_REGISTRIES)})\.[a-z]{{2}}\z"), 2
        ).otherwise(1)
        longest = greatest(self._depth_of(site, ""), self._depth_of(site, "*.") + 1)
        return coalesce(self._depth_of(site, "!") - 1, longest, fallback)


def with_domain_hierarchy(
    hosts: DataFrame, suffixes: Suffixes = Suffixes()
) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot), its registered ``domain`` and its ``suffix``."""
    site = col("site")
    is_ip_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    suffix_depth = suffixes.labels_of(site)

    def take_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                take_last_labels(suffix_depth + 1)
            ),
            "suffix": when(is_ip_address, "").otherwise(take_last_labels(suffix_depth)),
        }
    )


def _aggregate_page_counts(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    return counts.groupBy(*levels).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def estimate_prior_strength(counts: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate beta prior strength by the method of moments. Less overdispersion among siblings makes it stronger."""
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    stats = counts.groupBy(*parent_cols).agg(
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(pages) - F.count("*")).alias("within_freedom"),
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        F.sum(bad - bad * bad / pages).alias("within"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("sibling_pages"),
    )
    sums = stats.agg(
        *[F.sum(name).alias(name) for name in stats.columns if name not in parent_cols]
    ).first()
    if not (sums.between_freedom and sums.within_freedom):
        return _UNMEASURED_PRIOR
    between = sums.between / sums.between_freedom
    within = sums.within / sums.within_freedom
    if between <= within:
        return _STRONGEST_PRIOR
    strength = sums.sibling_pages / sums.between_freedom * within / (between - within)
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


@dataclass(frozen=True)
class HostReputation:
    """Labelled and bad page counts per suffix, domain and site, with the prior strength for each level."""

    tallies: dict[str, DataFrame]
    strengths: dict[str, float]
    pages: int
    bad: int
    suffixes: Suffixes

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, suffixes: Suffixes = Suffixes()
    ) -> "HostReputation":
        """Fit on all rows of ``url`` and boolean ``bad``, except those with a null label or no host."""
        host_counts = labelled_pages.groupBy(host_of("url").alias("host")).agg(
            F.count("bad").alias("pages"), count_if("bad").alias("bad")
        )
        hosts = host_counts.filter((col("host") != "") & (col("pages") > 0))
        return cls._of_sites(
            stored(
                _aggregate_page_counts(with_domain_hierarchy(hosts, suffixes), _LEVELS)
            ),
            suffixes,
        )

    @classmethod
    def _of_sites(cls, sites: DataFrame, suffixes: Suffixes) -> "HostReputation":
        counts = {
            level: _aggregate_page_counts(sites, _LEVELS[: depth + 1])
            for depth, level in enumerate(_LEVELS)
        }
        strengths = {
            level: estimate_prior_strength(counts[level], _LEVELS[:depth])
            for depth, level in enumerate(_LEVELS)
        }
        totals = _aggregate_page_counts(sites, []).first()
        return cls(counts, strengths, totals.pages or 0, totals.bad or 0, suffixes)

    def save(self, folder: str) -> None:
        self.tallies["site"].write.parquet(f"{folder}/sites")
        write_json(
            self.tallies["site"].sparkSession,
            f"{folder}/suffixes.json",
            self.suffixes.rules,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HostReputation":
        suffixes = Suffixes(tuple(read_json(spark, f"{folder}/suffixes.json")))
        return cls._of_sites(spark.read.parquet(f"{folder}/sites"), suffixes)

    def posteriors(self, hosts: DataFrame) -> DataFrame:
        """Given distinct ``host`` rows, seen or unseen, return the posterior ``alpha, beta`` of each bad-page rate.

        Starts from a uniform prior and descends the hierarchy. At each level the distribution is updated with sibling
        counts only, so no page is counted twice, and is then widened to reflect the variance between siblings.
        """
        df = with_domain_hierarchy(hosts.select("host"), self.suffixes)
        for level in _LEVELS:
            level_counts = self.tallies[level].select(
                level, struct("pages", "bad").alias(f"of_{level}")
            )
            df = stored(salted_join(df, level_counts, [level], "left"))
        df = df.withColumns({"alpha": lit(1.0), "beta": lit(1.0)})
        bad = lit(self.bad)
        good = lit(self.pages - self.bad)
        for level in _LEVELS:
            level_bad = coalesce_zero(f"of_{level}.bad")
            level_good = coalesce_zero(f"of_{level}.pages") - level_bad
            alpha = col("alpha") + bad - level_bad
            beta = col("beta") + good - level_good
            discount = self.strengths[level] / (
                alpha + beta + self.strengths[level] + 1
            )
            df = df.withColumns({"alpha": alpha * discount, "beta": beta * discount})
            bad, good = level_bad, level_good
        return df.select(
            "host",
            (col("alpha") + bad).alias("alpha"),
            (col("beta") + good).alias("beta"),
        )


def evaluate_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.4,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, bad_share, bad_share_bound`` for every ``page_id, url`` row.

    A matching rule takes precedence. Otherwise a page is blocked if its host's bad-page rate exceeds ``max_bad_share``
    with the given confidence. A null or malformed URL has an empty host and path and is treated as an unseen host.
    URLs are never truncated. Duplicate rows and null ids are evaluated like any other row, other columns are ignored,
    and empty input yields empty output. Each host is scored once, and the joins are salted for skewed hosts, domains
    and suffixes.
    """
    urls = pages.select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path")
    )
    alpha, beta = col("alpha"), col("beta")
    host_scores = reputation.posteriors(stored(urls.select("host").distinct())).select(
        "host",
        (alpha / (alpha + beta)).alias("bad_share"),
        beta_quantile(alpha, beta, 1 - confidence).alias("bad_share_bound"),
    )
    matched_rule = match_url_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return salted_join(urls, stored(host_scores), ["host"]).select(
        *urls.columns,
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
