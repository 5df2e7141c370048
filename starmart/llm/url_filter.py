"""Allow or block URLs by explicit rules and host reputation, using only Spark SQL.

A host's reputation is its rate of bad pages. Small samples are noisy, so the rate is shrunk towards
that of the registered domain, which is shrunk towards that of the suffix, and that towards the
whole crawl's. Each step is a beta-binomial update. Its prior mean comes from the parent's other
pages, and its prior strength from the between-group variance at that level (empirical Bayes). A
host is blocked by reputation only if the lower bound of its posterior exceeds the threshold.

Pages are aggregated to counts per host before any shuffle, and the joins back to hosts and pages
salt hot keys.

Empty input produces empty output, and pages and URLs are never truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import ascii_lower, null_to_empty
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialise

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)
# Words that advertise gambling, drugs and pornography.
SPAM_WORDS = ("casino", "jackpot", "pills", "poker", "porn", "viagra", "xxx")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("suffix", "domain", "site")
# Minimum and maximum prior strength, as an effective sample size in pages.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


class UrlRule(NamedTuple):
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlFilterPolicy:
    """Block a host if its rate of bad pages exceeds ``max_bad_rate`` with this ``confidence``."""

    rules: Sequence[UrlRule] = ()
    max_bad_rate: float = 0.3
    confidence: float = 0.95
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame, is_bad: Column, policy: UrlFilterPolicy = UrlFilterPolicy()
) -> DataFrame:
    """Return one verdict per row of ``pages``, which must have ``page_id`` and ``url`` columns.

    ``is_bad`` is the page's label, or null if unlabelled. The result has ``page_id``, ``host``,
    ``path``, the longest matching ``rule`` (ties go to the first listed), the ``verdict`` from that
    rule or else from reputation, and the host's ``domain``, ``bad_rate`` and ``bad_rate_bound``.

    A URL that is null or lacks ``://`` has an empty host and path; such pages share one reputation.
    A host without labels inherits its prior, and without any labels nothing is blocked by
    reputation. Duplicate rows are counted separately. Other columns are ignored.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    page_cols = [
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    ]
    # Strip credentials, port and trailing dot so a host cannot use them to evade its reputation.
    site = F.regexp_replace("host", r"(?s)\A.*@|\.?(?::[0-9]*)?\z", "")
    parsed = materialise(pages.select("page_id", *page_cols).withColumn("site", site))

    scored = lookup_join(
        parsed, materialise(compute_host_reputation(parsed, policy)), ["site"]
    )
    exceeds_threshold = F.col("bad_rate_bound") > policy.max_bad_rate
    reputation_verdict = F.when(exceeds_threshold, "block").otherwise("allow")
    return scored.withColumn("fit", _match_longest_rule(policy.rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "domain",
        "bad_rate",
        "bad_rate_bound",
    )


def compute_host_reputation(
    page_labels: DataFrame, policy: UrlFilterPolicy = UrlFilterPolicy()
) -> DataFrame:
    """Compute the posterior mean ``is_bad`` rate and its lower bound for each ``site``."""
    counts = page_labels.groupBy("site").agg(
        F.count("is_bad").alias("site_pages"), F.count_if("is_bad").alias("site_bad")
    )
    sites = materialise(
        counts.withColumns(_extract_domain_and_suffix(policy.long_suffixes))
    )
    n_pages, n_bad = (
        total or 0 for total in sites.agg(*_sum_page_counts("crawl")).first()
    )
    hierarchy = sites.withColumns(
        {"crawl_pages": F.lit(n_pages), "crawl_bad": F.lit(n_bad)}
    )
    for level in ("domain", "suffix"):
        hierarchy = lookup_join(
            hierarchy, sites.groupBy(level).agg(*_sum_page_counts(level)), [level]
        )
    hierarchy = materialise(hierarchy)

    # Update priors top-down. Each parent excludes its child's pages to avoid double counting.
    alpha, beta = F.lit(0.5), F.lit(0.5)
    scored = hierarchy
    for parent, level in zip(("crawl", *_HOST_LEVELS), _HOST_LEVELS):
        sibling_bad = F.col(f"{parent}_bad") - F.col(f"{level}_bad")
        sibling_pages = F.col(f"{parent}_pages") - F.col(f"{level}_pages")
        scored = scored.withColumn(
            "prior", (alpha + sibling_bad) / (alpha + beta + sibling_pages)
        )
        strength = _estimate_prior_strength(hierarchy, level, parent)
        alpha = strength * F.col("prior")
        beta = strength * (1 - F.col("prior"))

    sample_size = alpha + beta + F.col("site_pages")
    mean = (alpha + F.col("site_bad")) / sample_size
    lower_bound = (
        _wilson_lower_bound(mean, sample_size, policy.confidence)
        if n_pages
        else F.lit(0.0)
    )
    return scored.select(
        *_HOST_LEVELS, mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def is_likely_spam(html: Column | str, min_letter_ratio: float = 0.85) -> Column:
    """Flag pages with spam words or a low letter ratio, as a weak label for unlabelled pages.

    Returns null for a page with no text.
    """
    text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&\w++;", " "
    )
    n_letters, n_non_space = (
        F.length(F.regexp_replace(text, pattern, "")) for pattern in (r"\P{L}+", r"\s+")
    )
    has_spam_word = text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    return has_spam_word | (F.try_divide(n_letters, n_non_space) < min_letter_ratio)


def _sum_page_counts(level: str) -> list[Column]:
    return [
        F.sum(f"site_{metric}").alias(f"{level}_{metric}")
        for metric in ("pages", "bad")
    ]


def _extract_domain_and_suffix(
    multi_label_suffixes: Sequence[str],
) -> dict[str, Column]:
    """Extract the longest public suffix and registered domain. An IP address is its own domain."""
    site = F.col("site")
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for n_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in multi_label_suffixes}
    ):
        candidate = F.substring_index(site, ".", -n_labels)
        is_known = candidate.isin(*multi_label_suffixes)
        suffix = F.when(is_known, candidate).otherwise(suffix)
        domain = F.when(
            is_known, F.substring_index(site, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"\A(?:[0-9.]+|\[.*\])\z")
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, site).otherwise(domain),
    }


def _estimate_prior_strength(hierarchy: DataFrame, level: str, parent: str) -> float:
    """Estimate the prior's effective sample size in pages, using Kleinman's method of moments.

    Group rates vary around the parent's rate partly due to sampling noise. The excess variance
    gives the intraclass correlation, which is ``1 / (strength + 1)``.
    """
    count_cols = [
        f"{name}_{metric}" for name in (level, parent) for metric in ("pages", "bad")
    ]
    n_pages, n_bad, parent_pages, parent_bad = map(F.col, count_cols)
    parent_rate = parent_bad / parent_pages
    variance = parent_rate * (1 - parent_rate) * (1 - n_pages / parent_pages)
    groups = hierarchy.select(level, *count_cols).filter(n_pages > 0).distinct()
    observed_sum_sq, expected_sum_sq, denominator = groups.agg(
        F.sum(n_pages * (n_bad / n_pages - parent_rate) ** 2),
        F.sum(variance),
        F.sum(variance * (n_pages - 1)),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not denominator:
        return min_strength
    correlation = max(
        (observed_sum_sq - expected_sum_sq) / denominator, 1 / (max_strength + 1)
    )
    return max(1 / correlation - 1, min_strength)


def _wilson_lower_bound(mean: Column, sample_size: Column, confidence: float) -> Column:
    """Approximate the lower quantile of a beta distribution with the Wilson score bound."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(sample_size * mean * (1 - mean) + z * z / 4)
    return (sample_size * mean + z * z / 2 - margin) / (sample_size + z * z)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule[0]).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<rule:string,verdict:string>"))
