"""URL filtering by host reputation, estimated with empirical Bayes.

The bad-page rate varies across suffixes, across the registered domains of a suffix and across the
hosts of a domain. Each level is modelled as a beta-binomial whose dispersion is estimated from all
labelled pages. Estimates for hosts with few outcomes are shrunk towards their domain and suffix, and
hosts with no outcomes inherit that reputation. A host is blocked when the lower bound of its
posterior bad-page rate exceeds a threshold, so blocking takes more than a single bad page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_HOST_LEVELS = ("site", "domain", "suffix", "world")
# Measured in pages. Clamped so a prior always has some weight but can be outweighed by enough data.
_PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule must allow or block")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationSettings:
    """Block hosts whose bad-page rate exceeds ``max_bad_share`` at the given ``confidence``."""

    max_bad_share: float = 0.3
    confidence: float = 0.9
    suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Classify each ``(page_id, url)`` row as allowed or blocked, using ``(url, bad)`` outcomes.

    The result has ``page_id``, ``host``, ``path``, the matched ``rule`` if any, the ``verdict``,
    and the host's posterior ``bad_share`` with its ``lower_bound``. ``rules`` is a short list of
    overrides: the longest match takes precedence, with ties broken by list order. URLs that match
    no rule are classified by host reputation.

    Null or malformed URLs get an empty host, which is scored like any other. Null outcomes are
    ignored and duplicates are each counted; with no outcomes, nothing is blocked by reputation.
    Page ids are passed through unchanged and may be null or duplicated.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    scored = join_on(
        parsed,
        compute_host_reputation(parsed.select("host"), outcomes, settings),
        "host",
    )

    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        )
    reputation_verdict = F.when(
        F.col("lower_bound") > settings.max_bad_share, "block"
    ).otherwise("allow")
    return scored.select(
        *parsed.columns,
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return ``domain``, ``suffix``, ``bad_share`` and ``lower_bound`` for each distinct ``host``."""
    outcomes_by_host = outcomes.where(F.isnotnull("bad")).groupBy(
        url_host("url").alias("host")
    )
    host_counts = outcomes_by_host.agg(
        F.sum(F.lit(1.0)).alias("n"), F.sum(F.col("bad").cast("double")).alias("k")
    )
    evidence = _with_host_hierarchy(host_counts, settings.suffixes)
    levels = []
    for depth, level in enumerate(_HOST_LEVELS[:-1]):
        level_counts = evidence.groupBy(*_HOST_LEVELS[depth:]).agg(
            F.sum("n").alias("n"), F.sum("k").alias("k")
        )
        level_counts = materialize(level_counts, "outcomes")
        strength = _estimate_prior_strength(level_counts, _HOST_LEVELS[depth + 1])
        levels.append((level, level_counts.select(level, "n", "k"), strength))
        evidence = level_counts.withColumns(
            {c: F.col(c) * _page_weight(strength) for c in ("n", "k")}
        )

    # Each group's prior is its parent's posterior, leaving out the group's own contribution.
    # The less evidence the parent has, the weaker the prior.
    n, k = evidence.agg(F.sum("n"), F.sum("k")).first()
    posteriors = _with_host_hierarchy(
        hosts.select("host").distinct(), settings.suffixes
    )
    posteriors = posteriors.withColumns(
        {"alpha": F.lit(1.0 + (k or 0)), "mass": F.lit(2.0 + (n or 0))}
    )
    alpha, mass, n, k = map(F.col, ("alpha", "mass", "n", "k"))
    for level, level_counts, strength in reversed(levels):
        remaining_mass = mass - n * _page_weight(strength)
        prior_mean = (alpha - k * _page_weight(strength)) / remaining_mass
        prior_weight = _effective_prior_strength(strength, remaining_mass)
        posteriors = join_on(posteriors, level_counts, level).fillna(0, ["n", "k"])
        posteriors = posteriors.withColumns(
            {"alpha": prior_weight * prior_mean + k, "mass": prior_weight + n}
        )
        posteriors = posteriors.drop("n", "k")
    lower_bound = _beta_lower_bound(alpha, mass - alpha, settings.confidence)
    return posteriors.select(
        "host",
        "domain",
        "suffix",
        (alpha / mass).alias("bad_share"),
        lower_bound.alias("lower_bound"),
    )


def _with_host_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ``site``, ``domain``, ``suffix`` and ``world`` hierarchy columns for each ``host``.

    ``site`` is the host without credentials, port or trailing dot. An IP address is its own domain
    and has an empty suffix.
    """
    site = F.col("site")
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = F.substring_index(site, ".", -n_labels).isin(*suffixes)
        n_suffix_labels = F.when(is_known_suffix, n_labels).otherwise(n_suffix_labels)

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                last_labels(n_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(last_labels(n_suffix_labels)),
            "world": F.lit(""),
        }
    )


def _estimate_prior_strength(level_counts: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength in pages from sibling overdispersion (method of moments)."""
    parent_stats = level_counts.groupBy(parent_col).agg(
        F.expr("sum(k * k / n) - sum(k) * sum(k) / sum(n)").alias("scatter"),
        F.expr("sum(k) / sum(n) * (1 - sum(k) / sum(n))").alias("variance"),
        F.expr("count(*) - 1").alias("freedom"),
        F.expr("sum(n) - sum(n * n) / sum(n)").alias("size"),
    )
    excess_variance, scale = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (size - freedom))"
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not excess_variance or min(excess_variance, scale) < 1e-9:
        return max_strength
    return min(max(scale / excess_variance - 1, min_strength), max_strength)


def _page_weight(strength: float) -> Column:
    """Return the per-page weight for rolling a group up to its parent, so no host can dominate it."""
    return (strength + 1) / (strength + F.col("n"))


def _effective_prior_strength(strength: float, mass: Column) -> Column:
    """Return the strength of a beta prior whose mean is beta-distributed with concentration ``mass``."""
    return strength * mass / (strength + mass + 1)


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile (Abramowitz and Stegun, formula 26.5.22).

    The formula requires shape parameters of at least one. For smaller values the bound is
    conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    lam = (z * z - 3) / 6
    a, b = (F.greatest(shape, F.lit(1.0)) for shape in (alpha, beta))
    a_term, b_term = 1 / (2 * a - 1), 1 / (2 * b - 1)
    h = 2 / (a_term + b_term)
    w = z * F.sqrt(h + lam) / h - (b_term - a_term) * (lam + 5 / 6 - 2 / (3 * h))
    return F.when(alpha < 1, 0.0).otherwise(a / (a + b * F.exp(2 * w)))
