"""Classify URLs by static rules and host reputation, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from loadbay.llm.salting import join_salted
from loadbay.llm.texts import ascii_lower, to_valid_utf8
from loadbay.storage import materialise

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Common two-label public suffixes. All other hosts are assumed to have a single-label suffix.
TWO_LABEL_SUFFIXES = (
    "co.uk",
    "org.uk",
    "ac.uk",
    "com.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
)

# Bounds on the prior strength, as a pseudo-count of labelled pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, on paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts whose bad-page rate has a lower bound above ``max_bad_rate``.

    The lower credible bound is the posterior mean minus ``deviations`` standard deviations.
    """

    max_bad_rate: float = 0.4
    deviations: float = 1.645
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return an allow or block ``verdict`` for each (``page_id``, ``url``) row of ``pages``.

    ``outcomes`` contains ``url`` and ``is_bad`` for labelled pages. The longest ``rule`` matching
    ``host`` and ``path`` applies, with ties going to the first. If no rule matches, the verdict is
    based on ``bad_rate_low``, the lower bound of the host's posterior ``bad_rate``.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation.
    Outcomes with a null ``is_bad`` are ignored, and with no outcomes only rules can block a page.
    Duplicate rows are counted separately, null ids pass through, and other columns are ignored.
    Empty ``pages`` gives empty output.
    """
    parsed_urls = materialise(pages.select("page_id", *_parse_url_parts()), "addresses")
    labelled = outcomes.select(*_parse_url_parts(), "is_bad")
    site_labels = labelled.unionByName(parsed_urls, allowMissingColumns=True).select(
        "site", "is_bad"
    )
    scored = join_salted(
        parsed_urls,
        materialise(estimate_site_bad_rates(site_labels, config), "sites"),
        "site",
    )

    matched_rule = coalesce(
        *(
            when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ),
        lit(None).cast("array<string>"),
    )
    reputation_verdict = when(
        col("bad_rate_low") > config.max_bad_rate, "block"
    ).otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def estimate_site_bad_rates(
    site_labels: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Estimate ``bad_rate`` and ``bad_rate_low`` per ``site`` from nullable ``is_bad`` labels.

    Uses a hierarchical beta-binomial model. Each suffix is shrunk towards the global rate, each
    registered domain towards its suffix and each site towards its domain, so an unlabelled site
    inherits its estimate from related sites.
    """
    count_aggs = [count("is_bad").alias("pages"), count_if("is_bad").alias("bad")]
    site_counts = (
        site_labels.groupBy("site")
        .agg(*count_aggs)
        .withColumns(_get_parent_domains(config))
    )
    site_counts = materialise(site_counts, "site-counts")

    def sum_counts_by(*keys: str) -> DataFrame:
        return site_counts.groupBy(*keys).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )

    posteriors = sum_counts_by("web").selectExpr(
        "*", "bad + 1D AS alpha", "pages + 2D AS mass"
    )
    for parent_key, child_key in (
        ("web", "suffix"),
        ("suffix", "domain"),
        ("domain", "site"),
    ):
        posteriors = _shrink_to_parent(
            sum_counts_by(parent_key, child_key), posteriors, parent_key
        )
    mean = col("alpha") / col("mass")
    lower_bound = mean - config.deviations * sqrt(mean * (1 - mean) / (col("mass") + 1))
    return posteriors.select(
        "site",
        F.round(mean, 6).alias("bad_rate"),
        F.round(greatest(lower_bound, lit(0.0)), 6).alias("bad_rate_low"),
    )


def _shrink_to_parent(
    children: DataFrame, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Add each child's posterior, Beta(``alpha``, ``mass`` - ``alpha``).

    The prior is centred on the parent's posterior, excluding the child's own pages to avoid double
    counting. Its strength is fitted to the variance between siblings by the method of moments, and
    reduced where the parent's estimate is itself uncertain.
    """
    parent_stats = parents.selectExpr(parent_key, "struct(pages, alpha, mass) AS above")
    centred = join_salted(
        children, materialise(parent_stats, "parent-rates"), parent_key
    ).selectExpr("*", "(above.alpha - bad) / (above.mass - pages) AS centre")
    centred = materialise(centred, "centred-rates")
    excess_variance_sql = (
        "sum(pow(bad - pages * centre, 2) - centre * (1 - centre) * pages)"
    )
    scale_sql = "sum(centre * (1 - centre) * pages * (pages - 1))"
    siblings = centred.filter("pages < above.pages")
    (correlation,) = siblings.selectExpr(
        f"ifnull(try_divide({excess_variance_sql}, {scale_sql}), 1)"
    ).first()
    fitted_strength = max(
        1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR
    )
    prior_strength = 1 / (1 / fitted_strength + 1 / (col("above.mass") - col("pages")))
    return centred.withColumns(
        {
            "alpha": prior_strength * col("centre") + col("bad"),
            "mass": prior_strength + col("pages"),
        }
    )


def _parse_url_parts() -> list[Column]:
    """Parse ``url`` into ``host``, ``path`` and ``site`` (no userinfo, port or trailing dot)."""
    host = ascii_lower(regexp_extract(to_valid_utf8("url"), _HOST_AND_PATH, 1))
    path = regexp_extract(to_valid_utf8("url"), _HOST_AND_PATH, 2)
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    return [host.alias("host"), path.alias("path"), site.alias("site")]


def _get_parent_domains(config: ReputationConfig) -> dict[str, Column]:
    """Return the parent levels of ``site``. An IP address is its own domain with an empty suffix."""

    def last_labels(n: int) -> Column:
        return substring_index("site", ".", -n)

    is_ip_address = col("site").rlike(r"^([0-9.]+|\[.*\])\z")
    has_two_label_suffix = last_labels(2).isin(*config.two_label_suffixes)
    registered_domain = when(has_two_label_suffix, last_labels(3)).otherwise(
        last_labels(2)
    )
    return {
        "domain": when(is_ip_address, col("site")).otherwise(registered_domain),
        "suffix": when(is_ip_address, "")
        .when(has_two_label_suffix, last_labels(2))
        .otherwise(last_labels(1)),
        "web": lit(0),
    }
