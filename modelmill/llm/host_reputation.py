"""URL filtering by explicit rules and by empirical-Bayes host reputation, with built-in functions only.

A host's share of bad pages has a beta prior around its registered domain's, a domain's around its suffix's, and a
suffix's around the overall share. How far siblings differ is estimated for each level by the method of moments.

Evidence first flows up. A child counts for its parent only as much as the spread among siblings allows, so one huge
host cannot speak for its whole domain. Beliefs then flow down, each level adding what the others did not see, so every
label counts once. A host is blocked when even the lower bound of its posterior is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.addresses import extract_domain_parts, extract_host, extract_path
from modelmill.llm.frames import attach
from modelmill.session import checkpoint_dataframe

_LEVELS = ("host", "domain", "suffix", "web")
# The correlation between two pages of one child: its limits, and the value taken where no siblings can be compared.
_LEAST_SPREAD = 0.001
_MOST_SPREAD = 0.5
_UNKNOWN_SPREAD = 0.1


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host``, in any case of A to Z, and all its subdomains, where the address's path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        own = self.host.encode().lower().decode()
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and the posterior behind it.

    ``outcomes`` has the ``url`` of each labelled page and whether it was ``bad``. The longest rule that fits gives the
    verdict, a blocking one on a tie. Without a rule, ``reputation`` does: it blocks a host whose share of bad pages
    exceeds ``max_bad_share`` with the given ``confidence``. Without any labels it allows everything.

    A null or malformed address has an empty host and path and is judged by the overall prior. Outcomes with such an
    address or a null label are ignored. Repeated rows each count, other columns are ignored, and no pages give no rows.
    """
    parts = pages.select(
        id_column, extract_host(url_column), extract_path(url_column)
    ).toDF("id", "host", "path")
    posteriors = host_posteriors(parts.select("host"), outcomes, confidence, suffixes)
    reputation = F.when(F.col("bad_share_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    fitting = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    winner = F.coalesce(*fitting, F.lit(None).cast("array<string>"))
    return attach(parts, posteriors, ["host"]).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        winner[0].alias("rule"),
        F.coalesce(winner[1], reputation).alias("verdict"),
        reputation.alias("reputation"),
        "n_labelled",
        "bad_share",
        "bad_share_bound",
    )


def host_posteriors(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """For each host in either table: ``n_labelled``, the posterior mean ``bad_share`` and its lower bound."""
    labelled = outcomes.select(
        extract_host("url").alias("host"), F.col("bad").cast("boolean")
    ).filter("host != ''")
    counted = (
        labelled.unionByName(hosts, allowMissingColumns=True)
        .groupBy("host")
        .agg(F.count("bad").alias("host_pages"), F.count_if("bad").alias("host_bad"))
        .withColumns(
            {**extract_domain_parts(F.col("host"), suffixes), "web": F.lit("")}
        )
    )
    tables = {"host": checkpoint_dataframe(counted)}
    spreads = {}
    for depth, (level, parent) in enumerate(pairwise(_LEVELS), start=1):
        spreads[level] = _intraclass_correlation(tables[level], level, parent)
        pages, bad = _effective_counts(level, spreads[level])
        sums = F.sum(pages).alias(f"{parent}_pages"), F.sum(bad).alias(f"{parent}_bad")
        tables[parent] = checkpoint_dataframe(
            tables[level].groupBy(*_LEVELS[depth:]).agg(*sums)
        )

    priors = tables["web"].withColumns({"mean": F.lit(0.5), "strength": F.lit(1.0)})
    for parent, level in pairwise(reversed(_LEVELS)):
        above = priors.select(
            parent, f"{parent}_pages", f"{parent}_bad", "mean", "strength"
        )
        pages, bad = _effective_counts(level, spreads[level])
        mean, strength = _update_posterior(
            F.col(f"{parent}_pages") - pages, F.col(f"{parent}_bad") - bad
        )
        widened = 1 / (spreads[level] + (1 - spreads[level]) / (strength + 1)) - 1
        priors = attach(tables[level], above, [parent]).withColumns(
            {"mean": mean, "strength": widened}
        )

    mean, strength = _update_posterior(F.col("host_pages"), F.col("host_bad"))
    bound = _wilson_lower_bound(mean, strength, confidence)
    return priors.select(
        "host",
        F.col("host_pages").alias("n_labelled"),
        mean.alias("bad_share"),
        bound.alias("bad_share_bound"),
    )


def _intraclass_correlation(children: DataFrame, level: str, parent: str) -> float:
    """The beta-binomial correlation: the variance between siblings' shares beyond what chance explains."""
    pages = F.col(f"{level}_pages").cast("double")
    bad = F.col(f"{level}_bad").cast("double")
    share = F.sum(bad) / F.sum(pages)
    chance = share * (1 - share)
    freedom = F.count("*") - 1
    excess = F.sum(bad * bad / pages) - F.sum(bad) * share - chance * freedom
    most = chance * (F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - freedom)
    families = (
        children.filter(pages > 0)
        .groupBy(parent)
        .agg(excess.alias("excess"), most.alias("most"))
    )
    excess, most = families.agg(F.sum("excess"), F.sum("most")).first()
    return (
        min(max(excess / most, _LEAST_SPREAD), _MOST_SPREAD)
        if (most or 0) > 1e-6
        else _UNKNOWN_SPREAD
    )


def _effective_counts(level: str, spread: float) -> tuple[Column, Column]:
    """A child's pages and bad pages, as the number of independent pages that would say as much about its parent."""
    redundancy = 1 + (F.col(f"{level}_pages") - 1) * spread
    return F.col(f"{level}_pages") / redundancy, F.col(f"{level}_bad") / redundancy


def _update_posterior(pages: Column, bad: Column) -> tuple[Column, Column]:
    strength = F.col("strength") + pages
    return (F.col("mean") * F.col("strength") + bad) / strength, strength


def _wilson_lower_bound(mean: Column, strength: Column, confidence: float) -> Column:
    """Wilson's approximation to a beta quantile, which stays within 0 and 1 however little is known."""
    slack = NormalDist().inv_cdf(confidence) ** 2 / (strength + 1)
    return (
        mean + slack / 2 - F.sqrt(slack * mean * (1 - mean) + slack * slack / 4)
    ) / (1 + slack)
