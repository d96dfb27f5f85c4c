"""Filter web pages by host reputation, learned from labelled pages per host, domain and suffix. Uses no Python UDFs.

The model is a hierarchical beta-binomial. A host's bad-page rate is drawn from a beta distribution centred on its
domain's rate, the domain's on its suffix's, and the suffix's on the global rate. Dispersion among siblings is
estimated at each level by the method of moments. Counts are then aggregated bottom-up, down-weighted so that one
very large host cannot dominate its domain. Priors are propagated top-down, leaving out each node's own counts so
that no page is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.llm.beta import beta_quantile
from keyturn.llm.joins import salted_join_totals
from keyturn.llm.suffixes import common_suffix_rules, with_domains
from keyturn.llm.texts import unique_column_name, with_output_columns
from keyturn.llm.urls import (
    UrlRule,
    normalize_host,
    match_longest_rule,
    url_host,
    url_path,
)
from keyturn.sources.scratch import materialize

# A level's dispersion is the intraclass correlation of pages within one node: 1 / (1 + the beta prior's strength).
_DISPERSION_RANGE = (0.001, 0.9)
_DEFAULT_DISPERSION = 0.1


def _evidence_weight(n: Column, dispersion: float) -> Column:
    """Return the weight of each of a node's ``n`` pages as evidence for its parent (the inverse design effect)."""
    return 1 / (1 + F.greatest(n - 1, F.lit(0)) * dispersion)


def _estimate_dispersion(siblings: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate how much sibling rates vary beyond binomial noise, using one-way analysis of variance."""
    n, bad = F.col("n"), F.col("bad")
    rate = F.sum(bad) / F.sum(n)
    dof = F.count("*") - 1
    parents = (
        siblings.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(
            (F.sum(bad * bad / n) - F.sum(bad) * rate - rate * (1 - rate) * dof).alias(
                "excess"
            ),
            (rate * (1 - rate) * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias(
                "room"
            ),
        )
    )
    excess, max_excess = (
        parents.filter("room > 1e-9").agg(F.sum("excess"), F.sum("room")).first()
    )
    return (
        min(max(excess / max_excess, _DISPERSION_RANGE[0]), _DISPERSION_RANGE[1])
        if max_excess
        else _DEFAULT_DISPERSION
    )


def _pool_by_parent(
    siblings: DataFrame, parent_keys: Sequence[str], dispersion: float
) -> DataFrame:
    weighted_sums = [
        F.sum(F.col(name) * _evidence_weight(F.col("n"), dispersion)).alias(name)
        for name in ("n", "bad")
    ]
    return materialize(
        siblings.groupBy(*parent_keys).agg(*weighted_sums, F.count("*").alias("n_rows"))
    )


def _with_prior(
    siblings: DataFrame, parents: DataFrame, key: str, spread_by: str, dispersion: float
) -> DataFrame:
    """Add a leave-one-out beta prior from each node's parent, as pseudo-counts ``prior_bad`` out of ``prior_n``."""
    parent_totals = parents.select(
        key,
        "n_rows",
        *[
            (F.col(f"prior_{name}") + F.col(name)).alias(f"parent_{name}")
            for name in ("n", "bad")
        ],
    )
    n, bad = (
        F.col(f"parent_{name}") - F.col(name) * _evidence_weight(F.col("n"), dispersion)
        for name in ("n", "bad")
    )
    # Uncertainty in the parent's rate adds to the dispersion of the siblings around it.
    strength = 1 / (dispersion + (1 - dispersion) / (n + 1)) - 1
    joined = salted_join_totals(
        siblings.withColumnRenamed("n_rows", "own_rows"), parent_totals, key, spread_by
    )
    priors = joined.withColumns(
        {
            "prior_n": strength,
            "prior_bad": strength * bad / n,
            "n_rows": F.col("own_rows"),
        }
    )
    return materialize(priors.select(*siblings.columns, "prior_n", "prior_bad"))


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per host ``name`` in ``pages (url)`` or ``outcomes (url, bad)``, ignoring null ``bad`` labels.

    Each row has the host's ``domain``, its ``n_rows`` in ``pages``, its ``n_labelled`` outcomes, the posterior mean
    ``bad_rate``, and ``bad_rate_bound``, a lower bound that the true rate exceeds with probability ``confidence``.
    Domains are resolved with the ``suffixes`` rule table (see ``read_suffix_rules``), which defaults to
    ``common_suffix_rules``.
    """
    host_name = normalize_host(url_host(F.col("url"))).alias("name")
    unlabelled = pages.select(host_name, F.lit(None).cast("boolean").alias("bad"))
    labelled = outcomes.select(host_name, F.col("bad").cast("boolean")).dropna()
    host_counts = (
        unlabelled.union(labelled)
        .groupBy("name")
        .agg(
            F.expr("count_if(bad IS NULL) AS n_rows"),
            F.count("bad").alias("n"),
            F.count_if("bad").alias("bad"),
        )
    )
    suffixes = common_suffix_rules(pages.sparkSession) if suffixes is None else suffixes
    hosts = materialize(
        with_domains(host_counts, suffixes).withColumn("root", F.lit(""))
    )

    keys = ["name", "domain", "suffix", "root"]
    levels = [hosts]
    dispersions = []
    for level in range(1, len(keys)):
        dispersions.append(_estimate_dispersion(levels[-1], keys[level:]))
        levels.append(_pool_by_parent(levels[-1], keys[level:], dispersions[-1]))
    with_priors = levels[-1].withColumns(
        {"prior_n": F.lit(2.0), "prior_bad": F.lit(1.0)}
    )
    for level in reversed(range(len(dispersions))):
        with_priors = _with_prior(
            levels[level], with_priors, keys[level + 1], keys[level], dispersions[level]
        )

    bad = F.col("prior_bad") + F.col("bad")
    good = F.col("prior_n") + F.col("n") - bad
    return with_priors.select(
        "name",
        "domain",
        "n_rows",
        F.col("n").alias("n_labelled"),
        (bad / (bad + good)).alias("bad_rate"),
        beta_quantile(bad, good, 1 - confidence).alias("bad_rate_bound"),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to ``pages (page_id, url)``.

    The verdict (allow or block) comes from the longest matching rule. If no rule matches, a page is blocked when the
    bound from ``compute_host_reputations`` exceeds ``max_bad_rate``. A host without labels falls back on the prior
    from related hosts.

    Every input row is returned, and outcomes are not deduplicated. A null URL or one without ``://`` has an empty
    host, which is scored like any other. If there are no outcomes, only rules can block a page.
    An added column gets a trailing underscore if its name already exists.
    """
    reputations = materialize(
        compute_host_reputations(
            pages, outcomes, confidence=confidence, suffixes=suffixes
        )
    )
    url_parts = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias(
        "path"
    )
    # Pack the input columns into a struct to avoid name collisions in the join.
    packed = pages.select(F.struct("*").alias("page"), *url_parts).withColumn(
        "name", normalize_host(F.col("host"))
    )
    joined = salted_join_totals(packed, reputations, "name", spread_by="page.page_id")

    reputation_col = unique_column_name(pages, "standing")
    host, path, rate, bound = (
        F.col(reputation_col)[field]
        for field in ("host", "path", "bad_rate", "bad_rate_bound")
    )
    rule_match = match_longest_rule(host, path, rules)
    verdict = F.coalesce(
        rule_match.verdict, F.when(bound > max_bad_rate, "block").otherwise("allow")
    )
    output_columns = {
        "host": host,
        "path": path,
        "rule": rule_match.rule,
        "verdict": verdict,
    }
    unpacked = joined.select(
        "page.*",
        F.struct("host", "path", "bad_rate", "bad_rate_bound").alias(reputation_col),
    )
    return with_output_columns(
        unpacked, output_columns | {"bad_rate": rate, "bad_rate_bound": bound}
    ).drop(reputation_col)
