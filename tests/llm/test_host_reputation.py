"""Tests for URL rules and host reputations. All hosts are fictitious."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.beta import beta_quantile
from keyturn.llm.host_reputation import compute_host_reputations, classify_urls
from keyturn.llm.queries import URL_RULES
from keyturn.llm.suffixes import common_suffix_rules, read_suffix_rules, with_domains
from keyturn.llm.urls import UrlRule, normalize_host
from tests.support import assert_same_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(rows, OUTCOMES_SCHEMA)


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    cases = {
        "https://Shop.COM/x?y=/en/": ("shop.com", "/x", "com/", "allow"),
        "http://example.com/en/a#top": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/://b": ("É.net", "/fr/://b", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "a.net/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, cases),
        spark.createDataFrame([], OUTCOMES_SCHEMA),
        URL_RULES,
    )
    expected = [(url, *result) for url, result in cases.items()]
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def extract_domains(spark, hosts, rules):
    hosts_df = spark.createDataFrame(zip(hosts), "host string").withColumn(
        "name", normalize_host(F.col("host"))
    )
    return {
        row.host: (row.domain, row.suffix)
        for row in with_domains(hosts_df, rules).collect()
    }


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = {
        "me@a.b.shop.co.uk.:8080": ("shop.co.uk", "co.uk"),
        "a.com.mx": ("a.com.mx", "com.mx"),
        "www.b.gov.uk": ("b.gov.uk", "gov.uk"),
        "www.shop.org": ("shop.org", "org"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[2001:db8::1]": ("[2001:db8::1]", ""),
    }
    assert extract_domains(spark, cases, common_suffix_rules(spark)) == cases


def test_suffix_list_supports_wildcards_and_exceptions(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// a comment\n\ntest\nPages.host.test remark\n*.town.test\n!www.town.test\n"
    )
    cases = {
        "a.me.pages.host.test": ("me.pages.host.test", "pages.host.test"),
        "mail.host.test": ("host.test", "test"),
        "www.shop.north.town.test": ("shop.north.town.test", "north.town.test"),
        "north.town.test": ("north.town.test", "north.town.test"),
        "a.www.town.test": ("www.town.test", "town.test"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
    }
    assert (
        extract_domains(
            spark, cases, read_suffix_rules(spark, str(tmp_path / "list.dat"))
        )
        == cases
    )


def integrated_quantile(a: float, b: float, probability: float) -> float:
    """Compute a beta quantile by numerically integrating the logit density on a grid that is finest near the mode."""
    logits = np.log(a / b) + np.sinh(np.linspace(-14, 14, 400_001)) * min(
        (1 / a + 1 / b) ** 0.5, 1
    )
    log_density = -a * np.logaddexp(0, -logits) - b * np.logaddexp(0, logits)
    masses = np.exp(log_density - log_density.max()) * np.gradient(logits)
    return float(
        arrays.logistic(
            np.interp(
                probability * masses.sum(), np.cumsum(masses) - masses / 2, logits
            )
        )
    )


@pytest.mark.parametrize("probability", [0.001, 0.05, 0.5])
def test_beta_quantile_is_accurate_for_tiny_to_huge_shape_parameters(
    spark, probability
):
    shapes = list(product([0.002, 0.06, 0.5, 1.05, 7.0, 300.0, 5e6], repeat=2))
    quantiles_df = spark.createDataFrame(shapes, ["a", "b"]).select(
        beta_quantile(F.col("a"), F.col("b"), probability)
    )
    expected = [integrated_quantile(*shape, probability) for shape in shapes]
    assert [row[0] for row in quantiles_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def reference_posteriors(
    counts_by_path: dict[tuple[str, ...], np.ndarray],
) -> dict[tuple[str, ...], np.ndarray]:
    """Compute posterior (total, bad) page counts from observed counts for each (suffix, domain, host) path."""
    if () in counts_by_path:
        return {(): counts_by_path[()] + [2, 1]}
    counts_by_parent = defaultdict(list)
    excess_variance = 0.0
    max_excess_variance = 0.0
    for path, counts in counts_by_path.items():
        counts_by_parent[path[:-1]].append(counts)
    for child_counts in counts_by_parent.values():
        n, n_bad = (
            np.array([counts for counts in child_counts if counts[0]]).reshape(-1, 2).T
        )
        if len(n) > 1:
            rate = n_bad.sum() / n.sum()
            excess_variance += n @ (n_bad / n - rate) ** 2 - rate * (1 - rate) * (
                len(n) - 1
            )
            max_excess_variance += (
                rate * (1 - rate) * (n.sum() - n @ n / n.sum() - len(n) + 1)
            )
    overdispersion = np.clip(excess_variance / max_excess_variance, 0.001, 0.9)

    def effective_counts(counts: np.ndarray) -> np.ndarray:
        return counts / (1 + max(counts[0] - 1, 0) * overdispersion)

    parent_posteriors = reference_posteriors(
        {
            parent: sum(map(effective_counts, child_counts))
            for parent, child_counts in counts_by_parent.items()
        }
    )
    posteriors = {}
    for path, counts in counts_by_path.items():
        leave_one_out = parent_posteriors[path[:-1]] - effective_counts(counts)
        posteriors[path] = counts + leave_one_out / leave_one_out[0] * (
            1 / (overdispersion + (1 - overdispersion) / (leave_one_out[0] + 1)) - 1
        )
    return posteriors


def test_rates_bounds_and_verdicts_match_reference_hierarchical_model(spark):
    rng, counts_by_path = np.random.default_rng(2), {}
    for suffix, suffix_rate in (("org", 0.2), ("com.mx", 0.8), ("gov.uk", 0.5)):
        for domain, domain_rate in enumerate(
            rng.beta(4 * suffix_rate, 4 - 4 * suffix_rate, 6)
        ):
            for host, n_pages in enumerate([0, 1, 6, 30]):
                host_rate = rng.beta(9 * domain_rate, 9 - 9 * domain_rate)
                counts_by_path[suffix, f"d{domain}", f"h{host}"] = np.array(
                    [n_pages, rng.binomial(n_pages, host_rate)]
                )
    hostnames = {path: ".".join(path[::-1]) for path in counts_by_path}
    outcomes_df = make_outcomes_df(
        spark,
        {
            hostnames[path]: counts[::-1].tolist()
            for path, counts in counts_by_path.items()
        },
    )
    rows = sorted(
        classify_urls(
            make_pages_df(spark, [f"http://{name}/" for name in hostnames.values()]),
            outcomes_df,
        ).collect()
    )
    for row, (n, n_bad) in zip(
        rows, reference_posteriors(counts_by_path).values(), strict=True
    ):
        lower_bound = integrated_quantile(n_bad, n - n_bad, 0.05)
        assert (row.bad_rate, row.bad_rate_bound) == pytest.approx(
            (n_bad / n, lower_bound), abs=1e-6
        )
        assert row.verdict == ("block" if lower_bound > 0.5 else "allow")
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_blocks_host_on_strong_evidence_or_bad_siblings_but_not_single_bad_page(spark):
    host_counts = {f"h{n}.site{n % 10}.org": (n % 4, 20) for n in range(40)}
    host_counts |= {f"h{n}.farm.org": (18, 20) for n in range(6)}
    host_counts |= {
        "unlucky.site1.org": (1, 1),
        "hacked.site2.org": (190, 200),
        "honest.farm.org": (2, 200),
    }
    expected = {
        "unlucky.site1.org": "allow",
        "hacked.site2.org": "block",
        "HACKED.site2.org.:81": "block",
    }
    expected |= {
        "new.site2.org": "allow",
        "honest.farm.org": "allow",
        "h1.farm.org": "block",
        "h2.farm.org": "allow",
    }
    expected |= {"unheard.of": "allow"}
    pages_df = make_pages_df(spark, [f"https://{host}/" for host in expected])
    rows = sorted(
        classify_urls(
            pages_df,
            make_outcomes_df(spark, host_counts),
            [UrlRule("allow", "h2.farm.org", "/")],
        ).collect()
    )
    assert [row.verdict for row in rows] == list(expected.values())
    assert all(0 <= row.bad_rate_bound <= row.bad_rate <= 1 for row in rows)


def test_shrinkage_reduces_error_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(1, 2, 60).repeat(10)
    true_rates = rng.beta(20 * domain_rates + 0.01, 20 * (1 - domain_rates) + 0.01)
    page_counts = np.tile([0, 1, 2, 3, 4, 5, 8, 12, 20, 40], 60)
    bad_counts = rng.binomial(page_counts, true_rates)
    hostnames = [f"h{i}.d{i // 10}.org" for i in range(600)]
    outcomes_df = make_outcomes_df(
        spark,
        dict(
            zip(
                hostnames,
                zip(bad_counts.tolist(), page_counts.tolist(), strict=True),
                strict=True,
            )
        ),
    )
    reputations = compute_host_reputations(
        make_pages_df(spark, [f"http://{name}" for name in hostnames]), outcomes_df
    ).toPandas()
    reputations = reputations.set_index("name").loc[hostnames]
    squared_errors = (reputations.bad_rate - true_rates) ** 2
    is_observed = page_counts > 0
    assert squared_errors[is_observed].mean() < 0.35 * np.mean(
        (bad_counts[is_observed] / page_counts[is_observed] - true_rates[is_observed])
        ** 2
    )
    assert squared_errors[~is_observed].mean() < 0.35 * true_rates[~is_observed].var()
    assert np.mean(reputations.bad_rate_bound <= true_rates) == pytest.approx(
        0.95, abs=0.03
    )
