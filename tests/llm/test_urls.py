"""Test URL parsing, filter rules and host reputation. All hosts are fake test data."""

import numpy as np
import pytest

from chargelake.llm.reports import URL_RULES, build_url_filter_report
from chargelake.llm.urls import compute_host_reputation, classify_urls
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, frame

PAGE_SCHEMA = "page_id long, url string"
OUTCOME_SCHEMA = "url string, bad boolean"


def reference_url_verdict(url: str | None) -> tuple:
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    host_rules = (rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}"))
    matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
    rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
    return (
        (host, path, str(rule), rule.verdict) if rule else (host, path, None, "allow")
    )


def create_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_total) in host_counts.items()
        for i in range(n_total)
    ]
    return frame(spark, OUTCOME_SCHEMA, rows)


def test_sample_report_matches_reference_verdicts(spark, sample):
    pages = read_sample_rows(sample, "pages", "page_id", "url")
    verdicts_df = build_url_filter_report(spark, sample)
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:5]),
        [(i, *reference_url_verdict(u)) for i, u in pages],
    )
    assert verdicts_df.where("bad_share NOT BETWEEN 0.05 AND 0.45").isEmpty()


def test_blocking_requires_evidence_and_unseen_hosts_inherit_domain_reputation(spark):
    host_counts = {
        f"{sub}.site{n}.test": (n % 2, 15) for n in range(20) for sub in "ab"
    }
    host_counts |= {f"{sub}.spam.co.uk": (14, 15) for sub in "abc"} | {
        "unlucky.site0.test": (1, 1)
    }
    host_counts |= {f"www.shop{n}.co.uk": (0, 15) for n in range(9)}
    host_counts |= {f"junk{n}.invalid": (14, 15) for n in range(8)} | {
        "giant.test": (9000, 9000)
    }
    expected = {
        "a.site1.test": "allow",
        "unlucky.site0.test": "allow",
        "unseen.test": "allow",
        "unseen.co.uk": "allow",
        "giant.test": "block",
        "user@A.spam.co.uk.:8080": "block",
        "unseen.spam.co.uk": "block",
        "unseen.invalid": "allow",
    }
    pages_df = frame(
        spark, PAGE_SCHEMA, [(n, f"https://{host}/") for n, host in enumerate(expected)]
    )
    verdicts_df = classify_urls(pages_df, create_outcomes_df(spark, host_counts))
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), enumerate(expected.values())
    )
    bad_share_by_host = dict(verdicts_df.select("host", "bad_share").collect())
    assert (
        bad_share_by_host["unseen.test"]
        < 0.2
        < 0.6
        < bad_share_by_host["unseen.invalid"]
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(3, 7, 500), 8)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    totals = rng.integers(1, 25, len(true_rates))
    bad_counts = rng.binomial(totals, true_rates)
    hosts = [f"h{n}.d{n // 8}.test" for n in range(len(true_rates))]
    outcomes_df = create_outcomes_df(
        spark, dict(zip(hosts, zip(bad_counts.tolist(), totals.tolist())))
    )
    reputation = compute_host_reputation(
        frame(spark, "host string", zip(hosts)), outcomes_df
    )
    reputation = reputation.toPandas().set_index("host").loc[hosts]
    assert ((reputation.bad_share - true_rates) ** 2).mean() < 0.4 * (
        (bad_counts / totals - true_rates) ** 2
    ).mean()
    assert (reputation.lower_bound <= true_rates).mean() == pytest.approx(0.9, abs=0.03)


def test_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://NET/",
        "http://a.net",
        "http://internet/",
        "HTTP://WWW.Example.NET/en/x?a=/b#c",
        "http://badexample.net/en/",
        "http://É.org/fr/",
        "http://example.com/DE/",
        "http://a.net:80/",
        "x?y://example.com/de/\n://org",
        "a://b#/c",
        "http://example.com?/de/",
        f"http://{'a.' * 20_000}org/fr/{'x' * 100_000}",
    ]
    rows = [*enumerate(urls), (0, None), (None, urls[4])]
    outcomes_df = frame(
        spark, OUTCOME_SCHEMA, [(None, False), (urls[6], None), *[(urls[5], False)] * 3]
    )
    verdicts_df = classify_urls(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, rows)),
        outcomes_df,
        URL_RULES,
    )
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:5]),
        [(i, *reference_url_verdict(u)) for i, u in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test/")]])
def test_blocks_nothing_without_outcomes(spark, rows):
    verdicts_df = classify_urls(
        frame(spark, PAGE_SCHEMA, rows), frame(spark, OUTCOME_SCHEMA, [])
    )
    assert_rows_equal(verdicts_df.select("verdict"), [("allow",)] * len(rows))
