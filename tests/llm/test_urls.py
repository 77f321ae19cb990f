"""Test URL rules and host reputation. All URLs and outcomes are synthetic."""

from itertools import product

import numpy as np
import pytest

from filingscope.llm.beta import beta_quantile
from filingscope.llm.queries import page_reputation, url_verdicts
from filingscope.llm.recipe import URL_RULES
from filingscope.llm.urls import (
    ALLOW,
    BLOCK,
    HostReputation,
    Suffixes,
    UrlRule,
    evaluate_urls,
    with_domain_hierarchy,
)
from filingscope.operators import skew
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    make_df,
    session_settings,
)
from tests.llm.corpora import (
    assert_native_plan,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

OUTCOMES = "url string, bad boolean"
PAGES = "page_id bigint, url string"


def make_url_outcomes(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [(f"https://{host}/", True)] * bad_count + [
        (f"https://{host}/", False)
    ] * good_count


@pytest.fixture(scope="module")
def ignorant(spark):
    return HostReputation.fit(
        make_df(
            spark, OUTCOMES, [(None, True), ("nowhere", True), ("http://a.org", None)]
        )
    )


def test_longest_matching_rule_takes_precedence(spark, ignorant):
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("x://net/es/x://com/", "net", "/es/x://com/", "net/es/", BLOCK),
        ("http://a.net/de/fr/", "a.net", "/de/fr/", None, ALLOW),
        ("http://É.com?/en/", "É.com", "", None, ALLOW),
        ("http://u@a.net:80/fr/\n", "u@a.net:80", "/fr/\n", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (
            f"http://{'a.' * 20_000}net/fr/",
            f"{'a.' * 20_000}net",
            "/fr/",
            "net/fr/",
            BLOCK,
        ),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    verdicts_df = evaluate_urls(
        add_conflicting_columns(
            make_df(spark, PAGES, [(None, url) for url, *_ in cases])
        ),
        ignorant,
        URL_RULES,
    )
    assert_same_rows(
        verdicts_df.drop("bad_share_bound"),
        [(None, *expected, 0.5) for _, *expected in cases],
    )


def test_block_rule_wins_tie_and_empty_input_returns_no_rows(spark, ignorant):
    rules = [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "a.org")]
    assert (
        evaluate_urls(make_df(spark, PAGES, [(1, "http://a.org")]), ignorant, rules)
        .first()
        .verdict
        == BLOCK
    )
    assert evaluate_urls(make_df(spark, PAGES, []), ignorant).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "a.org")


def test_suffix_rules_support_any_depth_wildcards_and_exceptions(spark):
    suffixes = Suffixes.parse(
        "// made up\n\njp\n*.town.jp\n!city.town.jp  remark\npvt.k12.xx.us\nio\n"
    )
    expected = [
        ("www.bank.com.sg", "bank.com.sg", "com.sg"),
        ("a.b.example.org", "example.org", "org"),
        ("x.co.io", "co.io", "io"),
        ("a.b.c.town.jp", "b.c.town.jp", "c.town.jp"),
        ("www.city.town.jp", "city.town.jp", "town.jp"),
        ("a.school.pvt.k12.xx.us", "school.pvt.k12.xx.us", "pvt.k12.xx.us"),
        ("192.0.2.1", "192.0.2.1", ""),
    ]
    assert_same_rows(
        with_domain_hierarchy(make_df(spark, "host string", expected), suffixes).drop(
            "site"
        ),
        expected,
    )


def test_posterior_matches_three_level_reference_for_each_host(spark):
    rng = np.random.default_rng(0)
    hosts = [
        f"h{h}.d{d}.{suffix}"
        for suffix in ("org", "net", "dev")
        for d in range(4)
        for h in range(3)
    ]
    rates = {
        host: rng.beta(1 + 4 * host.count("d1") + 3 * host.count("net"), 5)
        for host in hosts
    }
    labelled = [
        (host, bool(rng.random() < rates[host]))
        for host in hosts[1:]
        for _ in range(rng.integers(1, 30))
    ]

    def get_hierarchy(host: str) -> list[str]:
        return ["", *(".".join(host.split(".")[-depth:]) for depth in (1, 2, 3))]

    def get_outcomes(domain: str, depth: int) -> np.ndarray:
        return np.array(
            [bad for host, bad in labelled if get_hierarchy(host)[depth] == domain],
            float,
        )

    def estimate_prior_strength(depth: int) -> float:
        groups = {
            tuple(get_hierarchy(host)[depth - 1 : depth + 1]) for host, _ in labelled
        }
        outcome_pairs = [
            (get_outcomes(parent, depth - 1), get_outcomes(child, depth))
            for parent, child in groups
        ]
        degrees_of_freedom = len(groups) - len({parent for parent, _ in groups})
        between_var = (
            sum(
                len(child) * (child.mean() - parent.mean()) ** 2
                for parent, child in outcome_pairs
            )
            / degrees_of_freedom
        )
        within_var = sum(len(child) * child.var() for _, child in outcome_pairs) / (
            len(labelled) - len(groups)
        )
        effective_size = (
            sum(
                len(child) * (1 - len(child) / len(parent))
                for parent, child in outcome_pairs
            )
            / degrees_of_freedom
        )
        return (
            float(
                np.clip(
                    effective_size * within_var / (between_var - within_var), 1, 1000
                )
            )
            if between_var > within_var
            else 1000
        )

    def compute_posterior(host: str) -> tuple:
        counts = [
            np.array(
                [
                    (outcomes := get_outcomes(*level[::-1])).sum(),
                    len(outcomes) - outcomes.sum(),
                ]
            )
            for level in enumerate(get_hierarchy(host))
        ]
        prior = np.ones(2)
        for depth in (1, 2, 3):
            prior += counts[depth - 1] - counts[depth]
            prior *= strengths[depth] / (prior.sum() + strengths[depth] + 1)
        return host, *(prior + counts[3]).tolist()

    strengths = {depth: estimate_prior_strength(depth) for depth in (1, 2, 3)}
    query_hosts = [*hosts, "h0.new.org", "h0.d0.unseen"]
    reputation = HostReputation.fit(
        make_df(spark, OUTCOMES, [(f"http://{host}", bad) for host, bad in labelled])
    )
    assert_same_rows(
        reputation.posteriors(make_df(spark, "host string", zip(query_hosts))),
        map(compute_posterior, query_hosts),
    )


def test_hosts_with_few_observations_shrink_toward_parent_domain(spark, monkeypatch):
    rows = (
        make_url_outcomes("big.hub.org", 30, 900)
        + make_url_outcomes("rogue.hub.org", 200, 10)
        + make_url_outcomes("unlucky.hub.org", 1, 0)
    )
    for i in range(12):
        rows += make_url_outcomes(f"h{i}.farm.co.uk", 19, 1) + make_url_outcomes(
            f"h{i}.hub.org", 1, 19
        )
        rows += make_url_outcomes(f"shop{i}.co.uk", 1, 19) + make_url_outcomes(
            f"club{i}.org", 2, 18
        )
    expected = {
        "new.farm.co.uk": BLOCK,
        "me@h1.farm.co.uk.:8080": BLOCK,
        "rogue.hub.org": BLOCK,
        "unlucky.hub.org": ALLOW,
        "new.hub.org": ALLOW,
        "stranger.co.uk": ALLOW,
        "192.0.2.1": ALLOW,
    }
    monkeypatch.setattr(skew, "CROWDED_ROWS", 1)
    with session_settings(spark, LARGE_TABLE_CONF):
        pages_df = make_df(
            spark, PAGES, [(n, f"http://{host}/") for n, host in enumerate(expected)]
        )
        verdicts = evaluate_urls(
            pages_df, HostReputation.fit(make_df(spark, OUTCOMES, rows))
        ).collect()
    assert {row.host: row.verdict for row in verdicts} == expected
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in verdicts)


def test_fit_recovers_prior_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 1500)
    bad_counts = rng.binomial(12, true_rates)
    rows = [
        row
        for n, bad_count in enumerate(bad_counts)
        for row in make_url_outcomes(f"h{n}.site.org", bad_count, 12 - bad_count)
    ]
    reputation = HostReputation.fit(make_df(spark, OUTCOMES, rows))
    assert reputation.strengths["site"] == pytest.approx(10, rel=0.2)
    pages_df = make_df(
        spark, PAGES, [(n, f"http://h{n}.site.org") for n in range(len(true_rates))]
    )
    posterior_means = np.array(
        [row.bad_share for row in sorted(evaluate_urls(pages_df, reputation).collect())]
    )
    assert posterior_means == pytest.approx((bad_counts + 2) / 22, abs=0.03)
    assert np.mean((posterior_means - true_rates) ** 2) < 0.7 * np.mean(
        (bad_counts / 12 - true_rates) ** 2
    )


def test_beta_quantile_matches_empirical_quantile_for_small_and_large_shapes(spark):
    shapes = list(product([1e-4, 0.06, 0.94, 1.0, 5.0, 200.0, 1e4, 1e9], repeat=2))
    df = spark.createDataFrame(shapes, "alpha double, beta double")
    bounds = [
        row[0] for row in df.select(beta_quantile(df.alpha, df.beta, 0.05)).collect()
    ]
    empirical_quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 300_000), 0.05)
        for shape in shapes
    ]
    assert bounds == pytest.approx(empirical_quantiles, abs=0.01)


def test_report_blocks_low_quality_host_without_python_udfs(spark, tmp_path):
    pages = [
        (
            n,
            f"http://s{n % 9}.org/",
            f"<script>a<b</script><p>{generate_text(n, 80)}</p>",
        )
        for n in range(90)
    ]
    pages += [(n, "http://junk.org/", "<p>buy $$$ now</p>") for n in range(90, 110)] + [
        (110, None, None)
    ]
    page_reputation(spark, write_corpus(tmp_path, pages=pages)).save(
        f"{tmp_path}/reputation"
    )
    urls_only_dir = write_corpus(tmp_path, pages=[page[:2] for page in pages])
    verdicts_df = url_verdicts(
        spark, urls_only_dir, HostReputation.load(spark, f"{tmp_path}/reputation")
    )
    assert_native_plan(get_executed_plan(verdicts_df))
    expected = [(n, BLOCK if 90 <= n < 110 else ALLOW) for n in range(111)]
    assert_same_rows(verdicts_df.select("page_id", "verdict"), expected)
