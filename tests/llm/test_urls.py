"""Tests for URL rules and host reputation. All hosts are synthetic."""

from collections import Counter

import pyarrow as pa

from loadbay.llm import jobs
from loadbay.llm.urls import classify_urls
from tests.llm.corpus import collect_row_counts, table


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def make_outcomes_df(spark, rows=()):
    return table(spark, rows, url=pa.string(), is_bad=pa.bool_())


def test_applies_rules_to_edge_case_urls_without_outcomes(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "HTTP://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/a://b#c": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://É.test:80" + long_path: ("É.test:80", long_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    result_df = classify_urls(
        make_pages_df(spark, rows), make_outcomes_df(spark), jobs.URL_RULES
    )
    assert collect_row_counts(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((page_id, *cases[url]) for page_id, url in rows)


def test_hosts_with_few_outcomes_inherit_domain_reputation(spark):
    counts_by_host = {f"h{n}.farm.co.uk": (28, 30) for n in range(4)}
    counts_by_host |= {
        f"h{n}.good{d}.co.uk": (2, 30) for n in range(3) for d in range(6)
    }
    counts_by_host |= {
        "honest.farm.co.uk": (1, 60),
        "unlucky.good0.co.uk": (1, 1),
        "hacked.good1.co.uk": (55, 60),
    }
    outcomes = [
        (f"http://{host}/{n}", n < bad_count)
        for host, (bad_count, total_count) in counts_by_host.items()
        for n in range(total_count)
    ]
    outcomes += [("http://new.good2.co.uk/", None), (None, True)]
    expected_verdicts = {
        "h0.farm.co.uk": "block",
        "user@h0.farm.co.uk.:8080": "block",
        "hacked.good1.co.uk": "block",
        "honest.farm.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "new.good2.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages = [(0, f"http://{host}/") for host in [*expected_verdicts, "new.farm.co.uk"]]
    rows_by_host = {
        r.host: r
        for r in classify_urls(
            make_pages_df(spark, pages), make_outcomes_df(spark, outcomes)
        ).collect()
    }
    assert {
        host: rows_by_host[host].verdict for host in expected_verdicts
    } == expected_verdicts
    assert (
        rows_by_host["new.farm.co.uk"].bad_rate
        > 0.5
        > 0.15
        > rows_by_host["new.good2.co.uk"].bad_rate
    )


def test_scores_all_pages_and_handles_empty_input(spark, usual_dir):
    rows = jobs.page_verdicts(spark, usual_dir).collect()
    assert len(rows) == jobs.read_table(spark, usual_dir, "pages").count()
    assert all(0 <= row.bad_rate_low <= row.bad_rate <= 1 for row in rows)
    assert len({row.bad_rate for row in rows}) > 5
    assert classify_urls(make_pages_df(spark, []), make_outcomes_df(spark)).count() == 0
