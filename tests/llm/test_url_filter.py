"""Tests for URL filtering. All URLs are synthetic."""

from urllib.parse import urljoin

import duckdb
import pytest

from tests.comparison import assert_same_rows
from walletkin.llm import queries
from walletkin.llm.url_filter import RULE_SCHEMA, apply_url_rules
from walletkin.llm.urls import with_absolute_targets

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(clashing, table):
    rules = [
        *queries.URL_RULES,
        ("block", "NET", None),
        ("allow", "net", ""),
        ("block", None, "/"),
    ]
    cases = {
        "HTTP://WWW.Example.ORG/es/x?q#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", "block"),
        "http://tie.net": ("tie.net", "", "net", "allow"),
        f"http://{'a.' * 20_000}com/de/": (
            f"{'a.' * 20_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = apply_url_rules(
        clashing([(None, url, None) for url in cases] * 2, PAGES_SCHEMA),
        table(rules, RULE_SCHEMA),
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(clashing, table):
    blocked_url = "spam.com/de/1"
    cases = [
        ("http://spam.com/de/1", "", "block", None),
        (
            "http://a.net/1",
            "<LINK href='https://SPAM.com/de/1#top' rel=canonical>",
            "block",
            blocked_url,
        ),
        (
            "http://a.net/x/2",
            '<meta http-equiv="Refresh" content="0; URL=\'../1\'">',
            "block",
            blocked_url,
        ),
        (
            "http://good.org/1",
            '<link rel="canonical" href="//a.net/x/2">',
            "allow",
            None,
        ),
        ("https://chain.net/9", None, "block", blocked_url),
        (
            "http://b.net",
            '<link rel="canonical" href="http://uncrawled.com/de/">',
            "block",
            "uncrawled.com/de/",
        ),
        ("http://b.net/", None, "block", "uncrawled.com/de/"),
        ("http://a.net/1?other", None, "allow", None),
        (
            "http://c.net/1",
            '<!-- <link rel=canonical href="//spam.com/de/1"> -->',
            "allow",
            None,
        ),
        (
            "http://c.net/2",
            '<script>"<link rel=canonical href=//spam.com/de/1>"</script>',
            "allow",
            None,
        ),
        (
            "http://c.net/3",
            '<link rel="stylesheet" href="//spam.com/de/1"><link rel=canonical href=4>',
            "allow",
            None,
        ),
        (
            "http://c.net/4",
            "<p>" * 100_000 + "<link rel=canonical href=3>",
            "allow",
            None,
        ),
    ]
    hops = [(f"http://chain.net/{n + 1}", f"/{n}") for n in range(9)] + [
        ("http://chain.net/0", "http://a.net/1")
    ]
    redirects_df = table(
        [*hops, *hops, (None, "/"), ("http://c.net/1", None)],
        "url string, target string",
    )
    pages_df = clashing(
        [(page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    rows = (
        apply_url_rules(pages_df, table(queries.URL_RULES, RULE_SCHEMA), redirects_df)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.blocked_through) for row in rows] == [
        case[2:] for case in cases
    ]
    assert rows[-1].alias_group == rows[-2].alias_group == "c.net/3"


def test_target_resolution_matches_urljoin(table):
    targets = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x",
        "#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
    ]
    links = [
        (base, target)
        for base in ("http://a/b/c/d?q", "https://a/")
        for target in targets
    ]
    resolved_df = with_absolute_targets(table(links, "url string, target string"))
    assert_same_rows(
        resolved_df, [(base, urljoin(base, target)) for base, target in links]
    )


def test_empty_pages_and_rules_return_no_rows(clashing, table):
    assert (
        apply_url_rules(clashing([], PAGES_SCHEMA), table([], RULE_SCHEMA)).collect()
        == []
    )


def test_rejects_unknown_verdict(clashing, table):
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            clashing([], PAGES_SCHEMA), table([("deny", "org", "/")], RULE_SCHEMA)
        )


def test_verdicts_match_reference_sql_on_standard_pages(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rule_verdicts_df, connection.sql(queries.DECIDING_RULES_SQL).fetchall()
    )
