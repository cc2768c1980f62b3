"""Tests for trie-based URL rule matching against a brute-force reference implementation."""

import random
import re

import pytest

from cabgrid.llm.queries import URL_RULES
from cabgrid.llm.url_rules import PART_BYTES, apply_url_rules
from tests.llm.corpus import ascii_lower, table, sort_rows

PAGE_COLUMNS = ("page_id", "url")


def make_rule_table(spark, rules):
    return table(
        spark, [(0, *rule) for rule in rules], ("number", "domain", "path", "verdict")
    ).selectExpr("domain AS host", "path", "verdict", "number AS rule")


def reference_verdict(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matches = [
        (len(h + p), v, h + p)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 700])
def test_longest_match_wins_regardless_of_rule_partitioning(spark, part_bytes):
    rng = random.Random(6)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (
            random_host(),
            random_path()[: rng.randint(0, 5)],
            rng.choice(["allow", "block"]),
        )
        for _ in range(40)
    ]
    rows = [
        (
            i,
            f"http://{random_host().upper()}{random_path()}{rng.choice(['', '?x/', '#/y'])}",
        )
        for i in range(500)
    ]
    result_df = apply_url_rules(
        table(spark, rows, PAGE_COLUMNS),
        make_rule_table(spark, rules * 2),
        part_bytes=2 * part_bytes,
    )
    assert sort_rows(result_df) == sort_rows(
        [reference_verdict(*row, rules) for row in rows]
    )


def test_edge_case_urls(spark):
    # Synthetic URLs.
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "HTTP://É.Example.COM/en/a://b#c",
            "É.example.com",
            "/en/a://b",
            "example.com/en/",
            "block",
        ),
        (
            "://m.www.example.com/en/\n",
            "m.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://someone@example.net.:8080/es/",
            "someone@example.net.:8080",
            "/es/",
            None,
            "block",
        ),
        (
            "http://example.net/fr" + "/x" * 50_000,
            "example.net",
            "/fr" + "/x" * 50_000,
            "net/fr/",
            "block",
        ),
    ]
    result_df = apply_url_rules(
        table(spark, [(None, case[0]) for case in cases * 2], PAGE_COLUMNS),
        make_rule_table(spark, URL_RULES),
    )
    assert sort_rows(result_df) == sort_rows([(None, *case[1:]) for case in cases * 2])


def test_edge_case_rules_and_empty_tables(spark):
    pages_df = table(spark, [(1, "http://example.org/a")], PAGE_COLUMNS)
    tied_rules = [
        ("ORG", None, "allow"),
        ("org", "", "block"),
        (None, "/", "allow"),
        ("example.org", "/", None),
    ]
    assert apply_url_rules(pages_df, make_rule_table(spark, tied_rules)).first()[
        3:
    ] == ("org", "block")
    assert apply_url_rules(
        pages_df, make_rule_table(spark, []), default="block"
    ).first()[3:] == (None, "block")
    assert (
        apply_url_rules(
            table(spark, [], PAGE_COLUMNS), make_rule_table(spark, tied_rules)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(pages_df, make_rule_table(spark, [("org", "/", "maybe")]))
