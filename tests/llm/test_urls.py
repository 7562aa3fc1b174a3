"""URL filter tests. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from shelfmargin.llm import queries
from shelfmargin.llm.filters.urls import index_rules, classify_urls, create_rule_table
from shelfmargin.session import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    get_physical_plan,
)


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_verdicts_match_sql(spark):
    folder = get_data_folder("sf0.01")
    verdicts_df = queries.url_verdicts(spark, folder)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, folder)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


def test_edge_case_urls_and_column_name_collisions(spark):
    long_path = "/en/" + "a-" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/X?/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://É.com/x.net/b://c", "É.com", "/x.net/b://c", None, "allow"),
        ("://a\n.net/\n", "a\n.net", "/\n", "net/", "block"),
        (
            f"x://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ] * 2
    colliding_columns = {name: F.lit(7) for name in ("row", "token", "winner", "Host")}
    urls_df = make_urls_df(spark, [row[0] for row in expected]).withColumns(
        colliding_columns
    )
    classified_df = classify_urls(urls_df, create_rule_table(spark, queries.URL_RULES))
    assert classified_df.columns == [
        "url",
        "row",
        "token",
        "winner",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(
        classified_df.collect(), [(url, 7, 7, 7, *rest) for url, *rest in expected]
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_address(host_labels, path_segments):
        host = ".".join(rng.choices(host_labels, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices(path_segments, k=rng.randint(0, 3))])

    addresses = [
        generate_address(["a", "ab", "b-a"], ["x", "xy", "y.z", "x+", ""])
        for _ in range(400)
    ]
    pattern_parts = ["a", "ab", "b-a", "*", "a*"], ["x", "y.z", "x+", "*", ""]
    patterns = [generate_address(*pattern_parts) for _ in range(60)]
    rules = {rule: rng.choice(["allow", "block"]) for rule in patterns}

    def rule_matches(rule, address):
        (rule_host, slash, rule_path), (url_host, *url_path) = rule.partition(
            "/"
        ), address.partition("/")
        host_matches = fnmatchcase(url_host, rule_host) or fnmatchcase(
            url_host, f"*.{rule_host}"
        )
        return host_matches and fnmatchcase("".join(url_path), f"{slash}{rule_path}*")

    def find_best_rule(address):
        matching_rules = [rule for rule in rules if rule_matches(rule, address)]
        return max(
            matching_rules,
            key=lambda rule: (len(rule), rules[rule], rule),
            default=None,
        )

    urls_df = make_urls_df(spark, [f"s://{a}" for a in addresses])
    classified_df = classify_urls(
        urls_df, create_rule_table(spark, rules), default="block"
    )
    assert_same_rows(
        classified_df.select("url", "rule", "verdict").collect(),
        [
            (f"s://{a}", find_best_rule(a), rules.get(find_best_rule(a), "block"))
            for a in addresses
        ],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = create_small_df(
        spark, [("com",)] * 5 + [("shop",)] * 3 + [("de",)], "token string"
    )
    rules = dict.fromkeys(["shop.com/de/", "shop.com/de", "de*.com/", "*/ads"], "block")
    index_df = index_rules(
        create_rule_table(spark, {**rules, None: "block", "x": None}), tokens_df
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert token_by_rule == dict(zip(rules, ["de", "shop", "com", ""]))


def test_empty_input_empty_rules_and_unknown_verdicts(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(make_urls_df(spark, ["a://b/"]), create_rule_table(spark, {}))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(Exception, match="Unknown verdict"):
        classify_urls(
            make_urls_df(spark, ["a://b/"]), create_rule_table(spark, {"b/": "perhaps"})
        )
