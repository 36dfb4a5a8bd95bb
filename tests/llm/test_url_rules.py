import random

from aftercast.llm import queries, queries_sql
from aftercast.llm.url_rules import apply_url_rules, create_rule_table, sweep_prefixes
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_agrees_with_sql,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings

RULES_SCHEMA = "verdict string, host string, path string"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def pages(build, urls):
    return build.frame(
        PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_prefix_sweep_handles_hot_key_split_across_range_partitions(spark, build):
    keys = ["abc"] * 200 + ["", "a", "ab", "abd", "abé", "b", "ba"]
    prefixes = ["a", "ab", "abc", "abcd", "abé", "ba"]
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = sweep_prefixes(
            build.frame("point long, key string", enumerate(keys)),
            build.frame("prefix string, entry string", zip(prefixes, prefixes)),
        ).collect()
    expected = [
        (i, list(filter(key.startswith, prefixes))) for i, key in enumerate(keys)
    ]
    assert sorted(actual) == expected


def test_nested_rules_match_brute_force(spark, build):
    rng = random.Random(6)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(800)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for verdict, rule_host, prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    pages_df = pages(build, (f"https://{host}{path}" for host, path in url_parts))
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = apply_url_rules(
            pages_df, build.frame(RULES_SCHEMA, rules), default="block"
        ).collect()
    assert sorted(actual) == expected


def test_handles_thousands_of_nested_path_prefixes(spark, build):
    rules = [
        (("allow", "block")[depth % 2], "a", "/" + "x" * depth) for depth in range(2000)
    ]
    depths = [0, 1, 700, 1999]
    pages_df = pages(build, (f"http://a/{'x' * depth}y" for depth in depths))
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = collect_sorted_rows(
            apply_url_rules(pages_df, build.frame(RULES_SCHEMA, rules)),
            "page_id",
            "verdict",
            "rule",
        )
    assert actual == [
        (page_id, rules[depth][0], "a/" + "x" * depth)
        for page_id, depth in enumerate(depths)
    ]


def test_handles_edge_case_urls(spark, build):
    long_path = "/en/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "HTTP://É.Example.NET/en/#x": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "a://net/b://org/fr/\n": ("net", "/b://org/fr/\n", "net/", "block"),
        f"://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    pages_df = pages(build, expected)
    duplicated_df = pages_df.union(pages_df).union(
        build.frame(PAGES_SCHEMA, [(None, "http://net/", None)])
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(duplicated_df),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert [row[1:] for row in collect_sorted_rows(verdicts_df)] == list(
        expected.values()
    )


def test_handles_edge_case_rules_and_empty_tables(spark, build):
    pages_df = pages(build, ["http://a", "http://b/", "none"])
    rules_df = build.frame(
        RULES_SCHEMA, [(None, "A", None), ("block", None, "/"), ("block", "", "")]
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df), "page_id", "rule", "verdict"
    ) == [
        (0, "a", "block"),
        (1, None, "allow"),
        (2, None, "allow"),
    ]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, create_rule_table(spark, [])), "verdict"
        )
        == [("allow",)] * 3
    )
    assert apply_url_rules(pages(build, []), rules_df).count() == 0


def test_query_matches_sql(spark, data_dir):
    verdicts_df = queries.evaluate_page_urls(spark, data_dir)
    assert_agrees_with_sql(verdicts_df, queries_sql.URL_VERDICTS_SQL, data_dir)
