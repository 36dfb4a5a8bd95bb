import random

import pytest

from aftercast.llm import queries, queries_sql
from aftercast.llm.host_rules import (
    apply_host_rules,
    fit_prior,
    evaluate_hosts,
    measure_texts,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_agrees_with_sql,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

HOSTS_SCHEMA = "host_docs long, host_failures long"


def test_computes_metrics_for_edge_case_texts(build):
    expected = {
        None: (0, 0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0, 1),
        "a a a a a a": (6, 6, 0, 0, 6, 1),
        "a b c d e X a b c d e": (11, 11, 0, 0, 10, 1),
        "a b c d e A b c d e": (10, 10, 0, 0, 0, 1),
        "😀<\N{NO-BREAK SPACE}>\x0b#\nx\nx\nx\r\nx": (6, 9, 3, 2, 0, 5),
        "on and " * 50_000: (100_000, 250_000, 0, 0, 100_000, 1),
    }
    metrics_df = measure_texts(
        with_conflicting_columns(documents(build, list(expected)))
    )
    assert [row[1:] for row in collect_sorted_rows(metrics_df)] == list(
        expected.values()
    )
    assert not any(
        operator in get_physical_plan(metrics_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_blocks_only_hosts_with_enough_failures(build):
    # (failing, passing) document counts per host.
    host_counts = {"spam": (45, 5), "unlucky": (1, 0), "small": (2, 1), None: (9, 1)}
    host_counts |= {f"site{i}": (2 + i % 3, 30) for i in range(30)}
    texts = [
        (host, text)
        for host, (n_failing, n_passing) in host_counts.items()
        for text in ["too short"] * n_failing + [prose(1)] * n_passing
    ]
    rows = [(i, text, None, host, 0) for i, (host, text) in enumerate(texts)]
    results = apply_host_rules(
        with_conflicting_columns(build.frame(DOCUMENTS_SCHEMA, rows))
    ).collect()

    assert len(results) == len(texts)
    assert {row.host for row in results if row.host_blocked} == {"spam"}
    assert all(
        row.kept == (not row.base_failed and row.host != "spam") for row in results
    )
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        rates["site0"] < rates["unlucky"] < rates["small"] < 0.5 < rates["spam"] < 0.9
    )
    assert rates[None] is None


def test_symbol_and_duplicate_line_rules_apply_only_at_host_level(build):
    # Synthetic texts, deliberately corrupted with symbols or duplicate lines.
    symbol_text = prose(1).replace(" ", "*** ")
    repetitive_text = prose(2) + "\nagain" * 4
    texts = [
        ("stars", symbol_text),
        ("chorus", repetitive_text),
        ("sound", prose(3)),
    ] * 30
    texts += [("sound", symbol_text), ("sound", repetitive_text)]
    rows = [(i, text, None, host, 0) for i, (host, text) in enumerate(texts)]
    result_df = apply_host_rules(build.frame(DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_rows(
        result_df.select("host", "symbol_heavy", "duplicate_lines", "kept").distinct()
    ) == [
        ("chorus", False, True, False),
        ("sound", False, False, True),
        ("sound", False, True, True),
        ("sound", True, False, True),
        ("stars", True, False, False),
    ]


def test_counts_host_failures_per_rule_and_once_per_document(build):
    rows = [
        ("a", True, True),
        ("a", False, True),
        ("a", False, False),
        (None, True, True),
    ]
    hosts_df = evaluate_hosts(
        build.frame("host string, one boolean, two boolean", rows), ["one", "two"]
    )
    assert collect_sorted_rows(
        hosts_df, "host_docs", "host_failures", "host_one", "host_two"
    ) == [(3, 2, 1, 2)]


def test_fit_prior_recovers_beta_parameters(build):
    rng = random.Random(5)
    sizes = [rng.randint(1, 60) for _ in range(4000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    assert fit_prior(build.frame(HOSTS_SCHEMA, hosts)) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(4, 1)], [(1, 1), (1, 0)], [(5, 0), (5, 5)], [(4, 2)] * 3]
)
def test_prior_strength_is_bounded_for_degenerate_input(build, hosts):
    assert 2 <= sum(fit_prior(build.frame(HOSTS_SCHEMA, hosts))) <= 1000


def test_accepts_boundary_values_keeps_duplicates_and_drops_null_ids(build):
    filler = " ".join(f"w{i}" for i in range(40))
    text_at_repeat_limit = f"a b c d e {filler} a b c d e"
    rows = [
        (1, text_at_repeat_limit),
        (1, text_at_repeat_limit),
        (2, text_at_repeat_limit.replace("w0 ", "")),
    ]
    rows += [(3, "1 2 3 4 5 6 7 8 9 10"), (4, "1 2 3 4 5 6 7 8 9"), (None, filler)]
    result_df = apply_host_rules(documents(build, rows))
    expected = [(1, True), (1, True), (2, False), (3, True), (4, False)]
    assert collect_sorted_rows(result_df, "doc_id", "kept") == expected
    assert apply_host_rules(documents(build, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.evaluate_host_quality(spark, data_dir)
    assert_agrees_with_sql(result_df, queries_sql.RULE_METRICS_SQL, data_dir)
    assert result_df.filter("kept = base_failed").isEmpty()
