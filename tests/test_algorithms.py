"""Compare the distributed algorithms with brute force, forcing their large-data code paths."""

import random
from functools import cache
from itertools import accumulate, product

import pytest

from aftercast.analysis import reconciliation, sku_suggestions
from aftercast.analysis.reconciliation import reconcile_stats_to_plan
from aftercast.analysis.sku_clusters import cluster_products_by_shared_sku
from aftercast.analysis.sku_suggestions import find_fuzzy_matches
from aftercast.operators.components import connected_components
from aftercast.operators.fact import build_fact
from aftercast.operators.relational import with_row_numbers
from aftercast.storage import materialize
from tests.support import (
    JUNE,
    NO_BROADCAST_SETTINGS,
    assert_same_rows,
    group,
    marketing,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    stat,
)


def test_row_numbers_and_running_totals_continue_across_range_partitions(spark, build):
    rng = random.Random(1)
    sizes = {"hot": 900, "small": 3, None: 97}
    amounts = {
        name: [rng.random() for _ in range(size)] for name, size in sizes.items()
    }
    rows = [(name, n, value) for name in sizes for n, value in enumerate(amounts[name])]
    running_totals = [total for name in sizes for total in accumulate(amounts[name])]
    unordered_df = build.frame(
        "name string, n int, value double", rng.sample(rows, len(rows))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = with_row_numbers(unordered_df, ["name"], ["n"]).collect()
        rows_with_totals = with_row_numbers(
            unordered_df, ["name"], ["n"], accumulate="value"
        ).collect()
    assert_same_rows(numbered_rows, [(*row, row[1] + 1) for row in rows])
    assert_same_rows(
        rows_with_totals,
        [(*row, row[1] + 1, total) for row, total in zip(rows, running_totals)],
    )


def reference_disjoint_sets(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(component) for component in components}


@pytest.mark.parametrize("links_per_chunk", [20, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, build, links_per_chunk
):
    rng = random.Random(2)
    edges = [(f"chain {n:03d}", f"chain {n + 1:03d}") for n in range(200)]
    edges += [("hub", f"spoke {n}") for n in range(100)]
    edges += [tuple(f"node {n}" for n in rng.sample(range(120), 2)) for _ in range(60)]
    memberships_df = build.frame(
        "member string, tie int",
        [(node, edge_id) for edge_id, edge in enumerate(edges) for node in edge],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels = connected_components(memberships_df, links_per_chunk).collect()
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == reference_disjoint_sets(edges)
    assert len(labels) == sum(map(len, components))


def test_products_are_not_linked_across_business_units_or_by_empty_tokens(build):
    groups = [
        group("a", "S1||"),
        group("B", "|S2"),
        group("C", "S1", "D300"),
        group(None, "S1|S2"),
    ]
    assert collect_sorted_rows(
        cluster_products_by_shared_sku(build.table("product_catalog", groups))
    ) == [
        ("D100", "A", "A", 1),
        ("D100", "B", "B", 1),
        ("D300", "C", "C", 1),
    ]


@cache
def edits(left, right, budget=3):
    """Return the Levenshtein distance, capped at ``budget``."""
    if not left or not right or budget == 0:
        return min(budget, len(left) + len(right))
    if left[0] == right[0]:
        return edits(left[1:], right[1:], budget)
    subproblems = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edits(*subproblem, budget - 1) for subproblem in subproblems)


def inject_typos(text, rng, alphabet):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("crowd", [2, 1000])
def test_fuzzy_matching_finds_all_pairs_within_max_distance(build, crowd):
    # Synthetic codes: short ones from a small alphabet, and long ones that differ only in suffix.
    rng = random.Random(3)
    alphabet = "AB\xc9\N{GRINNING FACE}"
    skus = {"".join(rng.choices(alphabet, k=rng.randint(1, 15))) for _ in range(120)}
    skus |= {
        "LONG-COMMON-BEGINNING-OF-" + "".join(suffix)
        for suffix in product("AB", repeat=4)
    }
    codes = {inject_typos(sku, rng, alphabet) for sku in sorted(skus) * 2} - {""}
    matches_df = find_fuzzy_matches(
        build.frame("bu_key string, text string", [("D1", code) for code in codes]),
        build.frame("bu_key string, text string", list(product(["D1", "D2"], skus))),
        crowd,
    )
    pairs = product(codes, skus)
    assert set(collect_sorted_rows(matches_df)) == {
        ("D1", *pair, edits(*pair)) for pair in pairs if edits(*pair) <= 2
    }


def test_long_codes_with_common_prefixes_materialize_few_rows(build, monkeypatch):
    # Synthetic 200-character codes built from two prefixes, plus variants with injected typos.
    rng, materialized_dfs = random.Random(5), []
    prefixes = ["".join(rng.choices("ABCDEFGH-", k=196)) for _ in range(2)]
    skus = [
        f"{prefix}{7 * number:04d}" for prefix in prefixes for number in range(1000)
    ]
    codes = {inject_typos(sku, rng, "A1") for sku in skus[::50]}
    codes |= {sku[:195] + inject_typos(sku[195:], rng, "A1") for sku in skus[::100]}
    codes, skus = (
        build.frame("bu_key string, text string", product(["D1"], texts))
        for texts in (codes, skus)
    )

    def materialize_spy(df, *args):
        materialized_dfs.append(materialize(df, *args))
        return materialized_dfs[-1]

    monkeypatch.setattr(sku_suggestions, "materialize", materialize_spy)
    all_pairs_df = codes.toDF("bu_key", "code").join(
        skus.toDF("bu_key", "sku"), "bu_key"
    )
    expected_df = all_pairs_df.selectExpr(
        "*", "levenshtein(code, sku, 2) AS distance"
    ).filter("distance >= 0")
    assert set(find_fuzzy_matches(codes, skus).collect()) == set(expected_df.collect())
    assert sum(df.count() for df in materialized_dfs) < 100 * skus.count()


def test_suggests_nearest_sku_in_business_unit_with_lexicographic_tiebreak(build):
    catalog = [group(skus="PART-B|PART-A|BOLT-19|BOLT-00"), group("G2", "ELSE", "D300")]
    codes = [" part-c", "PART-C", "BOLT-1", "BOLT", "OLT-X0", "ELSE", "PART-A"]
    suggestions_df = sku_suggestions.suggest_skus(
        build.table("marketing_forecast", list(map(marketing, codes))),
        build.table("product_catalog", catalog),
    )
    assert collect_sorted_rows(suggestions_df.drop("bu_key")) == [
        ("BOLT", 1, None, None),
        ("BOLT-1", 1, "BOLT-19", 1),
        ("ELSE", 1, None, None),
        ("OLT-X0", 1, "BOLT-00", 2),
        ("PART-C", 2, "PART-A", 1),
    ]


def test_proportional_fitting_matches_reference_after_ten_iterations(build):
    rng = random.Random(4)
    items = [
        {
            "name": f"G{n}",
            "bu": "D100" if n > 2 else "D300",
            "family": rng.choice(["A", "a", None]),
            "manager": rng.choice(["X", "", None]),
            "value": rng.uniform(1, 50),
            "plan": rng.uniform(1, 50),
        }
        for n in range(25)
    ]
    inputs = build.inputs(
        product_catalog=[
            group(
                i["name"],
                i["name"],
                i["bu"],
                product_family=i["family"],
                marketing_manager=i["manager"],
            )
            for i in items
        ],
        marketing_forecast=[marketing(i["name"], i["plan"], bu=i["bu"]) for i in items],
        stats_forecast=[stat(i["name"], i["value"], bu=i["bu"]) for i in items],
    )
    for margin in ("family", "manager") * 10:
        for key in {(i["bu"], i[margin]) for i in items}:
            group_items = [i for i in items if (i["bu"], i[margin]) == key]
            factor = sum(i["plan"] for i in group_items) / sum(
                i["value"] for i in group_items
            )
            for item in group_items:
                item["value"] *= factor
    reconciled_df = reconcile_stats_to_plan(build_fact(inputs))
    expected = [(item["name"], item["value"]) for item in items]
    assert_same_rows(
        collect_sorted_rows(reconciled_df, "product", "reconciled_fcast"), expected
    )


def test_multi_tile_block_is_fitted_without_shuffling_cells_each_iteration(
    spark, build, monkeypatch
):
    monkeypatch.setattr(reconciliation, "_ROWS_PER_TILE", 500, raising=False)
    rng = random.Random(5)
    pairs = list(product([None, *"ABCD"], [None, *map(str, range(299))]))
    pairs += pairs[::10]
    values, plans = ([rng.uniform(1, 50) for _ in pairs] for _ in range(2))
    fact_df = build.frame(
        "month_start date, product string, bu_code string, bu_name string, product_family string,"
        " marketing_manager string, units string, stats_fcast double, marketing_fcast double",
        [
            (JUNE, f"G{n}", None, "Unit", *pair, "dollars", values[n], plans[n])
            for n, pair in enumerate(pairs)
        ],
    )
    for margin in (0, 1) * 10:
        for key in {pair[margin] for pair in pairs}:
            group_indices = [n for n, pair in enumerate(pairs) if pair[margin] == key]
            factor = sum(plans[n] for n in group_indices) / sum(
                values[n] for n in group_indices
            )
            for n in group_indices:
                values[n] *= factor

    def reconcile_and_verify():
        reconciled_rows = collect_sorted_rows(
            reconcile_stats_to_plan(fact_df), "product", "reconciled_fcast"
        )
        assert_same_rows(
            reconciled_rows, [(f"G{n}", value) for n, value in enumerate(values)]
        )

    with settings(spark, NO_BROADCAST_SETTINGS):
        # Shuffling the cells even once per iteration would exceed this bound.
        assert (
            len(pairs)
            <= count_shuffled_rows(spark, reconcile_and_verify)
            < 8 * len(pairs)
        )
