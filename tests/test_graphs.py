"""Test connected components, top overlaps and look-through weights against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from fundloom.funds.look_through import compute_look_through_weights
from fundloom.operators.components import connected_components
from fundloom.operators.overlap import find_top_overlaps
from tests.support import assert_same_rows, create_df, collect_rows


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(300)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(2999, node) for node in range(2000, 2200)] + [
        (7, 7),
        (-1, -1),
        (5, 4),
        (5, 4),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_rows(
            connected_components(
                create_df(spark, "node bigint, neighbour bigint", edges)
            )
        )
        == expected
    )


@pytest.mark.parametrize(("seed", "common_above"), [(1, 0), (2, 4), (3, 12), (4, 1000)])
def test_top_overlaps_are_exact_for_any_frequency_threshold(spark, seed, common_above):
    rng = random.Random(seed)
    item_weights = [1 / (item + 1) for item in range(120)]
    item_sets = [
        set(rng.choices(range(120), item_weights, k=rng.randint(1, 14)))
        for _ in range(90)
    ]
    item_sets += [{0, 1, 2, 50}] * 30 + [{0}] * 10 + [set(range(120)), {500}]
    rng.shuffle(item_sets)

    expected = []
    for owner, items in enumerate(item_sets):
        ranked = sorted(
            (-len(items & peer_items), peer)
            for peer, peer_items in enumerate(item_sets)
            if peer != owner
        )
        expected += [
            (owner, peer, -neg_overlap, rank)
            for rank, (neg_overlap, peer) in enumerate(ranked[:3], 1)
            if neg_overlap
        ]
    members_df = create_df(
        spark,
        "owner int, item int",
        [(owner, item) for owner, items in enumerate(item_sets) for item in items],
    )
    assert_same_rows(find_top_overlaps(members_df, 3, common_above).collect(), expected)


@pytest.mark.parametrize("levels", [0, 1, 3])
def test_look_through_expands_fund_units_to_given_depth(spark, levels):
    direct_holdings = {
        "A": {1: 0.5, 102: 0.25, 103: 0.25},
        "B": {1: 0.2, 2: 0.3, 101: 0.5},
        "C": {3: 0.5, 104: 0.5},
        "S": {105: 1.0},
    }
    issuers = {101: "A", 102: "B", 103: "C", 104: "without holdings", 105: "S"}
    expected = []
    for fund, holdings in direct_holdings.items():
        for _ in range(levels):
            expanded = defaultdict(float)
            for instrument, weight in holdings.items():
                for underlying, underlying_weight in direct_holdings.get(
                    issuers.get(instrument), {instrument: 1}
                ).items():
                    expanded[underlying] += weight * underlying_weight
            holdings = expanded
        expected += [(fund, *holding) for holding in holdings.items()]

    weights = [
        (fund, *holding)
        for fund, holdings in direct_holdings.items()
        for holding in holdings.items()
    ]
    result_df = compute_look_through_weights(
        create_df(
            spark, "total_fund_code string, iv_id bigint, weight double", weights
        ),
        create_df(
            spark,
            "funds",
            [
                {"code": code, "share_classes": [{"isin": code}]}
                for code in issuers.values()
            ],
        ),
        create_df(
            spark,
            "iv_synonym_lookups",
            [{"iv_id": iv_id, "isin": code} for iv_id, code in issuers.items()] * 2,
        ),
        levels,
    )
    assert_same_rows(result_df.collect(), expected)
