"""Tests for the generic operators against brute-force reference results."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.harness import LARGE_SCALE_CONF, settings, values
from tests.made_up import make_df
from tillhouse.operators import bloom, itemsets
from tillhouse.operators.centrality import basket_pagerank
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.cooccurrence import (
    BLOCK_SIZE,
    get_basket_members,
    count_partners,
    find_cooccurring_pairs,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.ranking import with_running_total


def make_pairs_df(spark, pairs):
    return make_df(
        spark, [{"a": a, "b": b} for a, b in pairs], {"a": "bigint", "b": "bigint"}
    )


def make_basket_members_df(spark, baskets):
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return get_basket_members(
        make_pairs_df(spark, [*lines, *lines[:9], (None, 1), (1, None)]), "a", "b"
    )


def count_itemsets(baskets, size):
    return Counter(
        items for basket in baskets for items in combinations(sorted(basket), size)
    )


@pytest.fixture(scope="module")
def baskets():
    """Return mostly small baskets, with ties in size and several that span more than one block."""
    rng = random.Random(5)
    sizes = [1, 2, 2, 3, 5] * 30 + [BLOCK_SIZE + 1, 3 * BLOCK_SIZE, 3 * BLOCK_SIZE]
    return [rng.sample(range(5 * BLOCK_SIZE), size) for size in sizes]


def test_first_per_key_sorts_nulls_last_and_strings_by_code_point(spark):
    names = [
        (1, None),
        (1, "a"),
        (1, "Z"),
        (2, "\U0001f600"),
        (2, "\N{FULLWIDTH TILDE}"),
        (3, None),
    ]
    df = make_df(
        spark,
        [{"id": key, "name": name} for key, name in names],
        {"id": "int", "name": "string"},
    )
    assert values(first_per_key(df, ["id"], ["name"])) == [
        (1, "Z"),
        (2, "\N{FULLWIDTH TILDE}"),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("nulls_match", "unmatched"), [(False, [2, 2, None]), (True, [2, 2])]
)
def test_skew_join_matches_null_keys_only_when_enabled(spark, nulls_match, unmatched):
    df = make_pairs_df(spark, [(1, 0), (2, 0), (2, 0), (None, 0)])
    lookup_df = make_pairs_df(spark, [(1, 0), (None, 0)])
    assert (
        values(
            skew_join(df, lookup_df, ["a"], "left_anti", nulls_match=nulls_match), "a"
        )
        == unmatched
    )


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [random.Random(seed).randint(-9, 99) for seed in range(500)]
    with settings(spark, LARGE_SCALE_CONF):
        ranked_df = with_running_total(
            make_pairs_df(spark, enumerate(amounts)), [col("a")], "b"
        )
        actual = values(ranked_df, "row_no", "a", "total_before", "grand_total")
    prefix_sums = accumulate(amounts[:-1], initial=0)
    assert actual == [
        (i + 1, i, total, sum(amounts)) for i, total in enumerate(prefix_sums)
    ]


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain = random.Random(3).sample(range(1, 301), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
        (None, 1),
    ]
    expected = {
        **dict.fromkeys(range(2, 301), 1),
        **dict.fromkeys([*range(1001, 3000), 5000], 1000),
    }
    assert (
        dict(values(find_connected_components(make_pairs_df(spark, edges), "a", "b")))
        == expected
    )


def test_pair_and_partner_counts_are_exact(spark, baskets):
    members_df = make_basket_members_df(spark, baskets)
    pair_counts = count_itemsets(baskets, 2)
    assert values(find_cooccurring_pairs(members_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )
    assert dict(values(count_partners(members_df))) == Counter(
        item for pair in pair_counts for item in pair
    )


def test_basket_pagerank_matches_edge_based_pagerank(spark, baskets):
    weights = np.zeros((5 * BLOCK_SIZE,) * 2)
    for (item_a, item_b), pair_count in count_itemsets(baskets, 2).items():
        weights[item_a, item_b] = weights[item_b, item_a] = pair_count
    items = np.flatnonzero(weights.any(axis=0))
    weights = weights[np.ix_(items, items)]
    scores = np.full(len(items), 1 / len(items))
    for _ in range(5):
        scores = 0.15 / len(items) + 0.85 * weights @ (scores / weights.sum(axis=0))
    actual_df = basket_pagerank(
        make_basket_members_df(spark, baskets), iterations=5, damping=0.85
    )
    assert dict(values(actual_df)) == pytest.approx(
        dict(zip(items.tolist(), scores)), rel=1e-12
    )


def test_full_catalog_basket_is_not_exploded_into_pairs(spark):
    rng, catalog_size = random.Random(8), 100_000
    small_baskets = [rng.sample(range(12), 5) for _ in range(30)]
    members_df = make_basket_members_df(spark, [*small_baskets, range(catalog_size)])

    assert values(count_partners(members_df).groupBy("n_partners").count()) == [
        (catalog_size - 1, catalog_size)
    ]
    expected = {
        items: n + 1
        for k in range(2, 6)
        for items, n in count_itemsets(small_baskets, k).items()
        if n + 1 >= 3
    }
    assert {
        tuple(items): n for items, n in values(find_frequent_itemsets(members_df, 3))
    } == expected
    assert max(map(len, expected)) >= 4


def test_large_basket_of_frequent_items_is_not_collected_into_one_row(
    spark, monkeypatch
):
    triples = [tuple(range(start, start + 3)) for start in range(0, 3000, 3)]
    max_tail_sizes = []
    original_frequent_tails = itemsets._frequent_tails

    def spy(tails_df, frequent_df):
        max_tail_sizes.append(tails_df.agg(F.max(F.size("tail"))).first()[0])
        return original_frequent_tails(tails_df, frequent_df)

    monkeypatch.setattr(itemsets, "_frequent_tails", spy)
    actual_df = find_frequent_itemsets(
        make_basket_members_df(spark, [*triples, *triples, range(3000)]), 3
    )
    assert {
        tuple(items): n for items, n in values(actual_df.filter("size(items) > 2"))
    } == dict.fromkeys(triples, 3)
    assert max_tail_sizes[0] == 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    blocks = bloom.build_filter(spark.range(50_000), "id")
    positives_df = bloom.probe_filter(
        spark.range(150_000), "id", blocks, "maybe"
    ).filter("maybe")
    assert positives_df.filter("id < 50000").count() == 50_000
    assert positives_df.filter("id >= 50000").count() < 300
