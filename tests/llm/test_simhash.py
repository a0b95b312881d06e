import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import pivots, queries
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def groups(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(doc_fingerprints, reverse=True)
    }
    components = groups(min_doc_ids, brute_force_close_pairs(min_doc_ids, 3))
    return sorted(
        (doc_id, fingerprint, min(map(min_doc_ids.get, components[fingerprint])))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_simhash_components_query_matches_reference(spark, sample_data, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_components(sample_texts)
    ]
    assert (
        sorted(map(tuple, queries.simhash_components(spark, sample_data).collect()))
        == expected
    )


def test_components_match_reference_for_edge_cases_and_near_duplicates(spark):
    rows = edge_case_rows() + [
        (100 + n, f"{random_text(1, 400)} {random_text(n, n % 9)}") for n in range(60)
    ]
    result = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ]
    assert sorted(unsigned_rows) == reference_components(normalize_rows(rows))


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(3, 2048), (3, 24), (0, 24), (5, 2048)]
)
def test_components_are_preserved_across_cell_splits_and_batch_boundaries(
    spark, distance, cell_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum({1 << rng.randrange(64) for _ in range(rng.randint(2, 5))})
        for _ in range(400)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        fingerprints_df = spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        )
        edges = pivots.link_similar_fingerprints(
            fingerprints_df, distance, cell_rows=cell_rows
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_any_three_bit_flips_leave_at_least_one_cell_mask_unaffected(n_fingerprints):
    masks = pivots._cell_masks(n_fingerprints, 3)
    assert n_fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 100
    for flipped_bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_deduplication_keeps_lowest_doc_id_per_component(spark):
    rows = [
        (3, random_text(1, 500)),
        (2, random_text(1, 500).upper()),
        (2, random_text(1, 500).upper()),
        (9, random_text(2, 500)),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "fingerprint")) == [
        (2, "theirs"),
        (9, "theirs"),
    ]


def test_deduplication_keeps_one_document_per_component_with_duplicate_ids(spark):
    first_text = random_text(1, 500)
    second_text = random_text(2, 500)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark,
            [
                (1, first_text),
                (1, first_text.upper()),
                (2, first_text),
                (2, second_text),
            ],
        )
    )
    assert [
        (doc_id, text.lower())
        for doc_id, text in collect_sorted_tuples(deduplicated_df)
    ] == [(1, first_text), (2, second_text)]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
