import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import round_robin_weights, mix_documents, plan_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped_targets
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def assert_meets_targets(groups, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    assert sum(map(len, groups.values())) == len(rows)
    for source, source_rows in groups.items():
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], round(targets[source], 6))
        }
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            targets[source], rel=2e-4
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], rel=0.02
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )


def test_source_mix_query_meets_per_source_targets(
    spark, sample_data, sample_documents
):
    groups = group_by_source(queries.source_mix(spark, sample_data))
    assert_meets_targets(
        groups,
        [(row["doc_id"], row["text"], row["source"]) for row in sample_documents],
    )
    for source_rows in groups.values():
        assert all(row.taken == row.size * row.copies for row in source_rows)
        tilt_params = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilt_params == pytest.approx([tilt_params[0]] * len(tilt_params))


def test_redistributes_excess_from_capped_sources_deterministically(spark):
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["Z"] * 3 + ["a"] * 20 + ["é"] * 90 + [None] * 150
    rows = [
        (n, "w " * (10 if source == "hot" else rng.randint(1, 20)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-1, None, "blank"), (-2, " ", "blank")]
    docs_df = make_documents_df(spark, rows, DOCUMENT_SCHEMA)
    plan_df = plan_mix(docs_df, round_robin_weights(docs_df))
    groups = group_by_source(plan_df)
    assert_meets_targets(groups, rows)
    assert {row.copies for row in groups["Z"]} == {3} and {
        row.copies for row in groups["blank"]
    } == {1}
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        plan_mix(docs_df.repartition(3), round_robin_weights(docs_df))
    )


def test_upsamples_edge_case_documents_and_preserves_columns(spark):
    rows = [(*row, "kept") for row in edge_case_rows()] + [
        (50, "not wanted", "unlisted")
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows, DOCUMENT_SCHEMA))
    weights_df = make_documents_df(
        spark, [("kept", 1.0), ("absent", 5.0)], WEIGHT_SCHEMA
    )
    mixed_df = mix_documents(docs_df, weights_df, share=9, max_copies=2)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id, "theirs")
        for doc_id, text in normalize_rows(rows[:-1])
        for _ in range(2 if text.split() else 1)
    ]
    assert sorted(mixed_df.select("doc_id", "copies").collect()) == sorted(expected)


def test_empty_input_returns_empty_plan_and_negative_weights_raise(spark):
    empty_df = make_documents_df(spark, [], DOCUMENT_SCHEMA)
    assert plan_mix(empty_df, round_robin_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            make_documents_df(spark, [(1, "w", "a")], DOCUMENT_SCHEMA),
            make_documents_df(spark, [("a", -1.0)], WEIGHT_SCHEMA),
        )
