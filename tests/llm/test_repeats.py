import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.harness import final_plan
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.burrows_wheeler import bounded_lcp, prefix_classes, suffix_array
from tillhouse.llm.repeats import remove_duplicate_substrings


def reference_remove_repeats(rows, window_size):
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in sorted(rows)]
    first_id_by_window, results = {}, []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                first_id_by_window.setdefault(data[start : start + window_size], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    return sorted(results)


def as_tuples(df):
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1, max_size=40
    ),
    st.integers(1, 60),
)
def test_suffix_array_bounded_lcp_and_prefix_classes_match_brute_force(parts, limit):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    prefixes = [
        (data * (limit + 1))[start : start + limit] for start in range(len(data))
    ]
    suffixes = suffix_array(text, limit)
    sorted_prefixes = [prefixes[start] for start in suffixes]
    assert sorted_prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes, strict=False)
    ]
    assert bounded_lcp(text[suffixes - 1], limit).tolist() == expected_lcp
    distinct_prefixes = sorted(set(prefixes))
    assert prefix_classes(text, limit).tolist() == [
        distinct_prefixes.index(prefix) for prefix in prefixes
    ]


def test_repeated_substrings_query_matches_brute_force(
    spark, sample_data, sample_texts
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_repeats(
            sample_texts, 50
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_substrings(spark, sample_data).collect()))
        == expected
    )


def test_duplicate_requires_fifty_byte_match_in_single_earlier_document(spark):
    passage = random_text(1, 40)
    rows = [
        (1, passage[:100]),
        (2, passage[100:]),
        (3, f"<{passage[10:59]}>"),
        (4, f"[{passage[10:60]}]"),
        (5, passage[70:130]),
        (6, random_text(2, 20) * 3),
    ]
    removed_spans = {
        doc_id: spans
        for doc_id, _, spans, _ in as_tuples(
            remove_duplicate_substrings(make_documents_df(spark, rows))
        )
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: [], 6: []}


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 20), (50, 1500), (7, 1500)]
)
def test_edge_cases_and_skewed_input_match_reference_across_shard_sizes(
    spark, length, shard_bytes
):
    skewed_rows = [
        (
            100 + n,
            f"{random_text(n, 12, 'ab')} {random_text(0, 30)} {random_text(-n, n % 5)}",
        )
        for n in range(90)
    ]
    rows = [
        *edge_case_rows(),
        *skewed_rows,
        (20, "a" * 70_000),
        (21, random_text(6, 60_000)[999:90_000]),
        (22, random_text(80, 40)),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), length, shard_bytes
    )
    assert as_tuples(result_df) == reference_remove_repeats(
        normalize_rows(rows), length
    )


def test_context_around_frequent_passage_is_searched_without_exploding_windows(spark):
    rows = [
        (
            n,
            f"{random_text(n + 1, 8)} {random_text(0, 30)} {random_text(n % 300 + 1000, 8)}",
        )
        for n in range(400)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), shard_bytes=8000
    )
    assert "Generate" not in final_plan(result_df)
    assert as_tuples(result_df) == reference_remove_repeats(rows, 50)


def test_unsplittable_periodic_text_falls_back_to_per_window_comparison(spark):
    rows = [
        (n, f"{random_text(n, 5)} {'ab' * (900 + n)} {random_text(n + 100, 5)}")
        for n in range(8)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), shard_bytes=1500
    )
    assert "Generate" in final_plan(result_df)
    assert as_tuples(result_df) == reference_remove_repeats(rows, 50)


def test_empty_input_and_documents_shorter_than_window_are_unchanged(spark):
    assert as_tuples(remove_duplicate_substrings(make_documents_df(spark, []))) == []
    short_docs_df = make_documents_df(spark, [(1, "é"), (2, "é")])
    assert as_tuples(remove_duplicate_substrings(short_docs_df)) == [
        (n, 2, [], "é".encode()) for n in (1, 2)
    ]
