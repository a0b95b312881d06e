import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillhouse.llm.patricia import PatriciaTrie


def reference_exact_duplicates(rows, select_owner):
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[text].append(doc_id)
    results = [
        (
            doc_id,
            select_owner(ids),
            len(ids),
            doc_id == select_owner(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    return sorted(results, key=repr)


@given(
    st.lists(st.tuples(st.text("ab\0", max_size=6).map(str.encode), st.integers(-9, 9)))
)
def test_trie_grouping_matches_dict_grouping(entries):
    trie, groups = PatriciaTrie(), defaultdict(list)
    for text, doc_id in entries:
        trie.insert(text, doc_id, doc_id)
        groups[text].append(doc_id)
    actual = [
        (node.text, node.owner, node.copies, node.members)
        for subtree in trie.spill()
        for node in subtree
    ]
    assert sorted(actual) == sorted(
        (text, min(ids), len(ids), ids) for text, ids in groups.items()
    )
    assert trie.n_bytes == 0


def test_trie_spills_largest_subtree_first_and_retains_others():
    trie = PatriciaTrie()
    for doc_id, text in enumerate([b"apple" * 1000, b"apricot" * 1000, b"berry"]):
        trie.insert(text, doc_id, doc_id)
    assert [
        sorted(node.owner for node in subtree) for subtree in trie.spill(down_to=1000)
    ] == [[0, 1]]
    trie.insert(b"berry", -1, -1)
    assert [
        (node.owner, node.copies) for subtree in trie.spill() for node in subtree
    ] == [(-1, 2)]


def test_deeply_nested_prefixes_do_not_overflow_stack():
    trie = PatriciaTrie()
    for length in range(1500):
        trie.insert(b"a" * length, length, length)
    assert sum(map(len, trie.spill())) == 1500


@pytest.mark.parametrize(
    ("keep", "choose", "trie_bytes"),
    [("smallest", min, 1 << 26), ("largest", max, 2000)],
)
def test_edge_cases_and_hot_key_match_reference_with_and_without_spilling(
    spark, keep, choose, trie_bytes
):
    rows = edge_case_rows() + [
        (100 + n, random_text(0 if n % 3 == 0 else n % 70, 20)) for n in range(300)
    ]
    result_df = exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), keep, trie_bytes
    )
    assert collect_sorted_tuples(result_df) == reference_exact_duplicates(rows, choose)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (5, "")]
        )
    )
    deduped_df = drop_exact_duplicates(docs_df, "largest")
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text", "kept")) == [
        (2, "a", "theirs"),
        (3, "A", "theirs"),
        (5, "", "theirs"),
    ]


def test_drops_duplicate_that_shares_id_with_retained_row(spark):
    docs_df = make_documents_df(
        spark, [(5, "a"), (5, "b"), (7, "a"), (7, None), (7, "")]
    )
    assert collect_sorted_tuples(
        drop_exact_duplicates(docs_df, "largest").fillna("")
    ) == [(5, "b"), (7, ""), (7, "a")]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_exact_duplicate_groups_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, sample_data),
        sql.EXACT_DUPLICATE_GROUPS,
        sample_data,
    )
