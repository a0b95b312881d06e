from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.storage.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_each_stage_processes_previous_stage_output(spark):
    def make_text(seed):
        return random_text(seed, 300, "aeilnrst")

    clean_rows = [
        (100 + n, make_text(n), "made-up", "large" if n < 100 else None)
        for n in range(130)
    ]
    foreign_text = random_text(1, 300, "абвгд")
    injected_rows = [
        (300, make_text(0), None, "large"),
        (301, make_text(1).upper(), None, "large"),
        (302, foreign_text, None, None),
    ]
    rows = [
        *clean_rows,
        clean_rows[5],
        *injected_rows,
        *((*row, None, None) for row in edge_case_rows()),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows, DOCUMENT_SCHEMA))
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        id_counts[name], docs_df = (
            Counter(row.doc_id for row in result_df.collect()),
            result_df,
        )

    clean_id_counts = Counter(row[0] for row in clean_rows)
    assert id_counts["language_id"] >= clean_id_counts + Counter([105, 300, 301])
    assert not id_counts["language_id"].keys() & {None, 1, 2, 3, 6, 302}
    assert id_counts["language_id"] - id_counts["exact_dedup"] == Counter([100, 105])
    assert id_counts["exact_dedup"] - id_counts["simhash_near_dedup"] == Counter([301])
    assert {id_counts["source_mixing"][doc_id] for doc_id in range(101, 200)} == {0, 1}
    assert min(id_counts["source_mixing"][doc_id] for doc_id in range(200, 230)) >= 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == id_counts["source_mixing"]
    )
    assert len({(piece.doc_id, piece.copy, piece.start) for piece in pieces}) == len(
        pieces
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [LOWEST, 4, 5, 6, 7, 7, 8, 8, 9, HIGHEST]),
        ("exact_dedup", [2, 3, 4, 5, 6, 7, 8, 8, 9, HIGHEST]),
        ("simhash_near_dedup", [LOWEST, 1, 4, 5, 6, 7, 8, 8, 9]),
        ("source_mixing", [LOWEST, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 9, HIGHEST]),
        ("packing", [LOWEST, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 9, HIGHEST]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, expected):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(*row, None, None) for row in edge_case_rows()], DOCUMENT_SCHEMA
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert (
        sorted(
            row.doc_id
            for row in result_df.collect()
            if name != "packing" or row.start == 0
        )
        == expected
    )


def test_empty_input_returns_empty_layout(spark, tmp_path):
    make_documents_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    layout_df = corpus_pipeline.run(spark, str(tmp_path))
    assert layout_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    ]
    assert layout_df.collect() == []
