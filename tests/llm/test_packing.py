import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    build_sequences,
    split_into_pieces,
    piece_lengths,
    pack_pieces,
)
from tillhouse.llm.tokenizing import TextEncoder

WHITESPACE_CHARS = "  \n\t\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x85\x1c"
EDGE_CASE_FRAGMENTS = [*WHITESPACE_CHARS, *"a'7.éя🙂<", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(queries.tokenizer_file().read_text(encoding="utf-8"))


def group_by_sequence(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_tokenizer_with_normalizer_encodes_full_text():
    path = queries.tokenizer_file().with_name("word_bpe_49k.json")
    ids, _ = TextEncoder(path.read_text(encoding="utf-8")).encode(
        pa.array(["Two  Words"])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path))
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )


@given(st.integers(1, 10_000), st.sampled_from([0, 0.02, 1]))
def test_piece_lengths_cover_document_within_padding_limit(n_tokens, max_padding_ratio):
    lengths = piece_lengths(n_tokens, 2048, max_padding_ratio)
    assert sum(lengths) == n_tokens and min(lengths) > 0
    assert (
        sum(2048 // (2048 // length) - length for length in lengths)
        <= max_padding_ratio * n_tokens
    )
    assert len(lengths) <= n_tokens // 2048 + (1 if max_padding_ratio == 1 else 4)


def test_packed_pieces_query_packs_each_token_once_with_low_padding(
    spark, sample_data, sample_texts, token_ids
):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in sample_texts:
        ids, doc_pieces = np.array([*token_ids(text), 1], "<u4"), pieces_by_doc[doc_id]
        boundaries = list(accumulate((piece.length for piece in doc_pieces), initial=0))
        assert [*(piece.start for piece in doc_pieces), len(ids)] == boundaries
        for piece in doc_pieces:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        group_by_sequence(pieces, 2048)
    )


def test_packs_fixed_piece_count_per_size_class_and_separates_copies(spark):
    lengths = [51] * 3 + [34, 50] * 3 + [26, 30, 33] * 3 + [1] * 100
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)] * 2
    pieces_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    for sequence in group_by_sequence(
        pack_pieces(pieces_df, capacity=100).collect(), 100
    ):
        assert {100 // piece.length for piece in sequence} == {len(sequence)}
        assert len({piece.doc_id for piece in sequence}) == len(sequence)
    assert collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(3), 100, 50)
    ) == collect_sorted_tuples(pack_pieces(pieces_df, 100, 50))


def test_skewed_document_is_distributed_across_buckets(spark):
    n_buckets = 18
    pieces_per_bucket = 500
    n_copies = 3000
    rows = [(doc_id, 0, 1 + doc_id % 50) for doc_id in range(2 * n_copies)] + [
        (-1, 0, 25)
    ] * n_copies
    pieces_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    packed = pack_pieces(pieces_df, 100, pieces_per_bucket).collect()
    assert (
        sum(map(len, group_by_sequence(packed, 100))) == n_buckets * pieces_per_bucket
    )
    assert sorted(piece.copy for piece in packed if piece.doc_id == -1) == list(
        range(n_copies)
    )
    assert (
        max(Counter(piece.sequence_id % n_buckets for piece in packed).values())
        < 1.5 * pieces_per_bucket
    )
    assert sorted(packed) == sorted(
        pack_pieces(pieces_df.repartition(3), 100, pieces_per_bucket).collect()
    )


def test_edge_case_documents_round_trip_through_sequences(spark, token_ids):
    rows = edge_case_rows() + [(100 + n, random_text(n, n)) for n in range(60)]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)),
        queries.tokenizer_file(),
        1,
        capacity=96,
    )
    token_counts = Counter()
    for sequence in build_sequences(
        pack_pieces(pieces_df, 96, lane_pieces=500), pad_id=70_000, capacity=96
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [70_000] * n_padding
        for offset, doc_id, start, length in sequence.pieces:
            token_counts.update(
                (doc_id, *entry)
                for entry in enumerate(ids[offset : offset + length], start)
            )
    assert token_counts == Counter(
        (doc_id, *entry)
        for doc_id, text in normalize_rows(rows)
        for entry in enumerate([*token_ids(text), 1])
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.sequence_layout(make_documents_df(spark, [])).collect() == []
