import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.kneser_ney import cross_entropies, fit_models
from tillhouse.llm.language import drop_rejected, identify_languages, train_identifier

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark, sample_data):
    return train_identifier(queries.read_documents(spark, sample_data))


def trigrams(text):
    padded = f"  {text} "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(training_texts, ngram):
    counts = Counter(trigram for text in training_texts for trigram in trigrams(text))
    for _ in range(3 - len(ngram)):
        counts = Counter(higher_order_ngram[1:] for higher_order_ngram in counts)
    if not ngram:
        return 1 / 0x110000
    n1, n2 = (max(1, list(counts.values()).count(frequency)) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    lower_order_prob = reference_probability(training_texts, ngram[1:])
    successor_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropies_match_reference_kneser_ney(spark):
    training_texts = [random_text(seed, 12, "abcdé") for seed in range(5)]
    (model,) = fit_models(
        make_documents_df(
            spark, [(0, text, "x") for text in training_texts], LABELLED_SCHEMA
        ),
        3,
        10**6,
    ).values()
    texts = [training_texts[0], random_text(9, 6, "abcdé"), "zebra"]
    surprisals = [
        [
            -math.log2(reference_probability(training_texts, ngram))
            for ngram in trigrams(text)
        ]
        for text in texts
    ]
    expected = list(map(np.mean, surprisals))
    entropies, lengths = cross_entropies(
        [model], [f"1. {text.upper().replace(' ', ' -- ')}!" for text in texts], 3
    )
    assert entropies[:, 0] == pytest.approx(expected)
    assert lengths.tolist() == [len(text) + 1 for text in texts]


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    (model,) = fit_models(
        make_documents_df(
            spark, [(0, random_text(1, 3000, "aaaabbcdefg"), "x")], LABELLED_SCHEMA
        ),
        3,
        40,
    ).values()
    assert np.count_nonzero(model.masses) <= 3 * 40
    ngrams = np.full((0x110000, 3), ord("a"), np.uint32)
    ngrams[:, 2] = np.arange(1, 0x110001)
    assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_data, sample_documents
):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = queries.document_languages(spark, sample_data).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.02
    assert all(0 <= row.score <= 1 for row in predictions)


def test_rejects_unknown_languages_and_texts_without_letters(
    spark, identifier, sample_texts
):
    known_text = max((text for _, text in sample_texts), key=len)
    rows = [
        (1, known_text),
        (2, random_text(1, 50)),
        (3, random_text(1, 50, "абвгдежзик")),
        (4, "12 + 34 \u0301"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    predictions = sorted(identify_languages(docs_df, identifier).collect())
    assert [row.lang_pred == "und" for row in predictions] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert [row.rejected for row in predictions] == [False, True, True, True, True]
    assert collect_sorted_tuples(
        drop_rejected(docs_df, identifier).select("doc_id", "rejected")
    ) == [(1, "theirs")]


def test_rows_with_duplicate_ids_are_filtered_independently_in_one_pass(
    spark, identifier, sample_texts
):
    known_text = max((text for _, text in sample_texts), key=len)
    filtered_df = drop_rejected(
        make_documents_df(
            spark, [(1, known_text), (1, random_text(1, 50, "абвгд")), (1, None)]
        ),
        identifier,
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_sorted_tuples(filtered_df) == [(1, known_text)]


def test_edge_case_predictions_are_independent_of_partitioning(spark, identifier):
    docs_df = make_documents_df(spark, edge_case_rows())
    predictions = collect_sorted_tuples(
        identify_languages(docs_df.coalesce(1), identifier)
    )
    assert sorted(row[0] for row in predictions) == sorted(
        doc_id for doc_id, _ in normalize_rows(edge_case_rows())
    )
    assert predictions == collect_sorted_tuples(
        identify_languages(docs_df.repartition(7), identifier)
    )


def test_trains_on_few_labelled_rows_and_breaks_ties_alphabetically(spark):
    rows = [
        (1, "same text", "b"),
        (2, "same text", "a"),
        (3, "другой", "ru"),
        (4, None, "x"),
        (5, "unlabelled", None),
    ]
    labelled_df = make_documents_df(spark, rows, LABELLED_SCHEMA)
    predictions_df = identify_languages(
        labelled_df, train_identifier(labelled_df)
    ).select("doc_id", "lang_pred", "rejected")
    assert collect_sorted_tuples(predictions_df) == [
        (1, "a", False),
        (2, "a", False),
        (3, "ru", False),
        (4, "und", True),
        (5, "a", False),
    ]


def test_untrained_identifier_predicts_undetermined_and_rejects_nothing(spark):
    empty_df = make_documents_df(spark, [], LABELLED_SCHEMA)
    untrained = train_identifier(empty_df)
    assert identify_languages(empty_df, untrained).collect() == []
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained)
    ) == [(1, "und", 0.0, None, False)]
