import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    edge_case_rows,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tillhouse.llm.winnowing import (
    BASE,
    MODULUS,
    WINDOW,
    K,
    format_fingerprint,
    find_earlier_matches,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)


def tokenize_words(text):
    return regex.findall(
        r"[\u3040-\u9FFF]|[[\p{L}\p{M}\p{N}]--[\u3040-\u9FFF]]+", text.lower(), regex.V1
    )


def reference_winnow(word_hashes, k, window):
    k, rolling_hash, kgram_hashes = min(k, len(word_hashes)), 0, []
    for position, incoming_hash in enumerate(word_hashes):
        outgoing_term = word_hashes[position - k] * BASE**k if position >= k else 0
        rolling_hash = (rolling_hash * BASE + incoming_hash - outgoing_term) % MODULUS
        kgram_hashes.append(rolling_hash)
    kgram_hashes = kgram_hashes[k - 1 :]
    windows = [
        range(start, min(start + window, len(kgram_hashes)))
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(positions, key=lambda position: (kgram_hashes[position], -position))
        for positions in windows
        if positions
    }
    return [
        (position, kgram_hashes[position]) for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(("k", "window"), [(K, WINDOW), (1, 1), (12, 3)])
def test_fingerprints_are_rightmost_minima_of_rolling_hashes(spark, k, window):
    rows = (
        edge_case_rows()
        + [(20, "tie " * 30), (21, "tick, TOCK! " * 20)]
        + [(100 + n, random_text(n, n)) for n in range(20)]
    )
    vocabulary = [
        (word,)
        for word in {
            word for _, text in normalize_rows(rows) for word in tokenize_words(text)
        }
    ]
    hash_by_word = dict(
        spark.createDataFrame(vocabulary, "word string")
        .select("word", F.hash("word"))
        .collect()
    )
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), k, window
    )
    assert sorted(
        (doc_id, list(map(tuple, fingerprints)))
        for doc_id, fingerprints in fingerprints_df.collect()
    ) == sorted(
        (
            doc_id,
            reference_winnow(
                [hash_by_word[word] for word in tokenize_words(text)], k, window
            ),
        )
        for doc_id, text in normalize_rows(rows)
    )
    assert not uses_python_udf(fingerprints_df)


def test_locates_all_shared_passages_at_guarantee_threshold(spark):
    passages = [random_text(seed, WINDOW + K - 1) for seed in range(100)]
    rows = [
        (n, f"{random_text(3000 + n, 3)} {passage}")
        for n, passage in enumerate(passages)
    ]
    rows += [
        (100 + n, f"{random_text(1000 + n, n)} {passage} {random_text(2000 + n, 30)}")
        for n, passage in enumerate(passages)
    ]
    matches = find_earlier_matches(
        fingerprint_documents(make_documents_df(spark, rows))
    ).collect()
    match_offsets = {
        (row.doc_id, row.first_id, row.position - row.first_position) for row in matches
    }
    assert match_offsets == {(100 + n, n, n - 3) for n in range(100)}


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = f"{random_text(1, 500)} {random_text(2, 500)}"
    half_overlap_text = f"{random_text(1, 500)} {random_text(3, 500)}"
    pairs = [
        (text, text.upper().replace(" ", " ,\n")),
        (text, half_overlap_text),
        (text, random_text(4, 900)),
        (None, ""),
        (None, text),
    ]
    left = winnow(col("one"))
    right = winnow(col("other"))
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarities, exact_matches = zip(
        *pairs_df.select(
            jaccard_similarity(left, right),
            format_fingerprint(left) == format_fingerprint(right),
        ).collect(),
        strict=True,
    )
    assert similarities == (1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0)
    assert exact_matches == (True, False, False, True, False)


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
