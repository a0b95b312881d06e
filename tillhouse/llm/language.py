"""Language identification by selecting the character model with the lowest cross-entropy per symbol.

A text is rejected if its cross-entropy is too high even under the best model. The rejection threshold is
calibrated per language on labelled documents held out from training.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    create_map,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.corpus import select_texts, text_or_empty
from tillhouse.llm.kneser_ney import (
    SLICE_BYTES,
    CharacterModel,
    cross_entropies,
    fit_models,
)
from tillhouse.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_CALIBRATION_MODULUS = 10
_MIN_CALIBRATION_DOCUMENTS = 5
# Below roughly this many symbols, sampling noise affects a text's cross-entropy more than its topic does.
_SHORT_TEXT_SYMBOLS = 50
_SCORE_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long"


class Calibration(NamedTuple):
    """The median cross-entropy of a language's held-out documents, and the margin a long text may exceed it by."""

    typical: float
    margin: float


@dataclass(frozen=True)
class LanguageIdentifier:
    """The models and calibrations from ``train_identifier``. Can be pickled and applied to other corpora."""

    order: int
    models: Mapping[str, CharacterModel]
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)


def train_identifier(
    documents: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    rejection_rate: float = 0.001,
    min_margin: float = 1.0,
) -> LanguageIdentifier:
    """Train a language identifier on the full text of the documents with a non-null ``lang``.

    The models hold at most ``max_ngrams`` n-grams in total, which bounds the data collected and broadcast.
    A tenth of the documents are held out to calibrate each language's margin so that ``rejection_rate`` of them
    would be rejected, with a floor of ``min_margin`` bits. A language with too few documents to calibrate
    has no rejection threshold.
    """
    labelled_df = (
        select_texts(documents, "lang")
        .withColumn("lang", col("lang").cast("string"))
        .filter("lang IS NOT NULL")
    )
    is_holdout = pmod(xxhash64("doc_id"), _CALIBRATION_MODULUS) == 0
    min_split_size = least(count_if(is_holdout), count_if(~is_holdout))
    language_counts = (
        labelled_df.groupBy("lang").agg(min_split_size).take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    calibration_langs = [
        lang
        for lang, n_documents in language_counts
        if n_documents >= _MIN_CALIBRATION_DOCUMENTS
    ]
    is_calibration = is_holdout & col("lang").isin(calibration_langs)

    max_per_length = max(1, max_ngrams // (order * max(1, len(language_counts))))
    identifier = LanguageIdentifier(
        order, fit_models(labelled_df.filter(~is_calibration), order, max_per_length)
    )
    scored_df = _score_documents(labelled_df.filter(is_calibration), identifier).filter(
        col("lang") == col("lang_pred")
    )
    return replace(
        identifier, calibrations=_calibrate(scored_df, rejection_rate, min_margin)
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` (bits per symbol) and ``rejected`` for each row.

    Predictions use the full text and no other column. The score, from 0 to 1, is the confidence in the predicted
    language relative to the others; ties are broken by language name. Null texts and texts without letters are
    labelled ``und`` with a score of zero and rejected. If the identifier has no models, all other texts are also
    ``und``, but are not rejected. Duplicate rows each produce a result; rows with a null id are dropped.
    """
    return _score_documents(select_texts(documents), identifier).select(
        "doc_id",
        "lang_pred",
        "score",
        "cross_entropy",
        _is_rejected(identifier).alias("rejected"),
    )


def drop_rejected(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Keep the documents written in one of the trained languages, with their columns unchanged.

    Each row is filtered on its own text during the scan, so no join or shuffle is needed.
    """
    packed_df = documents.filter(col("doc_id").isNotNull()).select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    return (
        _score_documents(packed_df, identifier)
        .filter(~_is_rejected(identifier))
        .select("row.*")
    )


def _is_rejected(identifier: LanguageIdentifier) -> Column:
    median, margin = (
        _lookup_by_language(
            {
                lang: getattr(calibration, name)
                for lang, calibration in identifier.calibrations.items()
            }
        )
        for name in Calibration._fields
    )
    return (col("n_symbols") == 0) | coalesce(
        _excess_entropy(median) > margin, lit(False)
    )


def _calibrate(
    scored_df: DataFrame, rejection_rate: float, min_margin: float
) -> dict[str, Calibration]:
    def quantile(bits: Column, probability: float) -> Column:
        # Rounding to 0.01 bits leaves few distinct values, keeping the exact percentile's state small and bounded.
        return percentile(F.round(bits, 2), probability)

    by_language = materialize(scored_df).groupBy("lang_pred")
    medians = dict(by_language.agg(quantile(col("cross_entropy"), 0.5)).collect())
    margins = by_language.agg(
        quantile(_excess_entropy(_lookup_by_language(medians)), 1 - rejection_rate)
    ).collect()
    return {
        lang: Calibration(medians[lang], max(margin, min_margin))
        for lang, margin in margins
    }


def _excess_entropy(median: Column) -> Column:
    """Return the cross-entropy in excess of the median, scaled down for short texts to allow for sampling noise."""
    return (col("cross_entropy") - median) * sqrt(
        col("n_symbols") / (col("n_symbols") + _SHORT_TEXT_SYMBOLS)
    )


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    lookup_map = create_map(
        *(lit(part) for entry in values.items() for part in entry)
    ).cast("map<string,double>")
    return try_element_at(lookup_map, col("lang_pred"))


def _score_documents(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Replace the ``text`` column with the predicted language and its scoring metrics."""
    passthrough_cols = df.drop("text").columns
    prediction = _score_column(df.sparkSession, identifier, col("text"))
    return df.select(*passthrough_cols, prediction.alias("figures")).select(
        *passthrough_cols, "figures.*"
    )


def _score_column(
    spark: SparkSession, identifier: LanguageIdentifier, text: Column
) -> Column:
    broadcast_models = spark.sparkContext.broadcast(
        [tuple(model) for model in identifier.models.values()]
    )
    languages = list(identifier.models)
    order = identifier.order

    @arrow_udf(_SCORE_SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = dict(
            zip(
                languages,
                map(CharacterModel._make, broadcast_models.value),
                strict=True,
            )
        )
        for batch in filter(len, batches):
            chunks = slice_batches(
                [pa.record_batch({"text": batch})], "text", SLICE_BYTES
            )
            yield pa.concat_arrays(
                [
                    _score_texts(models, order, chunk["text"].to_pylist())
                    for chunk in chunks
                ]
            )

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and score every text twice.
    return score.asNondeterministic()(text)


def _score_texts(
    models: Mapping[str, CharacterModel], order: int, texts: Sequence[str]
) -> pa.StructArray:
    entropies, lengths = cross_entropies(list(models.values()), texts, order)
    best_indices = np.full(len(lengths), -1)
    scores = np.zeros(len(lengths))
    min_entropies = np.zeros(len(lengths))
    if models:
        has_symbols = lengths > 0
        best_indices[has_symbols], min_entropies[has_symbols] = entropies[
            has_symbols
        ].argmin(axis=1), entropies[has_symbols].min(axis=1)
        # Adjacent symbols are strongly correlated, so scale the evidence by the square root of the length.
        scaled_gaps = (
            entropies[has_symbols] - min_entropies[has_symbols, None]
        ) * np.sqrt(lengths[has_symbols, None])
        scores[has_symbols] = 1 / np.exp2(-scaled_gaps).sum(axis=1)
    predictions = {
        "lang_pred": pa.array(
            np.array([*models, UNDETERMINED], object)[best_indices], pa.string()
        ),
        "score": scores,
        "cross_entropy": pa.array(min_entropies, mask=best_indices < 0),
        "n_symbols": lengths,
    }
    return pa.record_batch(predictions).to_struct_array()
