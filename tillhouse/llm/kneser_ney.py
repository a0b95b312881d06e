"""Interpolated Kneser-Ney character models, one per language. See Chen and Goodman (1998).

Spark counts the n-grams in the training text and derives the continuation counts. The models are stored
as sorted hash arrays, in which tasks look up the distinct n-grams of each batch of text.

Text is lowercased, and each run of characters other than letters and combining marks becomes a single space.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, left, length, lit, substr

from tillhouse.llm.arrays import (
    factorize,
    slice_batches,
    lengths_to_offsets,
    random_odd_uint64,
    concat_ranges,
)
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.storage.scratch import materialize

SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
# Unigrams back off to a uniform distribution over all code points.
_UNIFORM_PROBABILITY = 1 / 0x110000


class CharacterModel(NamedTuple):
    """Parallel arrays, sorted by hash, of each string's discounted n-gram probability and context backoff weight."""

    hashes: np.ndarray
    masses: np.ndarray
    backoffs: np.ndarray

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        result = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for start in reversed(range(ngrams.shape[1])):
            mass = self._look_up(self.masses, ngrams[:, start:], 0.0)
            result = (
                mass + self._look_up(self.backoffs, ngrams[:, start:-1], 1.0) * result
            )
        return result

    def _look_up(
        self, values: np.ndarray, ngrams: np.ndarray, default: float
    ) -> np.ndarray:
        query_hashes = _hash_ngrams(ngrams)
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(self.hashes[indices] == query_hashes, values[indices], default)


def fit_models(
    labelled_df: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Fit a model for each ``lang`` whose ``text`` has letters, with at most ``max_ngrams`` n-grams of each length.

    All n-grams are counted. Those with a relative frequency below ``1 / max_ngrams`` in their language are then
    pruned and their mass moved to the shorter context, so model size is bounded and probabilities still sum to one.
    """
    counts_df = labelled_df.select("lang", "text").mapInArrow(
        partial(_count_ngrams, order), "lang string, gram string, seen long"
    )
    counts_by_order = [
        materialize(counts_df.groupBy("lang", "gram").agg(F.sum("seen").alias("seen")))
    ]
    counts_by_order[0] = counts_by_order[0].withColumn("n", col("seen"))
    for _ in range(order - 1):
        # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
        by_suffix = counts_by_order[-1].groupBy(
            "lang", substr("gram", lit(2)).alias("gram")
        )
        counts_by_order.append(
            by_suffix.agg(F.sum("seen").alias("seen"), F.count("*").alias("n"))
        )
    context = left("gram", length("gram") - 1)
    ngrams_df = materialize(
        union_by_name(counts_by_order).withColumns(
            {"length": length("gram"), "context": context}
        )
    )

    n1, n2 = (greatest(count_if(col("n") == count), lit(1)) for count in (1, 2))
    length_stats_df = ngrams_df.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"),
        (F.sum("seen") / max_ngrams).alias("least_seen"),
    )
    context_totals_df = ngrams_df.groupBy("lang", "context").agg(
        F.sum("n").alias("total")
    )
    frequent_df = skew_join(ngrams_df, length_stats_df, ["lang", "length"]).filter(
        col("seen") >= col("least_seen")
    )
    mass = (col("n") - col("discount")) / col("total")
    table = (
        skew_join(frequent_df, context_totals_df, ["lang", "context"])
        .select("lang", "gram", mass.alias("mass"))
        .toArrow()
    )
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: _build_character_model(table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy in bits per symbol by text (rows) and model (columns), and each text's symbol count.

    A text without letters has no symbols, and its cross-entropy is NaN.
    """
    ngrams, codes, lengths = _extract_ngrams(texts, order)
    result = np.full((len(texts), len(models)), math.nan)
    has_symbols = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][has_symbols]
    for model_index, model in enumerate(models):
        bits = -np.log2(model.probabilities(ngrams))
        result[has_symbols, model_index] = (
            np.add.reduceat(bits[codes], starts) / lengths[has_symbols]
        )
    return result, lengths


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text", SLICE_BYTES
            ):
                ngrams, codes, _ = _extract_ngrams(chunk["text"].to_pylist(), order)
                strings = pa.array(ngrams.view(f"U{order}").ravel(), pa.string())
                languages = pa.repeat(lang, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": strings, "seen": np.bincount(codes)}
                )


def _build_character_model(ngrams: pa.Table, order: int) -> CharacterModel:
    # Sort so that floating-point sums, and therefore scores, are deterministic across runs.
    ngrams = ngrams.sort_by("gram")
    padded = pc.utf8_lpad(ngrams["gram"], order, "\0").to_pylist()
    code_points = _code_points("".join(padded)).reshape(-1, order)
    masses = ngrams["mass"].to_numpy()
    hashes, inverse = np.unique(
        [_hash_ngrams(code_points), _hash_ngrams(code_points[:, :-1])],
        return_inverse=True,
    )
    ngram_masses, context_masses = (
        np.bincount(row, masses, len(hashes)) for row in inverse.reshape(2, -1)
    )
    return CharacterModel(
        hashes, ngram_masses, np.maximum(1 - context_masses, np.finfo(float).eps)
    )


def _extract_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, the index of the one ending at each symbol, and symbols per text."""
    symbols, lengths = _encode_symbols(texts)
    # Left-pad each text with spaces so its first symbols have a full context.
    positions = concat_ranges(lengths_to_offsets(lengths + order)[:-1], lengths)
    padded = np.full(len(symbols) + order * (len(texts) + 1), _SPACE, np.uint32)
    padded[order - 1 :][positions] = symbols
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    codes, unique_indices = factorize(_hash_ngrams(windows)[positions])
    return windows[positions[unique_indices]], codes, lengths


def _encode_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized texts, each with a trailing space, and their lengths."""
    texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
    code_points = _code_points(" ".join(texts) + " ")
    symbol_lookup = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_lookup[code_point] = ord(chr(code_point).lower()[0])
    symbols = symbol_lookup[code_points]
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))[:-1]
    return symbols[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros have no effect, so n-grams of all lengths can share an array."""
    result = np.zeros(len(ngrams), np.uint64)
    for column, factor in zip(
        ngrams.T[::-1], random_odd_uint64(ngrams.shape[1]), strict=True
    ):
        result += column * factor
    return result
