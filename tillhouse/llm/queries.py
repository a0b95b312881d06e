"""Queries that run the operators with production settings, given a Spark session and a data folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source) and ``pages.parquet`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from tillhouse.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    page_text,
    repeats,
    simhash,
    surrogates,
    winnowing,
)
from tillhouse.operators.parallelism import ensure_min_parallelism

END_OF_DOCUMENT_ID = 1
SURROGATE_KEY_VARIABLE = "TILLHOUSE_SURROGATE_KEY"
_DEMO_SURROGATE_KEY = "public key for trial runs"
_HOLDOUT_MODULUS = 5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )


def tokenizer_file() -> Path:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences, with a checksum instead of its token ids."""
    pieces = packing.split_into_pieces(documents, tokenizer_file(), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents; return counts and a hash of the remaining text."""
    n_kept = length("kept").cast("long")
    return repeats.remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - n_kept).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, with blocks joined by spaces, and counts of the removed lines."""
    pages = ensure_min_parallelism(
        spark.read.parquet(f"{folder}/pages.parquet"), "page_id"
    )
    articles = page_text.extract_text(pages).withColumn(
        "text", array_join("lines", " ")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_other_lines"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into pieces and return each piece's position in a training sequence."""
    return sequence_layout(read_documents(spark, folder))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequences with their padded token ids and the position of each document piece."""
    pieces = packing.split_into_pieces(
        read_documents(spark, folder), tokenizer_file(), END_OF_DOCUMENT_ID
    )
    return packing.build_sequences(packing.pack_pieces(pieces))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word positions where a document's winnowing fingerprints match those of an earlier document."""
    return winnowing.find_earlier_matches(
        winnowing.fingerprint_documents(read_documents(spark, folder))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% of documents that are not ``held_out``."""
    documents = read_documents(spark, folder)
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % _HOLDOUT_MODULUS == 0
    )
    predictions = language.identify_languages(
        documents, language.train_identifier(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII and credentials in each document with surrogates.

    The key is read from ``TILLHOUSE_SURROGATE_KEY``. If unset, a publicly known demo key is used, which is only
    suitable for trial runs.
    """
    key = os.environ.get(SURROGATE_KEY_VARIABLE, _DEMO_SURROGATE_KEY)
    pseudonymized = surrogates.pseudonymize_pii(read_documents(spark, folder), key)
    return pseudonymized.withColumn("n_replaced", size("spans").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled (``taken``) per document, with round-robin source weights of 1, 2 and 3."""
    documents = read_documents(spark, folder)
    plan = mixing.plan_mix(documents, mixing.round_robin_weights(documents))
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return exact_dedup.exact_duplicates(read_documents(spark, folder), keep="largest")
