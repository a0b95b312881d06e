"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the
last preserve the input schema. The first stage drops rows with null or empty text or a null id, and the second
removes duplicate rows. Empty input produces an empty layout.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import exact_dedup, language, mixing, queries, simhash
from tillhouse.llm.corpus import settle


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents in unknown languages."""
    return language.drop_rejected(docs, language.train_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2 and 3. Upsampled copies keep their id."""
    return mixing.mix_documents(docs, mixing.round_robin_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, including upsampled copies, and assign each piece a position in a sequence."""
    return queries.sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
