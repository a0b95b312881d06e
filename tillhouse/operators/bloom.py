"""A blocked Bloom filter stored as a table, so it never has to fit on a single machine.

A key sets two bits in each of the four words of one block (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). At 16 keys per block that is two bytes per key, with a
false positive rate of about 1 in 700.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.functions.values import any_of, present

KEYS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")
FILTER_TYPES = {
    "n_blocks": "bigint",
    "block": "bigint",
    **dict.fromkeys(_WORDS, "bigint"),
}


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the non-null keys, with one row per non-empty block."""
    keys = df.filter(present(key))
    n_blocks = keys.agg(approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        keys.groupBy(_block(key, n_blocks))
        .agg(*words)
        .withColumn("n_blocks", lit(n_blocks))
    )


def probe_filter(
    distinct_keys: DataFrame, key: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely not in the filter, true if it might be."""
    first_block = blocks.select("n_blocks").first()
    keys_with_block = distinct_keys.select(
        "*", _block(key, first_block.n_blocks if first_block else 1)
    )
    any_bit_unset = any_of(
        ~col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(key).items()
    )
    return keys_with_block.join(blocks, "block", "left").select(
        *distinct_keys.columns, (~any_bit_unset).alias(output_col)
    )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).alias("block")


def _bit_masks(key: str) -> dict[str, Column]:
    digest = xxhash64(key, lit("bits"))

    def bit_mask(hash_index: int) -> Column:
        bit_position = shiftright(digest, 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(_WORDS)
    }
